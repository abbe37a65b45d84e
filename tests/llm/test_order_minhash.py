"""Tests Order MinHash against a reference implementation and checks its sensitivity to edits."""

import random
import re
import struct
from collections import Counter

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tablerecon.llm.order_minhash import (
    OrderMinHash,
    fingerprint_documents,
    fingerprint_to_hex,
    fingerprint_similarity,
)
from tests.llm.made_up_corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    mutate_words,
    random_words,
)
from tests.support import make_df, get_physical_plan


def truncated_hash(*values: bytes) -> int:
    """Return the upper 35 bits of Spark's ``xxhash64``."""
    state = 42
    for value in values:
        state = xxh64_intdigest(value, state)
    return state >> 29


def reference_sketch_tuples(text: str | None, sketch: OrderMinHash) -> list[tuple]:
    """Return the smallest (k-mer, occurrence) hashes, in text order, for each hash rotation."""
    tokens = re.split(rb"\s+", (text or "").encode())
    occurrences = Counter()
    hashes = []
    for pos in range(max(len(tokens) - sketch.k + 1, 1)):
        kmer = truncated_hash(*tokens[pos : pos + sketch.k])
        hashes.append(
            truncated_hash(
                struct.pack("<q", kmer), struct.pack("<i", occurrences[kmer])
            )
        )
        occurrences[kmer] += 1
    tuples = []
    for hash_index in range(sketch.n_hashes):
        offset = hash_index * 2**35 // sketch.n_hashes
        ranked = sorted(
            range(len(hashes)), key=lambda pos: (hashes[pos] - offset) % 2**35
        )
        min_positions = (ranked * sketch.tuple_size)[: sketch.tuple_size]
        tuples.append(tuple(hashes[pos] for pos in sorted(min_positions)))
    return tuples


def compute_similarities(
    spark, pairs: list[tuple], sketch: OrderMinHash
) -> list[float]:
    pairs_df = make_df(spark, "one string, other string", pairs)
    similarity_df = pairs_df.select(
        fingerprint_similarity(sketch.of(F.col("one")), sketch.of(F.col("other")))
    )
    return [value for (value,) in similarity_df.collect()]


@pytest.mark.parametrize("sketch", [OrderMinHash(n_hashes=16), OrderMinHash(1, 3, 8)])
def test_fingerprint_entries_map_one_to_one_to_reference_tuples(spark, sketch):
    rng = random.Random(0)
    repetitive_docs = [
        (n, " ".join(random_words(rng, n, vocabulary=3))) for n in range(1, 60)
    ]
    result_df = fingerprint_documents(
        make_documents_df(spark, EDGE_CASE_DOCUMENTS + repetitive_docs), sketch
    )
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result_df))
    assert result_df.columns.count("fingerprint") == 1
    entry_tuple_pairs = {
        pair
        for row in result_df.collect()
        for pair in zip(
            row.fingerprint, reference_sketch_tuples(row.text, sketch), strict=True
        )
    }
    entries, tuples = map(set, zip(*entry_tuple_pairs))
    assert len(entry_tuple_pairs) == len(entries) == len(tuples)


def test_similarity_decreases_with_edit_count(spark):
    rng = random.Random(1)
    words = random_words(rng, 2000)
    pairs = [
        (" ".join(words), " ".join(mutate_words(rng, words, n)))
        for n in (0, 40, 200, 700)
    ]
    pairs.append((" ".join(words), " ".join(random_words(rng, 2000))))
    scores = compute_similarities(spark, pairs, OrderMinHash(n_hashes=256))
    assert 1 == scores[0] > scores[1] > 0.8 > scores[2] > scores[3] > scores[4] == 0


def test_similarity_reflects_order_repetition_and_long_text_suffix(spark):
    words = random_words(random.Random(2), 2000)
    text = " ".join(words)
    swapped = " ".join(words[1000:] + words[:1000])
    new_ending = LONG_TEXT[: len(LONG_TEXT) * 3 // 4] + " other words" * 7000
    pairs = [
        (text, swapped),
        (text, f"{text} {text}"),
        (LONG_TEXT, new_ending),
        (None, ""),
    ]
    scores = compute_similarities(spark, pairs, OrderMinHash(n_hashes=256))
    assert scores == pytest.approx([0.5, 0.25, 0.37, 1], abs=0.1)


def test_supports_character_level_tokens(spark):
    text = "".join(chr(0x4E00 + i * i % 997) for i in range(600))
    pairs = [(text, text[:300] + "x" + text[300:])]
    assert 0.8 < compute_similarities(spark, pairs, OrderMinHash(k=4, separator=""))[0]


def test_hex_encoding_and_empty_input(spark):
    assert (
        spark.range(1).select(fingerprint_to_hex(F.lit([-1, 10]))).first()[0]
        == "ffffffff0000000a"
    )
    assert fingerprint_documents(make_documents_df(spark, [])).collect() == []
