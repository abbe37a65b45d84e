"""Tests that sequence packing preserves all tokens, respects capacity, and keeps padding low."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablerecon.llm import queries
from tablerecon.llm.cutting_stock import solve_knapsack, solve_cutting_stock
from tablerecon.llm.packing import assemble_sequences, pack_pieces, tokenize_into_pieces
from tablerecon.llm.tokenizing import (
    TextEncoder,
    extract_merge_ranks,
    read_tokenizer_file,
)
from tests.llm.made_up_corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    read_table_rows,
    with_colliding_columns,
)
from tests.support import EDGE_CASE_TEXTS, to_multiset, make_df

# Synthetic fragments that could expose differences in regex engines or special token handling.
FRAGMENTS = [
    *EDGE_CASE_TEXTS,
    "<|endoftext|>",
    "'s",
    "'LL",
    "  ",
    "\n\n",
    "᠎",
    "\x1c",
    "٣",
    "½",
]


@pytest.fixture(scope="module")
def definition():
    return read_tokenizer_file("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def ids_of(definition):
    tokenizer = Tokenizer.from_buffer(definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(definition):
    return TextEncoder(definition, extract_merge_ranks(definition))


def validate_sequence_lengths(pieces: list, capacity: int) -> list[int]:
    """Assert that sequences are numbered and filled contiguously, and return their lengths."""
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    assert sorted(sequences) == list(range(len(sequences)))
    for offsets, lengths in (zip(*sorted(spans)) for spans in sequences.values()):
        assert (
            list(offsets) == [0, *accumulate(lengths[:-1])] and sum(lengths) <= capacity
        )
    return [sum(length for _, length in spans) for spans in sequences.values()]


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.one_of(st.sampled_from(FRAGMENTS), st.text(max_size=8))).map("".join)
)
def test_fast_encoder_matches_reference_tokenizer(encoder, ids_of, text):
    assert encoder.by_rank and encoder.encode(text).tolist() == ids_of(text)


def test_unsupported_tokenizer_has_no_merge_ranks():
    assert extract_merge_ranks(read_tokenizer_file("word_bpe_49k.json")) is None


def test_knapsack_finds_highest_value_pattern():
    widths = np.array([9, 7, 4, 3])
    rng = np.random.default_rng(0)
    feasible_patterns = np.array(
        [counts for counts in product(range(8), repeat=4) if widths @ counts <= 23]
    )
    for prices in rng.uniform(-1, 3, (50, 4)):
        pattern = solve_knapsack(widths, prices, 23)
        assert widths @ pattern <= 23 and prices @ pattern == pytest.approx(
            max(feasible_patterns @ prices)
        )


def test_plan_is_optimal_on_first_fit_decreasing_worst_case():
    demand = {
        51: 6_000_000_000,
        27: 6_000_000_000,
        26: 6_000_000_000,
        23: 12_000_000_000,
    }
    plan = solve_cutting_stock(demand, 100)
    assert plan == {(51, 26, 23): 6_000_000_000, (27, 27, 23, 23): 3_000_000_000}


@pytest.mark.parametrize("most", [3, 10**4, 10**10])
def test_plan_meets_demand_exactly(most):
    rng = random.Random(most)
    demand = {width: rng.randint(1, 1 + most // width) for width in range(1, 65)}
    plan = solve_cutting_stock(demand, 64)
    supplied = Counter()
    for pattern, n_bins in plan.items():
        assert sum(pattern) <= 64
        for width in pattern:
            supplied[width] += n_bins
    assert supplied == demand
    assert (
        plan.total() <= 2 + 1.001 * sum(width * n for width, n in demand.items()) / 64
    )


def test_sequences_preserve_all_tokens_of_edge_case_documents(
    spark, definition, ids_of, no_broadcasts
):
    pieces_df = tokenize_into_pieces(
        make_documents_df(spark, EDGE_CASE_DOCUMENTS), definition, 300, end_id=1
    )
    packed_df = pack_pieces(with_colliding_columns(pieces_df), 300)
    assert (
        packed_df.columns.count("offset") == 1 and packed_df.first()["a.b"] == "extra"
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, 300, 7).collect()
    }
    packed_rows = packed_df.collect()
    validate_sequence_lengths(packed_rows, 300)

    def unpack_piece(piece) -> tuple:
        ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")[piece.offset :][
            : piece.length
        ]
        return piece.doc_id, piece.start, ids.tolist(), piece.doc_tokens

    tokenized_docs = [
        (doc_id, [*ids_of(text), 1]) for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    expected = [
        (doc_id, start, ids[start : start + 300], len(ids))
        for doc_id, ids in tokenized_docs
        for start in range(0, len(ids), 300)
    ]
    assert to_multiset(list(map(unpack_piece, packed_rows))) == to_multiset(expected)
    for row in sequences.values():
        n_pads = 0 if row.n_tokens.bit_count() == 1 else 300 - row.n_tokens
        assert np.frombuffer(row.ids, "<u4")[row.n_tokens :].tolist() == [7] * n_pads


def test_pieces_with_same_length_and_id_fill_sequences(spark):
    pieces_df = spark.range(9_000).selectExpr(
        "1L AS doc_id", "0 AS start", "32 AS length"
    )
    assert (
        validate_sequence_lengths(pack_pieces(pieces_df, 96).collect(), 96)
        == [96] * 3_000
    )


@pytest.mark.parametrize(("n_words", "n_parts"), [(0, 1), (1099, 2), (699, 2)])
def test_uniform_length_documents_are_split_only_as_needed(
    spark, definition, ids_of, n_words, n_parts
):
    text = "".join([" the", " of", " and"][i % 7 % 3] for i in range(n_words))
    ids = np.array([*ids_of(text), 1], "<u4")
    n_docs = 200_000 // (n_words + 9)
    docs_df = spark.range(n_docs).select(
        F.col("id").alias("doc_id"), F.lit(text).alias("text")
    )
    pieces = pack_pieces(
        tokenize_into_pieces(docs_df, definition, 2048, end_id=1), 2048
    ).collect()
    assert len(pieces) == n_parts * n_docs and sum(
        p.length for p in pieces
    ) == n_docs * len(ids)
    assert all(p.ids == ids[p.start : p.start + p.length].tobytes() for p in pieces)
    assert (
        len(validate_sequence_lengths(pieces, 2048))
        <= 2 + 1.02 * n_docs * len(ids) / 2048
    )


@pytest.mark.parametrize("length", [None, 0, 97])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 96"):
        pack_pieces(
            make_df(spark, "doc_id long, start long, length long", [(1, 0, length)]), 96
        )


def test_empty_input_returns_no_rows(spark):
    assert queries.build_packing_manifest(make_documents_df(spark, [])).collect() == []


def test_job_covers_all_tokens_with_low_padding(spark, corpus, ids_of):
    ids_by_doc = {
        doc_id: [*ids_of(text), 1]
        for doc_id, text in read_table_rows("documents", "doc_id", "text")
    }
    pieces = queries.pack_documents(spark, corpus).collect()
    token_counts = Counter()
    for piece in sorted(pieces):
        piece_ids = np.array(
            ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length], "<u4"
        )
        assert (piece.start, piece.ids_crc32) == (
            token_counts[piece.doc_id],
            zlib.crc32(piece_ids),
        )
        token_counts[piece.doc_id] += piece.length
    assert token_counts == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    assert np.mean(validate_sequence_lengths(pieces, 2048)) > 0.99 * 2048
