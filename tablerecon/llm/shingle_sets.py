"""Per-document word shingle sets, sorted by ascending corpus-wide document frequency.

Documents are hash-partitioned into *blocks* of a few megabytes. A block sends each distinct shingle
once, as a four-byte key, to the count partition (``counter``) that owns it, and receives its global
frequency class. A passage shared by a third of the corpus therefore costs one entry per block
rather than one per document.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from tablerecon.llm.arrays import (
    to_binary_array,
    flatten_binary,
    to_list_array,
    segment_offsets,
    concat_ranges,
    run_length_encode,
    slice_batches,
    hash_words,
)
from tablerecon.llm.frames import materialize_with_row_id
from tablerecon.session import get_parallelism

BLOCK_BYTES = 2**22
BLOCKS_PER_COUNT_PARTITION = 4

# A token is a 6-bit frequency class followed by this many bits of the shingle's hash.
_HASH_BITS = 57
_MAX_FREQUENCY_CLASS = 63

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_frequency_ordered_sets(
    texts: DataFrame, n_words: int, threshold: Fraction
) -> DataFrame:
    """Convert ``id`` and binary ``text`` to ``id``, ``n_shingles``, ``content`` and ``tokens``.

    ``tokens`` are sorted from rare to common and omit shingles unique to the document, which would
    sort first. ``content`` is a digest of the full set. If the document has too many unique
    shingles for any pair to reach the threshold, ``content`` is null and ``tokens`` is empty. The
    result is materialized with a ``serial`` row id.
    """
    blocks, n_blocks = _assign_blocks(texts)
    n_count_partitions = max(
        get_parallelism(texts.sparkSession), n_blocks // BLOCKS_PER_COUNT_PARTITION
    )
    partial_counts = blocks.groupBy("block").applyInArrow(
        lambda block: _count_block_shingles(block, n_words, n_count_partitions),
        "block long, counter long, keys binary, counts binary",
    )
    frequency_classes = partial_counts.groupBy("counter").applyInArrow(
        _aggregate_frequency_classes, "block long, counter long, classes binary"
    )
    schema = (
        StructType().add("id", texts.schema["id"].dataType).add("n_shingles", "long")
    )
    cogrouped = blocks.groupBy("block").cogroup(frequency_classes.groupBy("block"))
    ordered_sets = cogrouped.applyInArrow(
        lambda block, block_classes: _sort_tokens_by_frequency(
            block, block_classes, n_words, n_count_partitions, threshold
        ),
        schema.add("content", "binary").add("tokens", ArrayType(LongType())),
    )
    return materialize_with_row_id(ordered_sets, "shingle-sets")


def _assign_blocks(texts: DataFrame) -> tuple[DataFrame, int]:
    """Return the texts with a ``block`` that is stable across task retries, and the block count."""
    row_hash = F.xxhash64("id", "text")
    n_bytes = F.length("text")
    bytes_per_hash = texts.groupBy(row_hash).agg(
        F.sum(n_bytes).alias("all"), F.max(n_bytes).alias("one")
    )
    total_bytes, max_duplicate_bytes = bytes_per_hash.agg(
        F.sum("all"), F.max(F.col("all") - F.col("one"))
    ).first()
    n_blocks = max(
        get_parallelism(texts.sparkSession), math.ceil((total_bytes or 0) / BLOCK_BYTES)
    )
    # Rows with the same id and text hash alike, so spreading them requires a materialized row id.
    if total_bytes and max_duplicate_bytes > BLOCK_BYTES:
        texts = materialize_with_row_id(texts, "repeated-texts")
        row_hash = F.xxhash64("serial")
    return (
        texts.select("id", "text", F.pmod(row_hash, F.lit(n_blocks)).alias("block")),
        n_blocks,
    )


def _build_shingle_sets(block: pa.Table, n_words: int) -> list[np.ndarray]:
    """Return each text's sorted distinct shingle hashes.

    A non-empty text with fewer than ``n_words`` words yields one shingle.
    """
    shingle_sets = []
    for batch in slice_batches(block.to_batches()):
        word_hashes, word_counts = hash_words(batch["text"])
        starts = segment_offsets(np.maximum(word_counts, n_words))
        padded = np.zeros(starts[-1] + n_words, np.uint64)
        padded[concat_ranges(starts[:-1], word_counts)] = word_hashes
        hashes = np.zeros(starts[-1], np.uint64)
        for offset in range(n_words):
            hashes += padded[offset : offset + len(hashes)]
            hashes *= _HASH_MULTIPLIER
            hashes ^= hashes >> np.uint64(32)
        n_shingles = np.maximum(word_counts - n_words + 1, word_counts > 0)
        for start, stop in zip(starts.tolist(), (starts[:-1] + n_shingles).tolist()):
            doc_hashes = np.sort(hashes[start:stop])
            shingle_sets.append(
                np.concatenate(
                    [doc_hashes[:1], doc_hashes[1:][doc_hashes[1:] != doc_hashes[:-1]]]
                )
            )
    return shingle_sets


def _compute_count_keys(
    shingle_sets: list[np.ndarray], n_count_partitions: int
) -> np.ndarray:
    """Return each shingle's count partition and 32-bit key, packed into one integer.

    Key collisions only overestimate a shingle's frequency, which costs time but never drops a link.
    """
    return (np.concatenate(shingle_sets) % np.uint64(n_count_partitions << 32)).astype(
        np.int64
    )


def _count_block_shingles(
    block: pa.Table, n_words: int, n_count_partitions: int
) -> pa.Table:
    keys, counts = run_length_encode(
        np.sort(
            _compute_count_keys(_build_shingle_sets(block, n_words), n_count_partitions)
        )
    )
    partition_ids, lengths = run_length_encode(keys >> 32)
    return pa.table(
        {
            "block": pa.repeat(block["block"][0], len(partition_ids)),
            "counter": partition_ids,
            "keys": to_binary_array(keys.astype(np.uint32), lengths),
            "counts": to_binary_array(counts.astype(np.uint32), lengths),
        }
    )


def _aggregate_frequency_classes(questions: pa.Table) -> pa.Table:
    """Sum the per-block counts and bucket the totals into log-scale frequency classes.

    Class 0 means one document, and the frequency doubles every two classes.
    """
    keys, n_bytes = flatten_binary(questions["keys"].combine_chunks())
    counts, _ = flatten_binary(questions["counts"].combine_chunks())
    _, inverse_indices = np.unique(keys.view(np.uint32), return_inverse=True)
    totals = np.bincount(inverse_indices, counts.view(np.uint32))
    classes = np.minimum(np.ceil(2 * np.log2(totals)), _MAX_FREQUENCY_CLASS).astype(
        np.uint8
    )
    packed_classes = to_binary_array(classes[inverse_indices], n_bytes // 4)
    return questions.select(["block", "counter"]).append_column(
        "classes", packed_classes
    )


def _sort_tokens_by_frequency(
    block: pa.Table,
    block_classes: pa.Table,
    n_words: int,
    n_count_partitions: int,
    threshold: Fraction,
) -> pa.Table:
    shingle_sets = _build_shingle_sets(block, n_words)
    sizes = np.array([len(hashes) for hashes in shingle_sets])
    _, inverse_indices = np.unique(
        _compute_count_keys(shingle_sets, n_count_partitions), return_inverse=True
    )
    classes_in_key_order = b"".join(
        block_classes.sort_by("counter")["classes"].to_pylist()
    )
    all_classes = np.frombuffer(classes_in_key_order, np.uint8)[inverse_indices]
    digests, token_lists = [], []
    for hashes, classes in zip(
        shingle_sets, np.split(all_classes, segment_offsets(sizes)[1:-1])
    ):
        n_shared = np.count_nonzero(classes)
        if (
            n_shared
            and n_shared * threshold.denominator >= len(hashes) * threshold.numerator
        ):
            truncated_hashes = (hashes >> np.uint64(64 - _HASH_BITS)).astype(np.int64)
            tokens = np.sort(classes.astype(np.int64) << _HASH_BITS | truncated_hashes)
            digests.append(xxhash.xxh3_128_digest(hashes))
            token_lists.append(tokens[-n_shared:])
        else:
            digests.append(None)
            token_lists.append(np.empty(0, np.int64))
    return pa.table(
        {
            "id": block["id"],
            "n_shingles": sizes,
            "content": pa.array(digests, pa.binary()),
            "tokens": to_list_array(
                np.concatenate(token_lists), list(map(len, token_lists))
            ),
        }
    )
