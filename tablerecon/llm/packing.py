"""Pack tokenized documents into training sequences with little padding.

Only a histogram of lengths is collected to the driver. A cutting-stock plan sets how many sequences
use each pattern of lengths, and each piece is assigned to a sequence by its rank among pieces of
the same length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tablerecon.frames import create_small_df
from tablerecon.functions.columns import column_at
from tablerecon.llm.arrays import (
    to_binary_array,
    segment_ids,
    concat_ranges,
    slice_batches,
)
from tablerecon.llm.cutting_stock import Pattern, solve_cutting_stock
from tablerecon.llm.frames import (
    rank_within_groups,
    unpack_row,
    materialize_with_row_id,
    text_or_empty,
    pack_row,
)
from tablerecon.llm.tokenizing import TextEncoder, extract_merge_ranks

# Bounds the size of the linear program. Lengths are rounded up to coarser steps until the number
# of distinct widths times the steps per sequence is within this limit.
MAX_LP_SIZE = 256 * 256

# The smallest block size used to split pieces is the sequence capacity halved this many times.
MAX_HALVINGS = 5


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer: bytes,
    capacity: int,
    end_id: int,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split only documents longer than ``capacity``.

    ``tokenizer`` is the content of a ``tokenizers`` JSON file. Returns one row per piece with the
    id, ``start`` (token offset in the document), ``length``, ``ids`` (little-endian unsigned 32-bit
    integers) and ``doc_tokens``. A null or empty text yields only ``end_id``. Duplicate rows and
    null ids are tokenized like any other row, other columns are ignored, and empty input yields
    empty output.
    """
    texts = docs.select(
        column_at(id_column).alias("id"),
        F.make_valid_utf8(text_or_empty(text_column)).alias("text"),
    )
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(
        (tokenizer, extract_merge_ranks(tokenizer))
    )
    fields = StructType.fromDDL("start long, length long, ids binary, doc_tokens long")
    schema = StructType([StructField(id_column, texts.schema["id"].dataType), *fields])
    column_names = schema.names

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(*broadcast_tokenizer.value)
        end_token = np.array([end_id], "<u4")
        for batch in slice_batches(batches):
            encoded = [
                np.append(encoder.encode(text), end_token)
                for text in batch["text"].to_pylist()
            ]
            doc_lengths = np.array([len(ids) for ids in encoded])
            n_pieces = -(-doc_lengths // capacity)
            doc_indices = segment_ids(n_pieces)
            starts = capacity * concat_ranges(0, n_pieces)
            lengths = np.minimum(doc_lengths[doc_indices] - starts, capacity)
            ids = to_binary_array(np.concatenate(encoded, dtype="<u4"), lengths)
            columns = [
                batch["id"].take(doc_indices),
                starts,
                lengths,
                ids,
                doc_lengths[doc_indices],
            ]
            yield pa.record_batch(columns, names=column_names)

    return texts.mapInArrow(tokenize_batches, schema)


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    *,
    max_padding: float = 0.02,
    describe: Callable[[DataFrame], DataFrame] = lambda pieces: pieces,
    id_column: str = "doc_id",
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have an id, a ``start`` and a ``length``.

    Sequences are numbered from 0, hold at most ``capacity`` tokens, and have no gaps. Every row,
    including duplicates, gets its own position; ties in length are broken by a hash of id and
    start. Existing ``sequence_id`` and ``offset`` columns are replaced and other columns are
    preserved. Raises ``ValueError`` if a length is null or not between 1 and ``capacity``.

    :param max_padding: padding fraction above which pieces, and any ``ids``, are split further.
        This only happens if even the best plan exceeds it, e.g. when every piece is just over half
        a sequence.
    :param describe: transforms the final pieces into the rows to pack. Callers that do not need
        ``ids`` can drop them here, before anything is materialized or shuffled.
    """

    def materialize_pieces(pieces: DataFrame) -> DataFrame:
        rows = describe(pieces)
        sort_key = F.xxhash64(column_at(id_column), "start", "length")
        return materialize_with_row_id(
            rows.select(pack_row(rows), sort_key.alias("order")), "pieces"
        )

    rows = materialize_pieces(pieces)
    length_counts = dict(rows.groupBy("row.length").count().collect())
    if not all(length in range(1, capacity + 1) for length in length_counts):
        raise ValueError(f"every piece must have a length from 1 to {capacity}")
    block_sizes, n_steps, plan = _plan_packing(length_counts, capacity, max_padding)
    if block_sizes:
        rows = materialize_pieces(_split_long_pieces(pieces, block_sizes))

    # There are only a few patterns per width, so the broadcast table does not grow with the data.
    rank_ranges = F.broadcast(_build_rank_ranges(pieces.sparkSession, plan))
    rows = rows.withColumn(
        "width", F.ceil(F.col("row.length").cast("long") * n_steps / capacity)
    )
    assigned_df = (
        rank_within_groups(rows, ["width"], ["order", "serial"])
        .join(rank_ranges, "width")
        .filter("rank >= from_rank AND rank < to_rank")
        .withColumn(
            "sequence", F.expr("first_sequence + (rank - from_rank) div per_sequence")
        )
    )
    sequence_window = Window.partitionBy("sequence").orderBy(F.desc("width"), "rank")
    offset = F.sum("row.length").over(sequence_window) - F.col("row.length")
    return unpack_row(assigned_df, sequence_id=F.col("sequence"), offset=offset)


def assemble_sequences(packed: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Concatenate packed pieces into ``sequence_id``, ``ids``, ``n_tokens`` and ``piece_offsets``.

    A sequence is padded to ``capacity`` unless its length is a power of two, which a trainer can
    batch without padding. The offsets mark the boundaries that attention must not cross.
    """
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    n_pad_tokens = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(
        capacity - F.col("n_tokens")
    )
    padding = F.unhex(
        F.repeat(F.lit(pad_id.to_bytes(4, "little").hex()), n_pad_tokens.cast("int"))
    )
    concatenated = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return sequences.select(
        "sequence_id",
        F.concat(concatenated, padding).alias("ids"),
        "n_tokens",
        F.col("pieces.offset").alias("piece_offsets"),
    )


def _plan_packing(
    length_counts: Mapping[int, int], capacity: int, max_padding: float
) -> tuple[list[int], int, Counter[Pattern]]:
    """Return the block sizes to split pieces at, steps per sequence, and patterns in steps."""
    block_sizes: list[int] = []
    while True:
        n_steps, demand = _quantize_lengths(length_counts, capacity, capacity)
        plan = solve_cutting_stock(demand, n_steps)
        min_sequences = (
            sum(width * n_pieces for width, n_pieces in demand.items()) / n_steps
        )
        block_size = capacity >> (len(block_sizes) + 1)
        within_padding_limit = min_sequences + 2 >= plan.total() * (1 - max_padding)
        if within_padding_limit or not block_size or len(block_sizes) == MAX_HALVINGS:
            return block_sizes, n_steps, plan
        block_sizes.append(block_size)
        previous_counts = length_counts
        length_counts = Counter()
        for length, n_pieces in previous_counts.items():
            for part_length in (
                (block_size, length - block_size)
                if block_size < length < 2 * block_size
                else (length,)
            ):
                length_counts[part_length] += n_pieces


def _quantize_lengths(
    length_counts: Mapping[int, int], capacity: int, n_steps: int
) -> tuple[int, Counter[int]]:
    """Halve ``n_steps`` until the linear program fits, and return it with the demand per width."""
    demand: Counter[int] = Counter()
    for length, n_pieces in length_counts.items():
        demand[-(-length * n_steps // capacity)] += n_pieces
    if len(demand) * n_steps > MAX_LP_SIZE:
        return _quantize_lengths(length_counts, capacity, n_steps // 2)
    return n_steps, demand


def _split_long_pieces(pieces: DataFrame, block_sizes: Iterable[int]) -> DataFrame:
    """At each decreasing block size, split pieces longer than one block but shorter than two."""
    for block_size in block_sizes:
        length = F.col("row.length")
        part_offset = F.col("part")[0]
        part_length = F.col("part")[1]
        unsplit = F.array(F.array(F.lit(0), length))
        split = F.array(
            F.lit([0, block_size]), F.array(F.lit(block_size), length - block_size)
        )
        parts = F.when(
            (length > block_size) & (length < 2 * block_size), split
        ).otherwise(unsplit)
        row = (
            F.col("row")
            .withField("start", F.col("row.start") + part_offset)
            .withField("length", part_length)
        )
        if "ids" in pieces.columns:
            ids = F.substring(
                "row.ids",
                (4 * part_offset + 1).cast("int"),
                (4 * part_length).cast("int"),
            )
            row = row.withField("ids", ids)
        exploded = pieces.select(pack_row(pieces)).withColumn("part", F.explode(parts))
        pieces = unpack_row(exploded.select(row.alias("row")))
    return pieces


def _build_rank_ranges(spark: SparkSession, plan: Counter[Pattern]) -> DataFrame:
    """Build a lookup table of the rank range assigned to each width in each pattern."""
    rank_ranges = []
    next_rank = Counter()
    first_sequence = 0
    for pattern, n_sequences in sorted(plan.items(), reverse=True):
        for width, per_sequence in Counter(pattern).items():
            to_rank = next_rank[width] + per_sequence * n_sequences
            rank_ranges.append(
                (width, next_rank[width], to_rank, per_sequence, first_sequence)
            )
            next_rank[width] = to_rank
        first_sequence += n_sequences
    schema = "width long, from_rank long, to_rank long, per_sequence long, first_sequence long"
    return create_small_df(spark, rank_ranges, schema)
