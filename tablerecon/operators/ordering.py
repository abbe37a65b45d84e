"""Global sorting and row numbering without moving all rows to a single partition."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Sequence
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablerecon.functions.columns import (
    get_typed_columns,
    constant_array,
    quote_column,
    quote_columns,
)
from tablerecon.functions.hashing import digest_fraction, key_digest
from tablerecon.session import get_parallelism

MIN_SLICE_ROWS = 1_000
MAX_SLICE_ROWS = 2_000_000

# Bounds the list of partition sizes and keeps part numbers at five digits so that file names sort.
MAX_PARTITIONS = 65_536

# At this size, the quantile sketch has a rank error below 0.05%.
_QUANTILE_SKETCH_SIZE = 8_192

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROW_IN_PARTITION_MASK = 2**33 - 1

PARTITION_COL = "__part"


def choose_partition_count(spark: SparkSession, n_rows: int) -> int:
    """Choose a partition count that uses the cluster without creating tiny or oversized partitions."""
    desired_count = max(get_parallelism(spark), math.ceil(n_rows / MAX_SLICE_ROWS))
    return max(
        1, min(desired_count, math.ceil(n_rows / MIN_SLICE_ROWS), MAX_PARTITIONS)
    )


def range_partition_id(position: Column, n_partitions: int) -> Column:
    """Map a position between 0 and 1 to a range partition ID."""
    return F.least((position * n_partitions).cast("int"), F.lit(n_partitions - 1))


def add_row_numbers(
    rows: DataFrame,
    name: str,
    position: Column,
    order: Sequence[Column | str],
    n_rows: int,
) -> DataFrame:
    """Add 1-based row numbers by ``order``. Partitions, and hence output files, follow that order.

    ``position`` must be uniformly distributed between 0 and 1 and non-decreasing along ``order``,
    which must have no ties. Rows are range partitioned by position: a narrow first pass counts
    the rows per partition, and a single shuffle sorts them. No sampling is involved, so a retried
    task receives the same rows and assigns the same numbers.
    """
    n_partitions = choose_partition_count(rows.sparkSession, n_rows)
    positioned_df = rows.withColumn("__spread", position)
    partition_id = range_partition_id(F.col("__spread"), n_partitions)
    sizes = (
        dict(positioned_df.groupBy(partition_id).count().collect())
        if n_partitions > 1
        else {}
    )
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(n_partitions - 1)), initial=1
    )
    partition_offset = constant_array(offsets, "bigint")[partition_id]
    local_index = F.monotonically_increasing_id().bitwiseAND(_ROW_IN_PARTITION_MASK)
    return (
        positioned_df.repartitionById(n_partitions, partition_id)
        .sortWithinPartitions("__spread", *order)
        .select(
            *quote_columns(rows.columns), (partition_offset + local_index).alias(name)
        )
    )


def add_row_numbers_keeping_runs(
    rows: DataFrame,
    name: str,
    position: Column,
    order: Sequence[Column | str],
    n_rows: int,
    next_run_start: Callable[[int], int],
    max_run_length: int,
) -> DataFrame:
    """Like :func:`add_row_numbers`, but keep each run of consecutive rows in a single partition.

    ``next_run_start(n)`` returns the first row number at or after ``n`` that starts a run. Only one
    shuffle is needed, and the partition ID is stored in ``PARTITION_COL``, so grouping by that
    column and the run needs no further shuffle.

    The first few rows of a range may belong to a run from the previous range, and which ones is
    known only after sorting. A leading margin of each range is therefore replicated to both
    partitions, and each partition then filters to its own row numbers.
    """
    n_ranges = choose_partition_count(rows.sparkSession, n_rows)
    range_id = range_partition_id(F.col("__spread"), n_ranges)
    margin = (2 * max_run_length + 32) * n_ranges / max(n_rows, 1)
    bucket = 2 * range_id + (F.col("__spread") * n_ranges - range_id >= margin).cast(
        "int"
    )
    positioned_df = rows.withColumn("__spread", position)
    sizes = dict(positioned_df.groupBy(bucket).count().collect())
    bucket_starts = list(
        accumulate((sizes.get(n, 0) for n in range(2 * n_ranges)), initial=1)
    )
    partition_starts = sorted({*map(next_run_start, bucket_starts[::2])})
    bucket_partitions = (
        list(
            range(
                bisect_right(partition_starts, start) - 1,
                bisect_left(partition_starts, end),
            )
        )
        for start, end in pairwise(bucket_starts)
    )
    offsets = (
        bucket_starts[bisect_right(bucket_starts, start) - 1]
        for start in partition_starts
    )
    partition_id = F.col(PARTITION_COL)
    row_number = F.col(name)
    starts = constant_array(partition_starts, "bigint")
    local_index = F.monotonically_increasing_id().bitwiseAND(_ROW_IN_PARTITION_MASK)
    return (
        positioned_df.withColumn(
            PARTITION_COL,
            F.explode(constant_array(bucket_partitions, "array<int>")[bucket]),
        )
        .repartitionById(max(len(partition_starts) - 1, 1), PARTITION_COL)
        .sortWithinPartitions(PARTITION_COL, "__spread", *order)
        .withColumn(name, constant_array(offsets, "bigint")[partition_id] + local_index)
        .filter(
            (row_number >= starts[partition_id])
            & (row_number < starts[partition_id + 1])
        )
        .drop("__spread")
    )


def order_by_key_hash(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``key_hash`` and ``seq_no``, a deterministic order independent of the physical layout."""
    hashed_df = rows.withColumn("key_hash", key_digest(get_typed_columns(rows, keys)))
    position = digest_fraction(F.col("key_hash"))
    return add_row_numbers(
        hashed_df, "seq_no", position, ["key_hash", *quote_columns(keys)], rows.count()
    )


def compute_split_points(rows: DataFrame, column: str, n_chunks: int) -> DataFrame:
    """Compute, in one scan, values of an integer column that split the rows into near-equal chunks.

    Returns ``split_no``, ``n_rows`` and ``boundary``, or no rows for an empty table. Unlike
    ``percentile_approx``, the KLL sketch preserves the full precision of 64-bit keys.
    """
    quantiles = constant_array(
        (index / n_chunks for index in range(1, n_chunks)), "double"
    )
    partial_sketch = F.kll_sketch_agg_bigint(
        quote_column(column), _QUANTILE_SKETCH_SIZE
    )
    merged_sketch = F.kll_merge_agg_bigint("sketch", _QUANTILE_SKETCH_SIZE)
    boundaries = F.posexplode(F.kll_sketch_get_quantile_bigint("sketch", quantiles))
    return (
        aggregate_partial_sketches(rows, partial_sketch.alias("sketch"))
        .agg(merged_sketch.alias("sketch"))
        .withColumn("n_rows", F.kll_sketch_get_n_bigint("sketch"))
        .filter(F.col("n_rows") > 0)
        .select("n_rows", boundaries.alias("place", "boundary"))
        .select((F.col("place") + 1).alias("split_no"), "n_rows", "boundary")
    )


def aggregate_partial_sketches(
    rows: DataFrame, *aggregates: Column, n_groups: int = 256
) -> DataFrame:
    """Pre-aggregate into at most ``n_groups`` rows, so no single task has to merge every sketch."""
    group_id = F.spark_partition_id() % n_groups
    return rows.withColumn("__merger", group_id).groupBy("__merger").agg(*aggregates)
