"""Diff tables using range checksums, skipping the row-level comparison for matching ranges.

This is effective when changes are rare or clustered. Scattered changes touch every range, in
which case :func:`tablerecon.operators.diff.diff_table` is cheaper.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tablerecon.frames import sums
from tablerecon.functions.columns import (
    any_of,
    column_at,
    get_typed_column,
    get_typed_columns,
    constant_array,
    count_boundaries_below,
)
from tablerecon.functions.hashing import fingerprint_as_longs
from tablerecon.functions.ranges import floor_div, key_range_id, integer_div
from tablerecon.operators.checksums import DIGEST_HALF_COLUMNS, word_sums
from tablerecon.operators.diff import diff_table
from tablerecon.operators.ordering import compute_split_points
from tablerecon.operators.schema import SIDES, align_columns
from tablerecon.session import fits_broadcast
from tablerecon.sources.scratch import materialize

# Maximum number of key intervals covering the mismatched ranges; these are pushed down to scans.
MAX_INTERVALS = 32

# Mismatched ranges are grouped into this many runs before searching for the widest gaps.
_CANDIDATE_RUNS = 1_024

_COUNT_COLUMNS = ("source_cnt", "target_cnt")
_RANGE_HASH_BYTES = 8


@dataclass(frozen=True)
class PrunedDiff:
    """A change set, with the number of ranges compared row by row and the number skipped."""

    changes: DataFrame
    ranges_compared: int
    ranges_skipped: int


def range_checksums(
    rows: DataFrame, range_id: Column | None = None, *extra_aggs: Column
) -> DataFrame:
    """Compute ``range_id``, ``cnt`` and ``sig`` for one side; by default all rows are in range 0.

    Unlike the signatures in :mod:`tablerecon.operators.checksums`, this one is not prone to
    collisions from separators, markers or null positions. ``extra_aggs`` are added to the output.
    """
    hashed_df = rows.withColumns(
        dict(zip(DIGEST_HALF_COLUMNS, fingerprint_as_longs(get_typed_columns(rows))))
    )
    signature = F.concat_ws(":", F.count("*").cast("string"), *word_sums())
    aggs = [F.count("*").alias("cnt"), signature.alias("sig"), *extra_aggs]
    if range_id is None:
        return hashed_df.agg(F.lit(0).cast("long").alias("range_id"), *aggs)
    return hashed_df.groupBy(range_id.alias("range_id")).agg(*aggs)


def compare_checksums(
    source: DataFrame, target: DataFrame, range_id: Column | None = None
) -> DataFrame:
    """Return both sides' row counts and signatures per range, with an ``in_sync`` flag.

    ``range_id`` must be a non-null function of the key. If omitted, the whole table is range 0.
    """
    source_checksums, target_checksums = (
        range_checksums(df, range_id).toDF("range_id", f"{side}_cnt", f"{side}_sig")
        for df, side in zip(align_columns(source, target), SIDES)
    )
    source_sig = F.max("source_sig")
    target_sig = F.max("target_sig")
    return (
        source_checksums.unionByName(target_checksums, allowMissingColumns=True)
        .groupBy("range_id")
        .agg(
            *(
                F.zeroifnull(F.max(count_col)).alias(count_col)
                for count_col in _COUNT_COLUMNS
            ),
            source_sig.eqNullSafe(target_sig).alias("in_sync"),
            source_sig.alias("source_sig"),
            target_sig.alias("target_sig"),
        )
    )


def diff_table_pruned(
    source: DataFrame, target: DataFrame, keys: Sequence[str], range_id: Column
) -> PrunedDiff:
    """Return the same changes as a full diff, comparing only the rows in mismatched ranges.

    See :func:`compare_checksums` for ``range_id``. If the first key column is an integer, the
    second scan also prunes files and row groups that are far from every mismatched range.
    """
    source, target = align_columns(source, target)
    key = get_typed_column(source, keys[0])
    key_value = (
        key.value.cast("long") if isinstance(key.type, IntegralType) else F.lit(0)
    )
    key_bounds = [
        F.min(key_value).alias("first_key"),
        F.max(key_value).alias("last_key"),
    ]
    in_sync = (F.count("*") == 2) & (F.min("sig") == F.max("sig"))
    range_status_df = (
        range_checksums(source, range_id, *key_bounds)
        .union(range_checksums(target, range_id, *key_bounds))
        .groupBy("range_id")
        .agg(in_sync, F.min("first_key"), F.max("last_key"))
        .toDF("range_id", "in_sync", "first_key", "last_key")
    )
    range_status_df = materialize(range_status_df, "range-verdicts")
    mismatched_df = range_status_df.filter(~F.col("in_sync"))
    n_compared, n_total = range_status_df.agg(
        F.count_if(~F.col("in_sync")), F.count("*")
    ).first()
    is_covered = any_of(
        key_value.between(*bounds)
        for bounds in _covering_intervals(mismatched_df, n_compared)
    )
    source, target = (
        _filter_to_ranges(df.filter(is_covered), range_id, mismatched_df, n_compared)
        for df in (source, target)
    )
    return PrunedDiff(
        diff_table(source, target, keys), n_compared, n_total - n_compared
    )


def checksum_drilldown(
    source: DataFrame,
    target: DataFrame,
    key: str,
    fan_out: int = 10,
    levels: int = 6,
    leaf_rows: int = 10,
) -> DataFrame:
    """Locate differences by splitting mismatched ranges until each has at most ``leaf_rows`` rows.

    Top-level ranges span ``fan_out ** levels`` values of a unique integer key. Returns
    ``range_width``, ``range_id``, ``source_cnt``, ``target_cnt`` and ``is_leaf`` for every
    mismatched range visited; the narrowest ranges, ``fan_out`` wide, are always leaves.

    Takes two scans for any number of levels. The first finds the mismatched top-level ranges. The
    second aggregates the narrowest ranges within them, and since checksums are additive, these
    roll up into the intermediate levels. A range is reported if and only if it is mismatched and
    its parent range exceeds ``leaf_rows``, because the same then holds for all its ancestors.
    """
    hashed_df = _union_hashed_sides(source, target, key)
    top_range_id = key_range_id("id", fan_out**levels)
    is_mismatched = (
        (F.col("source_cnt") != F.col("target_cnt"))
        | (F.col("high") != 0)
        | (F.col("low") != 0)
    )
    mismatched_df = _aggregate_checksums(
        hashed_df, top_range_id.alias("range_id")
    ).filter(is_mismatched)
    mismatched_df = materialize(mismatched_df.select("range_id"), "widest-ranges")
    n_mismatched = mismatched_df.count()
    # Filter only with a broadcast join: a shuffle would cost more than aggregating every row.
    if fits_broadcast(source.sparkSession, n_mismatched * _RANGE_HASH_BYTES):
        hashed_df = _filter_to_ranges(
            hashed_df, top_range_id, mismatched_df, n_mismatched
        )

    widths = constant_array(
        (fan_out**level for level in range(1, levels + 1)), "bigint"
    )
    width = F.col("range_width")
    narrowest_df = _aggregate_checksums(
        hashed_df, key_range_id("id", fan_out).alias("id")
    )
    ranges_df = _aggregate_checksums(
        narrowest_df.withColumn("range_width", F.explode(widths)),
        width,
        floor_div(F.col("id"), integer_div(width, fan_out)).alias("range_id"),
    )
    parent_window = Window.partitionBy(width, key_range_id("range_id", fan_out))
    parent_row_count = F.greatest(
        *(F.sum(count_col).over(parent_window) for count_col in _COUNT_COLUMNS)
    )
    is_leaf = (F.greatest(*_COUNT_COLUMNS) <= leaf_rows) | (width == fan_out)
    return (
        ranges_df.withColumn(
            "is_examined", (width == fan_out**levels) | (parent_row_count > leaf_rows)
        )
        .filter(F.col("is_examined") & is_mismatched)
        .select(width, "range_id", *_COUNT_COLUMNS, is_leaf.alias("is_leaf"))
    )


def _covering_intervals(ranges_df: DataFrame, n_ranges: int) -> list[tuple[int, int]]:
    """Cover the ranges with at most ``MAX_INTERVALS`` key intervals, excluding the widest gaps."""
    if not n_ranges:
        return []
    bounds_df = ranges_df.select("first_key", "last_key")
    if n_ranges > _CANDIDATE_RUNS:
        split_points = [
            row.boundary
            for row in compute_split_points(
                bounds_df, "first_key", _CANDIDATE_RUNS
            ).collect()
        ]
        runs = bounds_df.groupBy(
            count_boundaries_below(F.col("first_key"), sorted(split_points)).alias(
                "run"
            )
        )
        bounds_df = runs.agg(F.min("first_key"), F.max("last_key")).drop("run")
    starts, ends = zip(*sorted(bounds_df.collect()))
    gaps = [
        gap for gap in zip(accumulate(ends, max), starts[1:]) if gap[1] - gap[0] > 1
    ]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_INTERVALS - 1]
    endpoints = sorted(
        [starts[0], max(ends), *(endpoint for gap in widest_gaps for endpoint in gap)]
    )
    return list(zip(endpoints[::2], endpoints[1::2]))


def _filter_to_ranges(
    rows: DataFrame, range_id: Column, ranges_df: DataFrame, n_ranges: int
) -> DataFrame:
    """Keep the rows in the given ranges, broadcasting the ranges if they fit to avoid a shuffle."""
    hashes_df = ranges_df.select(F.xxhash64("range_id").alias("__range_hash"))
    if fits_broadcast(rows.sparkSession, n_ranges * _RANGE_HASH_BYTES):
        hashes_df = F.broadcast(hashes_df)
    return rows.join(
        hashes_df, F.xxhash64(range_id) == F.col("__range_hash"), "left_semi"
    )


def _union_hashed_sides(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    source, target = align_columns(source, target)
    key_and_hash = [column_at(key), *fingerprint_as_longs(get_typed_columns(source))]
    one, zero = F.lit(1), F.lit(0)
    combined_df = source.select(*key_and_hash, one, zero).union(
        target.select(*key_and_hash, zero, one)
    )
    return combined_df.toDF("id", "high", "low", *_COUNT_COLUMNS)


def _aggregate_checksums(df: DataFrame, *by: Column) -> DataFrame:
    """Sum counts and XOR hashes across both sides. Keys are unique, so only equal rows cancel."""
    xor_aggs = (F.bit_xor(hash_col).alias(hash_col) for hash_col in ("high", "low"))
    return df.groupBy(*by).agg(*sums(*_COUNT_COLUMNS), *xor_aggs)
