"""Candidate key discovery: find the minimal unique column combinations of a table."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablerecon.frames import create_small_df, union_all
from tablerecon.functions.columns import get_typed_columns, require_fields
from tablerecon.functions.equality import comparable
from tablerecon.operators.ordering import choose_partition_count
from tablerecon.operators.rowsets import rows_identical
from tablerecon.operators.skew import SPLITS_PER_TASK, exceeds_skew_threshold
from tablerecon.session import concurrent_map
from tablerecon.sources.scratch import materialize

ColumnSet = tuple[str, ...]

# If at most this fraction of rows are duplicates on a column set, its supersets check only those.
_NEARLY_UNIQUE_THRESHOLD = 0.25

# A task stores each group twice: in the partial and in the final aggregate.
_ENTRIES_PER_GROUP = 2

# Use enough hash buckets that only a very frequent value can skew one.
_BUCKETS_PER_TASK = 8 * SPLITS_PER_TASK

_REPORT_SCHEMA = "key_columns string, n_rows bigint, n_distinct bigint, is_unique boolean, has_null boolean"


@dataclass(frozen=True)
class _Duplicates:
    """The value combinations of a column set that occur more than once."""

    values: DataFrame
    n_values: int = 0
    n_rows: int = 0
    most_rows: int = 0


def discover_keys(rows: DataFrame, candidates: Sequence[str]) -> DataFrame:
    """Compute the exact distinct count of every candidate column set that has no unique subset.

    Rows are first deduplicated on all columns, and null is treated as a regular value. The sets
    with ``is_unique`` are the minimal keys; ``has_null`` disqualifies a set as a primary key.

    Sets are evaluated from smallest to largest. A row that is unique on a set is unique on all its
    supersets, so supersets of a nearly unique set are evaluated only on its duplicate rows. The
    task count scales with the table to keep task size bounded. ``rows`` is scanned several times.
    """
    aliases = {name: f"cell{index}" for index, name in enumerate(rows.columns)}
    name_by_alias = {
        aliases[field.name]: field.name
        for field in require_fields(rows.schema, candidates)
    }
    comparable_cols = (
        comparable(column).value.alias(aliases[column.name])
        for column in get_typed_columns(rows)
    )
    parts = _partition_for_grouping(
        rows.select(*comparable_cols), list(aliases.values()), rows.count()
    )
    distinct_df = union_all(part.distinct() for part in parts)
    candidates_df = materialize(distinct_df.select(*name_by_alias), "distinct-rows")
    n_rows, *non_null_counts = candidates_df.agg(
        F.count("*"), *map(F.count, name_by_alias)
    ).first()
    nullable = {
        alias
        for alias, n_non_null in zip(name_by_alias, non_null_counts)
        if n_non_null < n_rows
    }

    evaluated: dict[ColumnSet, _Duplicates] = {}
    for size in range(1, len(name_by_alias) + 1):
        column_sets = [
            columns
            for columns in combinations(name_by_alias, size)
            if all(
                subset in evaluated and evaluated[subset].n_rows
                for subset in _immediate_subsets(columns)
            )
        ]
        if column_sets:
            evaluated |= _find_duplicates(candidates_df, n_rows, column_sets, evaluated)

    report = [
        (
            ",".join(name_by_alias[alias] for alias in columns),
            n_rows,
            n_rows - duplicates.n_rows + duplicates.n_values,
            duplicates.n_rows == 0,
            not nullable.isdisjoint(columns),
        )
        for columns, duplicates in evaluated.items()
    ]
    return create_small_df(rows.sparkSession, report, _REPORT_SCHEMA)


def _immediate_subsets(columns: ColumnSet) -> list[ColumnSet]:
    """Return the non-empty subsets with exactly one column removed."""
    return [subset for subset in combinations(columns, len(columns) - 1) if subset]


def _find_duplicates(
    df: DataFrame,
    n_rows: int,
    column_sets: Sequence[ColumnSet],
    evaluated: dict[ColumnSet, _Duplicates],
) -> dict[ColumnSet, _Duplicates]:
    """Find duplicates for column sets of one size. Sets extending the same subset share a shuffle."""

    def count_rows_to_check(subset: ColumnSet) -> int:
        n_duplicates = evaluated[subset].n_rows
        return (
            n_duplicates
            if n_duplicates <= _NEARLY_UNIQUE_THRESHOLD * n_rows
            else n_rows
        )

    def estimate_cost(subset: ColumnSet) -> tuple[int, int]:
        return count_rows_to_check(subset), evaluated[subset].most_rows

    by_subset: dict[ColumnSet, dict[int, ColumnSet]] = defaultdict(dict)
    for set_no, columns in enumerate(column_sets):
        by_subset[min(_immediate_subsets(columns), key=estimate_cost, default=columns)][
            set_no
        ] = columns

    def get_rows_to_check(subset: ColumnSet) -> DataFrame:
        if count_rows_to_check(subset) == n_rows:
            return df
        is_skewed = exceeds_skew_threshold(evaluated[subset].most_rows)
        matched_df = rows_identical(
            df, evaluated[subset].values, subset, may_repeat=is_skewed
        )
        return materialize(matched_df, "suspects") if is_skewed else matched_df

    def compute_counts(subset: ColumnSet) -> DataFrame:
        if subset not in evaluated:
            return _count_values(df, subset, by_subset[subset], n_rows)
        return _count_values(
            get_rows_to_check(subset), subset, by_subset[subset], *estimate_cost(subset)
        )

    counts_df = union_all(concurrent_map(df.sparkSession, compute_counts, by_subset))
    duplicate_counts = counts_df.filter(F.col("count") > 1)
    duplicates_df = materialize(duplicate_counts, "repeats", partition_by=["set_no"])
    totals_df = duplicates_df.groupBy("set_no").agg(
        F.count("*"), F.sum("count"), F.max("count")
    )
    stats_by_set = {set_no: stats for set_no, *stats in totals_df.collect()}
    return {
        columns: _Duplicates(
            duplicates_df.filter(F.col("set_no") == set_no),
            *stats_by_set.get(set_no, ()),
        )
        for set_no, columns in enumerate(column_sets)
    }


def _count_values(
    rows: DataFrame,
    shared_cols: ColumnSet,
    column_sets: dict[int, ColumnSet],
    n_rows: int,
    max_group_size: int | None = None,
) -> DataFrame:
    """Return the ``count`` of each value combination for column sets that include ``shared_cols``.

    Rows are shuffled once on the shared columns, then exploded into one row per set. Rows with a
    skewed shared value are exploded first, so their other columns can spread them across partitions.
    """
    used_cols = {name for columns in column_sets.values() for name in columns}
    extra_cols = [
        name for name in rows.columns if name in used_cols and name not in shared_cols
    ]
    group_cols = ["set_no", *shared_cols, *extra_cols]

    def build_set_struct(set_no: int) -> Column:
        values = (
            F.when(F.lit(name in column_sets[set_no]), F.col(name)).alias(name)
            for name in extra_cols
        )
        return F.struct(F.lit(set_no).alias("set_no"), *values)

    def explode_sets(part: DataFrame) -> DataFrame:
        return part.select(
            *shared_cols, F.inline(F.array(*map(build_set_struct, column_sets)))
        )

    parts = list(
        map(
            explode_sets,
            _partition_for_grouping(
                rows, shared_cols, n_rows, max_group_size, len(column_sets)
            ),
        )
    )
    if extra_cols and len(parts) > 1:
        balanced_df, skewed_df = parts
        parts = [
            balanced_df,
            *_partition_for_grouping(skewed_df, group_cols, skewed_df.count()),
        ]
    counts_df = union_all(part.groupBy(*group_cols).count() for part in parts)
    unused_fields = (field for field in rows.schema if field.name not in used_cols)
    return counts_df.select(
        "*", *(F.lit(None).cast(f.dataType).alias(f.name) for f in unused_fields)
    )


def _partition_for_grouping(
    rows: DataFrame,
    by: Sequence[str],
    n_rows: int,
    max_group_size: int | None = None,
    groups_per_row: int = 1,
) -> list[DataFrame]:
    """Split rows into one or two DataFrames, disjoint on ``by``, for grouping in bounded memory.

    The first is repartitioned on ``by`` with a partition count based on its size, so grouping it
    needs no further shuffle. The second, if present, holds the few skewed hash buckets. It is not
    repartitioned, since partial aggregation combines its many equal values before the shuffle.
    Passing ``max_group_size``, the row count of the most frequent value, can skip the skew check.
    """
    n_tasks = choose_partition_count(
        rows.sparkSession, n_rows * groups_per_row * _ENTRIES_PER_GROUP
    )
    bucket = F.pmod(F.xxhash64(*by), F.lit(n_tasks * _BUCKETS_PER_TASK))

    def is_skewed(size: int | Column) -> bool | Column:
        return exceeds_skew_threshold(size) & (
            size > n_rows // (n_tasks * SPLITS_PER_TASK)
        )

    if is_skewed(max_group_size or n_rows):
        skewed_buckets = rows.groupBy(bucket).count().filter(is_skewed(F.col("count")))
        if bucket_ids := [bucket_id for bucket_id, _ in skewed_buckets.collect()]:
            in_skewed_bucket = bucket.isin(bucket_ids)
            return [
                rows.filter(~in_skewed_bucket).repartition(n_tasks, *by),
                rows.filter(in_skewed_bucket),
            ]
    return [rows.repartition(n_tasks, *by)]
