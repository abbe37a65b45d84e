"""Column-level profiling of the differences between source and target tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablerecon.frames import aggregate_to_rows, prepend_labels, union_all
from tablerecon.functions.columns import TypedColumn, get_typed_columns
from tablerecon.functions.equality import comparable
from tablerecon.functions.hashing import fast_hash
from tablerecon.functions.ranges import integer_div
from tablerecon.functions.text import canonical
from tablerecon.model import TablePair
from tablerecon.operators.diff import diff_pair
from tablerecon.operators.ordering import aggregate_partial_sketches
from tablerecon.operators.schema import SIDES, align_columns

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14

_PROFILE_METRICS = ("n_null", "n_distinct", "min_text", "max_text", "total_bytes")


def column_change_profile(pairs: Sequence[TablePair]) -> DataFrame:
    """Count how often each non-key column differs among the keys present on both sides.

    ``n_to_null`` and ``n_from_null`` count the values that a sync would change to and from null.
    ``n_alone`` counts the rows in which no other column differs.
    """

    def build_metrics(new: TypedColumn, old: TypedColumn) -> Column:
        is_changed = F.array_contains("changed", new.name)
        return F.struct(
            F.lit(new.name).alias("column_name"),
            F.count("*").alias("n_shared"),
            F.count_if(is_changed).alias("n_changed"),
            F.count_if(is_changed & new.value.isNull()).alias("n_to_null"),
            F.count_if(is_changed & old.value.isNull()).alias("n_from_null"),
            F.count_if(is_changed & (F.size("changed") == 1)).alias("n_alone"),
        )

    def profile_pair(pair: TablePair) -> DataFrame:
        shared_df = diff_pair(pair, keep_identical=True, shared_only=True)
        new, old = (
            get_typed_columns(shared_df, without=pair.keys, within=side)
            for side in ("new", "old")
        )
        return prepend_labels(
            aggregate_to_rows(shared_df, map(build_metrics, new, old)),
            table_name=pair.name,
        )

    pairs_with_values = (
        pair for pair in pairs if len(pair.source.columns) > len(pair.keys)
    )
    changed_share = F.try_divide("n_changed", "n_shared")
    return union_all(map(profile_pair, pairs_with_values)).withColumn(
        "changed_share", changed_share
    )


def compare_column_profiles(pairs: Sequence[TablePair]) -> DataFrame:
    """Compute exact metrics for every column on each side, without joining rows.

    Returns ``n_null``, ``n_distinct``, ``min_text``, ``max_text`` and ``total_bytes`` per
    ``side``, plus ``same_profile``, which is true if all five match. A single scan counts the
    values of all columns; only the distinct values are then converted to text.
    """
    metrics = F.struct(*_PROFILE_METRICS)
    column_window = Window.partitionBy("table_name", "column_name")
    same_profile = F.min(metrics).over(column_window) == F.max(metrics).over(
        column_window
    )
    return _profile_each_side(pairs, _exact_profile).select(
        "table_name",
        "column_name",
        "side",
        *_PROFILE_METRICS,
        same_profile.alias("same_profile"),
    )


def approx_distinct_values(pairs: Sequence[TablePair]) -> DataFrame:
    """Return each column's exact non-null count and approximate distinct count, per side."""
    pivoted_metrics = (
        F.max(F.when(F.col("side") == side, F.col(metric))).alias(f"{side}_{metric}")
        for metric in ("filled", "distinct")
        for side in SIDES
    )
    return (
        _profile_each_side(pairs, _sketched_profile)
        .groupBy("table_name", "column_name")
        .agg(*pivoted_metrics)
    )


def _exact_profile(rows: DataFrame) -> DataFrame:
    cols_by_alias = {
        f"cell{index}": comparable(column)
        for index, column in enumerate(get_typed_columns(rows))
    }
    counts_df = (
        rows.select(
            *(column.value.alias(alias) for alias, column in cols_by_alias.items())
        )
        .groupingSets([[alias] for alias in cols_by_alias], *cols_by_alias)
        .agg(F.count("*").alias("n"))
    )
    # Each column is null in the other columns' grouping sets, and each row is counted once per column.
    frequency = F.col("n")
    n_rows = integer_div(F.zeroifnull(F.sum(frequency)), len(cols_by_alias))

    def build_metrics(alias: str, column: TypedColumn) -> Column:
        def to_text(value: Column) -> Column:
            return canonical(column.with_value(value))

        n_non_null = F.zeroifnull(F.sum(F.when(F.isnotnull(alias), frequency)))
        n_bytes = F.sum(frequency * F.octet_length(to_text(F.col(alias))))
        return F.struct(
            F.lit(column.name).alias("column_name"),
            (n_rows - n_non_null).alias("n_null"),
            F.count(alias).alias("n_distinct"),
            to_text(F.min(alias)).alias("min_text"),
            to_text(F.max(alias)).alias("max_text"),
            F.zeroifnull(n_bytes).alias("total_bytes"),
        )

    return aggregate_to_rows(
        counts_df, map(build_metrics, cols_by_alias, cols_by_alias.values())
    )


def _sketched_profile(rows: DataFrame) -> DataFrame:
    partial_aggs, metric_structs = [], []
    for index, column in enumerate(get_typed_columns(rows)):
        # Hash values first, since the HLL sketch ignores empty strings and supports few types.
        hashed = F.when(column.value.isNotNull(), fast_hash([column]))
        partial_aggs.append(F.count(column.value).alias(f"filled{index}"))
        partial_aggs.append(
            F.hll_sketch_agg(hashed, _DISTINCT_SKETCH_BITS).alias(f"sketch{index}")
        )
        n_non_null = F.zeroifnull(F.sum(f"filled{index}"))
        approx_distinct = F.hll_sketch_estimate(F.hll_union_agg(f"sketch{index}"))
        metric_structs.append(
            F.struct(
                F.lit(column.name).alias("column_name"),
                n_non_null.alias("filled"),
                F.least(n_non_null, approx_distinct).alias("distinct"),
            )
        )
    return aggregate_to_rows(
        aggregate_partial_sketches(rows, *partial_aggs), metric_structs
    )


def _profile_each_side(
    pairs: Sequence[TablePair], profile_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    return union_all(
        prepend_labels(profile_fn(rows), table_name=pair.name, side=side)
        for pair in pairs
        for rows, side in zip(align_columns(pair.source, pair.target), SIDES)
    )
