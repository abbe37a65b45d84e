"""Targeted source-to-target comparisons, each cheaper than computing a full change set."""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablerecon.functions.columns import (
    alias_columns,
    all_of,
    get_typed_columns,
    quote_column,
    quote_columns,
)
from tablerecon.functions.equality import comparable
from tablerecon.model import DELETE, INSERT
from tablerecon.operators.diff import diff_table, list_versions
from tablerecon.operators.schema import align_columns
from tablerecon.operators.skew import SALT_COL, find_hot_groups


def rows_to_insert(
    source: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return source rows whose key is not in the target. Only the target's key columns are read."""
    return _join_on_columns(source, target, keys, operator.eq, "left_anti")


def rows_to_delete(
    source: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct target keys that are not in the source. Only key columns are read."""
    return rows_to_insert(target.select(*quote_columns(keys)), source, keys).distinct()


def rows_in_both(
    source: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return source rows whose key exists in the target, regardless of non-key values."""
    return _join_on_columns(source, target, keys, operator.eq, "left_semi")


def rows_to_update(
    source: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``new_<c>`` and ``old_<c>`` values of rows that match on key but differ."""
    versions_df = list_versions(diff_table(source, target, keys, shared_only=True))
    return versions_df.drop("op", "changed_columns")


def rows_identical(
    source: DataFrame,
    target: DataFrame,
    columns: Sequence[str] | None = None,
    *,
    may_repeat: bool = True,
) -> DataFrame:
    """Return source rows that also occur in the target. Requires no key and keeps duplicates.

    Set ``may_repeat=False`` if the columns include a key. This skips skew detection, which looks
    for rows with so many duplicates that they must be salted across several tasks.
    """
    return _join_by_content(
        source, target, columns or source.columns, may_repeat, "left_semi"
    )


def rows_new_or_changed(
    source: DataFrame,
    target: DataFrame,
    columns: Sequence[str] | None = None,
    *,
    may_repeat: bool = True,
) -> DataFrame:
    """Return source rows that are not in the target; the complement of :func:`rows_identical`."""
    return _join_by_content(
        source, target, columns or source.columns, may_repeat, "left_anti"
    )


def diff_keyless(source: DataFrame, target: DataFrame, line: str) -> DataFrame:
    """Diff two tables as multisets, returning how many copies of each row to insert or delete.

    ``line`` names a row label column that is excluded from the comparison; ``first_line`` is its
    minimum among identical rows. Duplicates are partially aggregated before the shuffle.
    """
    source, target = align_columns(source, target)
    combined_df = source.withColumn("__in_source", F.lit(True)).union(
        target.withColumn("__in_source", F.lit(False))
    )
    content_columns = map(comparable, get_typed_columns(source, without=[line]))
    counts_df = combined_df.groupBy(
        *alias_columns(content_columns, prefix="__content_")
    ).agg(
        F.min(quote_column(line)).alias("first_line"),
        F.count_if("__in_source").alias("n_source"),
        F.count_if(~F.col("__in_source")).alias("n_target"),
    )
    count_diff = F.col("n_source") - F.col("n_target")
    return counts_df.filter(count_diff != 0).select(
        "first_line",
        "n_source",
        "n_target",
        F.when(count_diff > 0, INSERT).otherwise(DELETE).alias("op"),
        F.abs(count_diff).alias("n_rows"),
    )


def _join_by_content(
    left_df: DataFrame,
    right_df: DataFrame,
    columns: Sequence[str],
    may_repeat: bool,
    how: str,
) -> DataFrame:
    left_aligned, right_aligned = align_columns(
        left_df.select(*quote_columns(columns)), right_df
    )
    hot_groups = (
        find_hot_groups(left_aligned.union(right_aligned), columns)
        if may_repeat
        else None
    )
    if hot_groups is None:
        return _join_on_columns(left_df, right_aligned, columns, F.equal_null, how)
    # Salt by partition ID: duplicates differ only in location, and a retried task reads the same rows.
    left_salted, right_salted = (
        hot_groups.salt(df, F.spark_partition_id()) for df in (left_df, right_aligned)
    )
    deduplicated_df = (
        right_salted.filter(F.col(SALT_COL) > 0)
        .groupBy(
            *(comparable(column).value for column in get_typed_columns(right_aligned))
        )
        .agg(F.first(F.struct(*quote_columns(right_aligned.columns))).alias("__row"))
        .select("__row.*")
    )
    replicated_df = hot_groups.replicate(
        right_salted.filter(F.col(SALT_COL) == 0).drop(SALT_COL).union(deduplicated_df)
    )
    return _join_on_columns(
        left_salted, replicated_df, [*columns, SALT_COL], F.equal_null, how
    ).drop(SALT_COL)


def _join_on_columns(
    left_df: DataFrame,
    right_df: DataFrame,
    columns: Sequence[str],
    equals: Callable[[Column, Column], Column],
    how: str,
) -> DataFrame:
    _, right_df = align_columns(left_df.select(*quote_columns(columns)), right_df)
    left_columns, right_columns = (
        get_typed_columns(right_df, alias=side) for side in ("ours", "theirs")
    )
    condition = all_of(
        equals(comparable(left).value, comparable(right).value)
        for left, right in zip(left_columns, right_columns)
    )
    return left_df.alias("ours").join(right_df.alias("theirs"), condition, how)
