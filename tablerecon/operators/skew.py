"""Skew-aware windows and joins, for data where one group may hold a large share of the rows.

A regular window or join sends an entire group to one task. These helpers first count the rows
per group, which is cheap thanks to partial aggregation, and then split the hot groups across
many tasks. The results are identical to those of a regular window or join.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tablerecon.functions.columns import (
    column_at,
    get_typed_columns,
    count_boundaries_below,
    quote_columns,
)
from tablerecon.functions.hashing import fast_hash
from tablerecon.operators.ordering import choose_partition_count, compute_split_points
from tablerecon.session import fits_broadcast
from tablerecon.sources.scratch import materialize

HOT_GROUP_ROWS = 10_000

# Splits are hash partitioned, so several are needed per task to balance the load.
SPLITS_PER_TASK = 8
MAX_SPLITS = 16_384

SALT_COL = "__salt"
BLOCK_COL = "__block"

_GROUP = "__group"
_PIECES = "__pieces"
_SPREAD = "__spread"
_LANE = "__lane"
_BYTES_PER_HOT_GROUP = 12

# Maximum number of buckets a group is spread over when joining to the hot group table.
_LOOKUP_BUCKETS = 1_024


@dataclass(frozen=True, eq=False)
class HotGroups:
    """The hot groups of a DataFrame, as a materialized table of group hashes and split counts."""

    group_hash: Column
    table: DataFrame
    n_groups: int
    pieces: int

    def salt(self, rows: DataFrame, salt_source: Column) -> DataFrame:
        """Add ``SALT_COL`` by hashing ``salt_source``, which should vary within each hot group.

        Salts start at 1 in hot groups and are 0 in all other groups.
        """
        salt_value = F.pmod(_SPREAD, _PIECES).cast("int") + 1
        salted_df = self._with_pieces(rows, salt_source).withColumn(
            SALT_COL, F.zeroifnull(salt_value)
        )
        return salted_df.drop(_SPREAD, _PIECES)

    def replicate(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each hot group's single lookup row once per ``SALT_COL`` value."""
        salts = F.coalesce(F.sequence(F.lit(1), F.col(_PIECES)), F.lit([0]))
        replicated_df = self._with_pieces(lookup_df, self.group_hash).withColumn(
            SALT_COL, F.explode(salts)
        )
        return replicated_df.drop(_SPREAD, _PIECES)

    def _with_pieces(self, rows: DataFrame, salt_source: Column) -> DataFrame:
        keyed_df = rows.withColumns(
            {_GROUP: self.group_hash, _SPREAD: F.xxhash64(salt_source)}
        )
        if fits_broadcast(rows.sparkSession, self.n_groups * _BYTES_PER_HOT_GROUP):
            return keyed_df.join(F.broadcast(self.table), _GROUP, "left").drop(_GROUP)
        n_buckets = min(self.pieces, _LOOKUP_BUCKETS)
        buckets_df = self.table.withColumn(
            _LANE, F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))
        )
        keyed_df = keyed_df.withColumn(
            _LANE, F.pmod(_SPREAD, F.lit(n_buckets)).cast("int")
        )
        return keyed_df.join(buckets_df, [_GROUP, _LANE], "left").drop(_GROUP, _LANE)


def exceeds_skew_threshold(n_rows: int | Column) -> bool | Column:
    """Return whether a group with ``n_rows`` rows is large enough to split."""
    return n_rows > HOT_GROUP_ROWS


def find_hot_groups(rows: DataFrame, by: Sequence[str]) -> HotGroups | None:
    """Return the groups that exceed the skew threshold, or None if there are none.

    Groups are identified by hash. A collision is harmless: it only splits a small group as well.
    """
    group_hash = fast_hash(get_typed_columns(rows, by))
    return _build_hot_groups(group_hash, rows.groupBy(group_hash.alias(_GROUP)).count())


def find_hot_groups_from_counts(
    counts_df: DataFrame, by: Sequence[str], size: str
) -> HotGroups | None:
    """Like :func:`find_hot_groups`, but use per-group counts in ``size`` instead of scanning rows."""
    group_hash = fast_hash(get_typed_columns(counts_df, by))
    n_rows = column_at(size)
    large_groups = counts_df.filter(exceeds_skew_threshold(n_rows)).groupBy(
        group_hash.alias(_GROUP)
    )
    return _build_hot_groups(group_hash, large_groups.agg(F.sum(n_rows).alias("count")))


def _build_hot_groups(group_hash: Column, counts_df: DataFrame) -> HotGroups | None:
    group_size = F.col("count")
    counts_df = materialize(
        counts_df.filter(exceeds_skew_threshold(group_size)), "hot-groups"
    )
    n_groups, n_rows = counts_df.agg(F.count("*"), F.sum(group_size)).first()
    if not n_groups:
        return None
    n_splits = _choose_split_count(counts_df, n_rows)
    splits_per_group = F.ceil(group_size / n_rows * n_splits).cast("int").alias(_PIECES)
    return HotGroups(
        group_hash, counts_df.select(_GROUP, splits_per_group), n_groups, n_splits
    )


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    salt_by: str,
    hot_groups: HotGroups | None,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join to ``lookup_df`` (one row per key), salting the keys in ``hot_groups``.

    ``salt_by`` is a column of ``rows`` that varies within a join key, such as a row id.
    """
    if hot_groups is None:
        return rows.join(lookup_df, list(on), how)
    salted_df = hot_groups.salt(rows, column_at(salt_by))
    return salted_df.join(hot_groups.replicate(lookup_df), [*on, SALT_COL], how).drop(
        SALT_COL
    )


def salted_left_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    salt_by: str,
    n_rows: int | None = None,
) -> DataFrame:
    """Detect the hot keys in ``rows``, then run a left :func:`salted_join`.

    Pass ``n_rows``, if known, to skip detection for small DataFrames.
    """
    hot_groups = (
        find_hot_groups(rows, on)
        if n_rows is None or exceeds_skew_threshold(n_rows)
        else None
    )
    return salted_join(rows, lookup_df, on, salt_by, hot_groups, "left")


@dataclass(frozen=True, eq=False)
class RunningAggregate(ABC):
    """An aggregate over the rows of a group strictly before (or ``after``) the current row."""

    value: Column
    after: bool = False

    @abstractmethod
    def within(self, window: WindowSpec, order: Sequence[str]) -> Column:
        """Return the partial aggregate within a single window partition."""

    @abstractmethod
    def of_block(self, order: Sequence[str]) -> Column:
        """Return the aggregate of an entire block, to be carried over to other blocks."""

    @abstractmethod
    def combine(self, partial: Column, carry: Column) -> Column:
        """Merge the partial result from the row's own block with the carry from other blocks."""

    def _frame(self, window: WindowSpec, order: Sequence[str]) -> WindowSpec:
        # Spark recomputes a shrinking frame for every row, so reverse the sort order instead.
        direction = F.desc if self.after else F.asc
        return window.orderBy(*map(direction, order)).rowsBetween(
            Window.unboundedPreceding, -1
        )


class RunningSum(RunningAggregate):
    """Running sum of the value, or 0 for an empty frame."""

    def within(self, window: WindowSpec, order: Sequence[str]) -> Column:
        return F.sum(self.value).over(self._frame(window, order))

    def of_block(self, order: Sequence[str]) -> Column:
        return F.sum(self.value)

    def combine(self, partial: Column, carry: Column) -> Column:
        return F.zeroifnull(partial) + F.zeroifnull(carry)


class RunningMin(RunningAggregate):
    """Running minimum of the value, or null for an empty frame."""

    def within(self, window: WindowSpec, order: Sequence[str]) -> Column:
        return F.min(self.value).over(self._frame(window, order))

    def of_block(self, order: Sequence[str]) -> Column:
        return F.min(self.value)

    def combine(self, partial: Column, carry: Column) -> Column:
        return F.least(partial, carry)


class Neighbour(RunningAggregate):
    """The value in the previous or next row, like ``lag`` or ``lead``."""

    def within(self, window: WindowSpec, order: Sequence[str]) -> Column:
        # Wrap in a struct to distinguish a null value from a missing adjacent row.
        offset_fn = F.lead if self.after else F.lag
        return offset_fn(F.struct(self.value.alias("value"))).over(
            window.orderBy(*order)
        )

    def of_block(self, order: Sequence[str]) -> Column:
        agg_fn = F.min_by if self.after else F.max_by
        return agg_fn(self.value, F.struct(*order))

    def combine(self, partial: Column, carry: Column) -> Column:
        return F.coalesce(partial, carry)["value"]


@dataclass(frozen=True, eq=False)
class SplitWindow:
    """A ``PARTITION BY by ORDER BY order`` window that splits hot groups into blocks.

    Blocks are processed in parallel, and one summary row per block carries aggregates between them.
    ``by`` columns must not be null, the first ``order`` column must be an integer, and the
    ordering must have no ties. If ``by`` is empty, all rows form one group, which is always split.
    """

    by: tuple[str, ...]
    order: tuple[str, ...]
    hot: HotGroups | None
    cuts: tuple[int, ...]

    @classmethod
    def of(
        cls, rows: DataFrame, by: Sequence[str], order: Sequence[str]
    ) -> SplitWindow:
        """Choose block boundaries. They only affect performance, so any similar data will do."""
        hot_groups, split_points = find_hot_groups(rows, by) if by else None, []
        if hot_groups:
            hot_rows_df = hot_groups.salt(rows, column_at(order[0])).filter(
                F.col(SALT_COL) > 0
            )
            split_points = compute_split_points(
                hot_rows_df, order[0], hot_groups.pieces
            ).collect()
        elif not by:
            split_points = compute_split_points(
                rows, order[0], _choose_split_count(rows, rows.count())
            ).collect()
        return cls(
            tuple(by),
            tuple(order),
            hot_groups,
            tuple(sorted({point.boundary for point in split_points})),
        )

    def blocked(self, rows: DataFrame) -> DataFrame:
        """Add each row's block index as ``BLOCK_COL``, or -1 if its group is not split."""
        order_col = column_at(self.order[0])
        block_index = (
            count_boundaries_below(order_col, self.cuts) if self.cuts else F.lit(-1)
        )
        if self.hot:
            rows = self.hot.salt(rows, order_col)
            block_index = F.when(F.col(SALT_COL) > 0, block_index).otherwise(-1)
        return rows.withColumn(BLOCK_COL, block_index).drop(SALT_COL)

    def annotate(self, rows: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add one column per aggregate, named after its keyword."""
        is_split = bool(self.cuts)
        blocked_df = self.blocked(rows)
        block_window = Window.partitionBy(*quote_columns(self.by), BLOCK_COL)
        order = quote_columns(self.order)
        annotated_df = blocked_df.withColumns(
            {
                f"__near_{name}": agg.within(block_window, order)
                for name, agg in aggregates.items()
            }
        )
        if is_split:
            annotated_df = annotated_df.join(
                self._carry(blocked_df, aggregates), [*self.by, BLOCK_COL], "left"
            )

        def merge_partials(name: str) -> Column:
            carry = F.col(f"__far_{name}") if is_split else F.lit(None)
            return aggregates[name].combine(F.col(f"__near_{name}"), carry).alias(name)

        return annotated_df.select(
            *quote_columns(rows.columns), *map(merge_partials, aggregates)
        )

    def _carry(
        self, blocked_df: DataFrame, aggregates: Mapping[str, RunningAggregate]
    ) -> DataFrame:
        """For each block of a split group, aggregate over the preceding or following blocks."""
        by = quote_columns(self.by)
        order = quote_columns(self.order)
        block_totals, carry_cols = [], []
        for name, agg in aggregates.items():
            block_totals.append(agg.of_block(order).alias(f"__all_{name}"))
            cross_block_agg = replace(agg, value=F.col(f"__all_{name}"))
            carry = cross_block_agg.within(Window.partitionBy(*by), [BLOCK_COL])
            carry_cols.append(carry.alias(f"__far_{name}"))
        return (
            blocked_df.filter(F.col(BLOCK_COL) >= 0)
            .groupBy(*by, BLOCK_COL)
            .agg(*block_totals)
            .select(*by, BLOCK_COL, *carry_cols)
        )


def _choose_split_count(rows: DataFrame, n_rows: int) -> int:
    return min(
        SPLITS_PER_TASK * choose_partition_count(rows.sparkSession, n_rows), MAX_SPLITS
    )
