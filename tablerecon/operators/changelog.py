"""Change log (CDC) operators: compaction, continuity checks and point-in-time replay.

A log may contain duplicate or invalid entries, and may be heavily skewed towards one key.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablerecon.functions.columns import (
    any_null,
    column_at,
    get_typed_column,
    get_typed_columns,
    quote_column,
    quote_columns,
    to_struct,
)
from tablerecon.functions.equality import exactly_equal
from tablerecon.functions.times import timestamp_literal
from tablerecon.model import DELETE, INSERT, UPDATE
from tablerecon.operators.diff import classify_changes, diff_table, filter_changes
from tablerecon.operators.keys import get_latest_rows
from tablerecon.operators.rowsets import rows_in_both, rows_to_insert
from tablerecon.operators.skew import Neighbour, RunningSum, SplitWindow


@dataclass(frozen=True)
class LogLayout:
    """The column names of a change log.

    ``position`` orders the entries; entries with the same position are duplicates. ``action`` is
    ``insert``, ``update`` or ``delete``. The row's new image is stored in the ``values``
    columns, and its old image in the same columns prefixed with ``old_prefix``.
    """

    keys: tuple[str, ...]
    values: tuple[str, ...]
    position: str
    action: str
    committed: str
    received: str
    old_prefix: str = "old_"

    @property
    def is_valid(self) -> Column:
        """Whether an entry has no null key columns and a known action; never null."""
        is_known_action = column_at(self.action).isin(INSERT, UPDATE, DELETE)
        return ~any_null([*self.keys, self.action]) & is_known_action

    def key(self, df: DataFrame) -> Column:
        """Return the key of a log entry or table row as a struct."""
        return to_struct(get_typed_columns(df, self.keys))

    def row(self, table: DataFrame) -> Column:
        """Return the key and value columns of a table row as a struct."""
        return to_struct(get_typed_columns(table, self.keys + self.values))

    def new_image(self, log: DataFrame) -> Column:
        """Return the row after the change, or null for a delete."""
        return F.when(column_at(self.action) != DELETE, self.row(log))

    def old_image(self, log: DataFrame) -> Column:
        """Return the row before the change, or null for an insert."""
        old_values = [
            column.with_value(column_at(self.old_prefix + column.name))
            for column in get_typed_columns(log, self.values)
        ]
        row = to_struct(get_typed_columns(log, self.keys) + old_values)
        return F.when(column_at(self.action) != INSERT, row)


def get_valid_entries(log: DataFrame, layout: LogLayout) -> DataFrame:
    """Return the valid entries, deduplicated by position."""
    return log.filter(layout.is_valid).dropDuplicates([layout.position])


def log_to_changes(entries: DataFrame, layout: LogLayout) -> DataFrame:
    """Convert valid entries to a change set with ``position``; no-op updates are ``identical``."""
    images = entries.select(
        column_at(layout.position).alias("position"),
        layout.key(entries).alias("key"),
        layout.new_image(entries).alias("new"),
        layout.old_image(entries).alias("old"),
    )
    return classify_changes(images, ignore=layout.keys)


def compute_net_changes(log: DataFrame, layout: LogLayout) -> DataFrame:
    """Compact the log into the minimal equivalent change set, with ``n_entries`` per key."""
    position = column_at(layout.position)
    net_images = (
        get_valid_entries(log, layout)
        .groupBy(*quote_columns(layout.keys))
        .agg(
            F.max_by(layout.new_image(log), position).alias("__new"),
            F.min_by(layout.old_image(log), position).alias("__old"),
            F.count("*").alias("__entries"),
        )
        .select(layout.key(log), "__new", "__old", "__entries")
        .toDF("key", "new", "old", "n_entries")
    )
    return filter_changes(classify_changes(net_images, ignore=layout.keys))


def find_chain_breaks(table: DataFrame, log: DataFrame, layout: LogLayout) -> DataFrame:
    """Find entries whose old image differs from the previous state, a sign of lost entries.

    Returns the position, the key, ``previous_position`` and the ``problem``: ``row_exists``
    for an insert, ``row_missing`` or ``stale_image`` for an update or delete.
    """
    timeline, key_window = _build_timeline(table, log, layout)
    with_previous = key_window.annotate(
        timeline, before=Neighbour(F.struct("position", "new"))
    )
    actual = get_typed_column(with_previous, "old")
    expected = get_typed_column(with_previous, "new", within="before")
    problem = (
        F.when(actual.value.isNull(), "row_exists")
        .when(expected.value.isNull(), "row_missing")
        .otherwise("stale_image")
    )
    return with_previous.filter(
        F.isnotnull("position") & ~exactly_equal(actual, expected)
    ).select(
        F.col("position").alias(layout.position),
        *(F.col(column).alias(key) for column, key in zip(key_window.by, layout.keys)),
        problem.alias("problem"),
        F.col("before.position").alias("previous_position"),
    )


def build_row_history(table: DataFrame, log: DataFrame, layout: LogLayout) -> DataFrame:
    """Build an SCD Type 2 history with ``version_no``, ``valid_from`` and ``valid_to``.

    ``valid_from`` is null for the table's initial rows and ``valid_to`` for current rows. No-op
    entries do not create a version. Rows without log entries bypass the window operations.
    """
    timeline, key_window = _build_timeline(table, log, layout)
    with_previous = key_window.annotate(
        timeline.drop("old"), before=Neighbour(F.col("new"))
    )
    transitions = with_previous.filter(
        ~exactly_equal(*get_typed_columns(with_previous, ["new", "before"]))
    )
    intervals = key_window.annotate(
        transitions.drop("before"),
        earlier_versions=RunningSum(F.isnotnull("new").cast("int")),
        valid_to=Neighbour(F.col("committed"), after=True),
    )
    versions = intervals.filter(F.isnotnull("new")).select(
        *(quote_column("new", key) for key in layout.keys),
        (F.col("earlier_versions") + 1).cast("int").alias("version_no"),
        *(quote_column("new", value) for value in layout.values),
        F.col("committed").alias("valid_from"),
        "valid_to",
    )
    unlogged_rows = rows_to_insert(
        table, _get_logged_keys(log, layout), layout.keys
    ).select(*quote_columns(layout.keys + layout.values), F.lit(1).alias("version_no"))
    return versions.unionByName(unlogged_rows, allowMissingColumns=True)


def diff_as_of(
    source: DataFrame,
    target: DataFrame,
    log: DataFrame,
    layout: LogLayout,
    as_of: datetime,
) -> DataFrame:
    """Compare the target with the state of the source just before ``as_of``.

    Returns the key, ``op``, and ``was_in_sync``, which distinguishes changes made since the
    source snapshot from pre-existing drift. The rolled-forward source is never built: keys
    that appear in the log are compared separately and override the snapshot diff.
    """
    committed = get_typed_column(log, layout.committed)
    log = log.filter(committed.value < timestamp_literal(as_of, committed.type))
    keys = list(layout.keys)
    key_columns = quote_columns(layout.keys)

    latest_entries = get_latest_rows(log.filter(layout.is_valid), keys, layout.position)
    new_images = latest_entries.select(*key_columns, layout.new_image(log).alias("new"))
    target_rows = rows_in_both(target, _get_logged_keys(log, layout), keys).select(
        *key_columns, layout.row(target).alias("old")
    )
    logged_changes = classify_changes(new_images.join(target_rows, keys, "left"))
    logged_ops = logged_changes.select(*key_columns, F.col("op").alias("__now"))
    snapshot_ops = diff_table(source, target, keys).select(
        "key.*", F.col("op").alias("__before")
    )
    merged_ops = snapshot_ops.join(logged_ops, keys, "full_outer").select(
        *key_columns,
        F.coalesce("__now", "__before").alias("op"),
        F.isnull("__before").alias("was_in_sync"),
    )
    return filter_changes(merged_ops)


def _get_logged_keys(log: DataFrame, layout: LogLayout) -> DataFrame:
    return log.filter(layout.is_valid).select(*quote_columns(layout.keys)).distinct()


def _build_timeline(
    table: DataFrame, log: DataFrame, layout: LogLayout
) -> tuple[DataFrame, SplitWindow]:
    """Union the valid entries with their keys' initial table rows, and build a per-key window.

    The initial rows have a null position, so they sort first.
    """
    key_aliases = [f"key{i}" for i in range(len(layout.keys))]
    keys = [column_at(key).alias(name) for key, name in zip(layout.keys, key_aliases)]
    position = column_at(layout.position).alias("position")
    entries = get_valid_entries(log, layout).select(
        *keys,
        position,
        column_at(layout.committed).alias("committed"),
        layout.new_image(log).alias("new"),
        layout.old_image(log).alias("old"),
    )
    initial_rows = rows_in_both(
        table, _get_logged_keys(log, layout), layout.keys
    ).select(*keys, layout.row(table).alias("new"))
    key_positions = log.filter(layout.is_valid).select(*keys, position)
    key_window = SplitWindow.of(key_positions, key_aliases, ["position"])
    return entries.unionByName(initial_rows, allowMissingColumns=True), key_window
