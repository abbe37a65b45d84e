"""Analyze the impact of a sync on tables linked by foreign keys.

Foreign keys can be heavily skewed toward one parent, so child rows are always aggregated per
parent before being joined to the parent table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablerecon.errors import InvalidKey
from tablerecon.functions.columns import column_at, quote_columns
from tablerecon.model import IDENTICAL, TablePair
from tablerecon.operators.diff import diff_pair
from tablerecon.operators.rowsets import rows_in_both
from tablerecon.operators.summary import COUNT_COLUMNS, n_changes, op_counts
from tablerecon.sources.scratch import materialize


def find_orphans_after_sync(
    children_df: DataFrame, fk_column: str, parent: TablePair
) -> DataFrame:
    """Find ``fk_column`` values in the source's child rows that have no parent in the source.

    Sync scripts run with foreign key checks disabled, so these would otherwise go undetected.
    Returns ``parent_id``, ``n_children`` and ``deleted_by_sync``, which is true if the parent
    currently exists in the target.
    """
    if len(parent.keys) != 1:
        raise InvalidKey(
            f"table {parent.name} needs a key of one column to be linked to"
        )
    parent_ids = parent.map(
        lambda df: df.select(column_at(parent.keys[0]).alias("parent_id"))
    )
    return (
        children_df.select(column_at(fk_column).alias("parent_id"))
        .filter(F.isnotnull("parent_id"))
        .groupBy("parent_id")
        .agg(F.count("*").alias("n_children"))
        .join(parent_ids.source, "parent_id", "left_anti")
        .join(
            parent_ids.target.withColumn("in_target", F.lit(True)), "parent_id", "left"
        )
        .select(
            "parent_id", "n_children", F.isnotnull("in_target").alias("deleted_by_sync")
        )
    )


def diff_with_children(
    parent: TablePair, child: TablePair, fk_columns: Sequence[str]
) -> DataFrame:
    """Return the parents that changed or have changed children, with child counts per operation.

    ``fk_columns`` are the child columns that reference the parent's key. ``parent_op`` is
    ``absent`` when children reference a parent that is missing from both sides.
    """
    parent_ops_df = diff_pair(parent, keep_identical=True).select(
        "key.*", F.col("op").alias("parent_op")
    )
    child_counts_df = _count_changes_by_parent(
        diff_pair(child, keep_identical=True), fk_columns, parent.keys
    )
    return (
        parent_ops_df.join(child_counts_df, list(parent.keys), "full_outer")
        .filter((F.col("parent_op") != IDENTICAL) | (n_changes() > 0))
        .fillna({"parent_op": "absent", **dict.fromkeys(COUNT_COLUMNS, 0)})
    )


def most_changed_parents(
    parent: TablePair,
    child: TablePair,
    fk_columns: Sequence[str],
    label_column: str,
    top_n: int = 100,
) -> DataFrame:
    """Return the ``top_n`` parents by number of child changes, breaking ties by ascending key.

    ``seq_no`` is the rank. ``label_column`` is read from the source, falling back to the target.
    """
    key_columns = quote_columns(parent.keys)
    sort_order = [F.desc("n_changes"), *key_columns]
    # Apply the limit first so the unpartitioned window only processes the top rows.
    top_parents_df = (
        _count_changes_by_parent(diff_pair(child), fk_columns, parent.keys)
        .withColumn("n_changes", n_changes())
        .orderBy(*sort_order)
        .limit(top_n)
        .withColumn("seq_no", F.row_number().over(Window.orderBy(*sort_order)))
    )
    top_parents_df = materialize(top_parents_df, "most-changed")

    def select_labels(df: DataFrame, alias: str) -> DataFrame:
        return rows_in_both(
            df.select(*key_columns, column_at(label_column).alias(alias)),
            top_parents_df,
            parent.keys,
        )

    return (
        top_parents_df.join(
            select_labels(parent.source, "__new"), list(parent.keys), "left"
        )
        .join(select_labels(parent.target, "__old"), list(parent.keys), "left")
        .withColumn(label_column, F.coalesce("__new", "__old"))
        .select(
            *key_columns,
            "seq_no",
            column_at(label_column),
            "n_insert",
            "n_update",
            "n_delete",
            "n_changes",
        )
    )


def _count_changes_by_parent(
    changes: DataFrame, fk_columns: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Count child changes by the source row's parent key, or the target row's for deletes."""
    row = F.coalesce("new", "old")
    parent_key = (
        row[column].alias(key) for column, key in zip(fk_columns, keys, strict=True)
    )
    return changes.groupBy(*parent_key).agg(*op_counts())
