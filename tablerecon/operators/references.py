"""Preserve referential integrity when changing tables linked by foreign keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from graphlib import CycleError, TopologicalSorter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablerecon.errors import InvalidKey, SchemaMismatch
from tablerecon.functions.columns import (
    column_at,
    get_typed_column,
    get_typed_columns,
    quote_columns,
    to_struct,
)
from tablerecon.model import DELETE, INSERT, TablePair
from tablerecon.operators.apply import apply_changes
from tablerecon.operators.diff import written_value
from tablerecon.operators.skew import salted_left_join
from tablerecon.sources.scratch import materialize


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key from ``table.column`` to the single-column primary key of ``parent``."""

    table: str
    column: str
    parent: str

    def check(self, pairs: Mapping[str, TablePair]) -> None:
        """Raise if this foreign key is not valid for the given tables."""
        if not {self.table, self.parent} <= pairs.keys():
            raise SchemaMismatch(f"the reference {self} names a missing table")
        if self.column not in pairs[self.table].source.columns:
            raise SchemaMismatch(f"the reference {self} names a missing column")
        if len(pairs[self.parent].keys) != 1:
            raise InvalidKey(
                f"table {self.parent} needs a key of one column to be linked to"
            )

    def __str__(self) -> str:
        return f"{self.table}.{self.column} -> {self.parent}"


def topological_sort_tables(
    pairs: Mapping[str, TablePair], foreign_keys: Sequence[ForeignKey]
) -> list[str]:
    """Return the table names in dependency order, parents before children."""
    graph = TopologicalSorter(dict.fromkeys(pairs, ()))
    for fk in foreign_keys:
        fk.check(pairs)
        graph.add(fk.table, fk.parent)
    try:
        return list(graph.static_order())
    except CycleError as error:
        raise SchemaMismatch(
            f"references form a ring: {', '.join(error.args[1])}"
        ) from None


def flag_blocked_changes(
    pairs: Mapping[str, TablePair],
    changes: Mapping[str, DataFrame],
    foreign_keys: Sequence[ForeignKey],
) -> dict[str, DataFrame]:
    """Add ``blocked_by`` to each table's changes: a foreign key the change would violate, or null.

    An insert or update is blocked if it sets a foreign key to a parent row that is missing from
    the source or whose insert is blocked. A delete is blocked if the row is still referenced
    after all unblocked changes are applied.
    """
    table_order = topological_sort_tables(pairs, foreign_keys)
    is_blocked = F.isnotnull("blocked_by")
    null_reason = F.lit(None).cast("string")
    flagged = {
        name: changes[name].withColumn("blocked_by", null_reason)
        for name in table_order
    }

    def flag_violations(
        table: str, fk: ForeignKey, value: Column, blocked_keys_df: DataFrame
    ) -> None:
        reasons_df = blocked_keys_df.toDF("__value").withColumn(
            "__reason", F.lit(str(fk))
        )
        df = flagged[table].withColumn("__value", value)
        df = salted_left_join(df, reasons_df, ["__value"], salt_by="key")
        df = df.withColumn("blocked_by", F.coalesce("blocked_by", "__reason"))
        flagged[table] = materialize(df.drop("__value", "__reason"), "held-changes")

    for fk in sorted(foreign_keys, key=lambda fk: table_order.index(fk.table)):
        parent = pairs[fk.parent]
        fk_value = written_value(fk.column)
        blocked_inserts_df = flagged[parent.name].filter(
            is_blocked & (F.col("op") == INSERT)
        )
        referenced_keys_df = flagged[fk.table].select(fk_value.alias("parent")).dropna()
        missing_keys_df = referenced_keys_df.subtract(
            parent.source.select(*quote_columns(parent.keys))
        )
        flag_violations(
            fk.table,
            fk,
            fk_value,
            missing_keys_df.union(blocked_inserts_df.select("key.*")),
        )
    for fk in sorted(foreign_keys, key=lambda fk: -table_order.index(fk.parent)):
        deleted_key = F.when(
            F.col("op") == DELETE, column_at("key", *pairs[fk.parent].keys)
        )
        unblocked_df = flagged[fk.table].filter(~is_blocked)
        children_df = apply_changes(pairs[fk.table].target, unblocked_df)
        keys_in_use_df = children_df.select(column_at(fk.column)).distinct()
        flag_violations(fk.parent, fk, deleted_key, keys_in_use_df)
    return flagged


def remap_keys(
    df: DataFrame, keys: Sequence[str], column: str, key_map: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Remap the values of ``column`` from ``old_key`` to ``new_key`` using ``key_map``.

    A row is left unchanged if its new primary key already exists in the table. Returns the
    updated table, and the ``old_key`` and current ``key`` structs of each remapped row.
    """
    key_columns, column = get_typed_columns(df, keys), get_typed_column(df, column).name
    new_key_columns = (
        c.with_value(F.col("new_key")) if c.name == column else c for c in key_columns
    )
    keys_df = df.select(
        to_struct(key_columns).alias("__key"), column_at(column).alias("old_key")
    )
    key_updates_df = (
        salted_left_join(keys_df, key_map, ["old_key"], salt_by="__key")
        .filter(F.isnotnull("new_key"))
        .select("__key.*", "__key", "new_key")
        .select(
            "__key",
            to_struct(new_key_columns).alias("__moved"),
            F.col("new_key").alias("__value"),
        )
    )
    if any(c.name == column for c in key_columns):
        key_updates_df = key_updates_df.join(
            keys_df.select(F.col("__key").alias("__moved")), "__moved", "left_anti"
        )
    key_updates_df = materialize(key_updates_df, "moves")
    remapped_df = (
        df.withColumn("__key", to_struct(key_columns))
        .join(key_updates_df, "__key", "left")
        .withColumn(column, F.coalesce("__value", column_at(column)))
        .select(*quote_columns(df.columns))
    )
    return remapped_df, key_updates_df.select("__key", "__moved").toDF("old_key", "key")
