"""Sync a target with an outdated schema: evolve the schema first, then sync the rows."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablerecon.errors import SchemaMismatch
from tablerecon.frames import aggregate_to_rows, prepend_labels, union_all
from tablerecon.functions.columns import (
    column_at,
    get_typed_columns,
    find_field,
    make_nullable,
)
from tablerecon.model import Database, Table
from tablerecon.operators.schema import wider_type
from tablerecon.plans.apply import SyncedTable, sync_database


@dataclass(frozen=True)
class UpgradedTable:
    """A synced table and the schema evolution action taken for each column.

    An action is ``created`` (new table), ``added``, ``widened``, ``kept`` or ``target_only``.
    """

    corrected: SyncedTable
    actions: Mapping[str, str]


def upgrade_database(
    source: Database, target: Database, location: str
) -> dict[str, UpgradedTable]:
    """Like :func:`sync_database`, but also create missing tables, add columns and widen types.

    New columns are appended after the existing target columns. If neither a column's source type
    nor its target type can represent every value of the other, nothing is written.
    """
    tables, actions = {}, {}
    for name, table in source.tables.items():
        if target_table := target.find(name):
            evolved_df, actions[name] = _evolve_target_schema(
                name, table.rows, target_table.rows
            )
        else:
            evolved_df, actions[name] = table.rows.limit(0), dict.fromkeys(
                table.rows.columns, "created"
            )
        tables[name] = Table(table.spec, evolved_df)
    synced_tables = sync_database(source, replace(target, tables=tables), location)
    return {
        name: UpgradedTable(table, actions[name])
        for name, table in synced_tables.items()
    }


def upgrade_report(tables: Mapping[str, UpgradedTable]) -> DataFrame:
    """Return one row per output column with its action, type, position and sync statistics."""
    return union_all(
        prepend_labels(_build_table_report(table), table_name=name)
        for name, table in tables.items()
    )


def _evolve_target_schema(
    table_name: str, source_df: DataFrame, target_df: DataFrame
) -> tuple[DataFrame, dict[str, str]]:
    columns, actions = {}, {}
    for field in target_df.schema:
        source_field = find_field(source_df.schema, field.name)
        widened_type = wider_type(field.dataType, (source_field or field).dataType)
        if widened_type is None:
            raise SchemaMismatch(
                f"table {table_name}: column {field.name} cannot be widened to fit"
            )
        actions[field.name] = "kept" if source_field else "target_only"
        if widened_type != field.dataType:
            actions[field.name] = "widened"
            columns[field.name] = column_at(field.name).cast(
                make_nullable(widened_type)
            )
    for column in get_typed_columns(source_df, without=target_df.columns):
        actions[column.name] = "added"
        columns[column.name] = F.lit(None).cast(make_nullable(column.type))
    return target_df.withColumns(columns), actions


def _build_table_report(table: UpgradedTable) -> DataFrame:
    synced_df = table.corrected.rows
    changes_df = table.corrected.changes
    stats_exprs = (
        F.struct(
            F.lit(column.name).alias("column_name"),
            F.lit(table.actions[column.name]).alias("action"),
            F.lit(column.type.simpleString()).alias("data_type"),
            F.lit(position).alias("position"),
            F.count("*").alias("n_rows"),
            F.count_if(column.value.isNull()).alias("n_nulls"),
        )
        for position, column in enumerate(get_typed_columns(synced_df), start=1)
    )
    stats_df = aggregate_to_rows(synced_df, stats_exprs)
    update_counts_df = (
        changes_df.select(F.explode("changed").alias("name")).groupBy("name").count()
    )
    return stats_df.join(
        update_counts_df, F.lower("column_name") == F.lower("name"), "left"
    ).select(
        *stats_df.columns[:4],
        F.zeroifnull("count").alias("n_updated"),
        "n_rows",
        "n_nulls",
    )
