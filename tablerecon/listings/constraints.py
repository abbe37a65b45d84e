"""Sync jobs that respect the target's column limits and foreign key constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablerecon.frames import union_all
from tablerecon.functions.columns import get_typed_columns
from tablerecon.functions.hashing import key_text
from tablerecon.listings.tables import (
    CHANNEL,
    CREDIT,
    PERSON,
    ROW_BY_ROW_STYLE,
    SCHEDULE,
    SOURCE,
    TARGET,
    resolve_output_location,
    read_database,
)
from tablerecon.model import Database, TableSpec
from tablerecon.operators.diff import list_by_key_text
from tablerecon.operators.limits import range_constraint, text_constraint, whole_seconds
from tablerecon.operators.references import ForeignKey
from tablerecon.plans.limits import sync_within_limits
from tablerecon.plans.references import (
    RemappedTable,
    write_foreign_key_safe_script,
    sync_with_key_remapping,
)

RELATED_SPECS = (CHANNEL, CREDIT, PERSON, SCHEDULE)

FOREIGN_KEYS = (
    ForeignKey(SCHEDULE.name, "nchannelid", CHANNEL.name),
    ForeignKey(CREDIT.name, "nscheduleid", SCHEDULE.name),
    ForeignKey(CREDIT.name, "npersonid", PERSON.name),
)

# Limits of a legacy server: per data type, and for the credits' billing order column.
LIMITS_BY_TYPE = {
    "string": text_constraint(255, only_basic_plane=True),
    "timestamp_ntz": whole_seconds,
}
BILLING_LIMIT = range_constraint(-128, 127)


def sync_within_column_limits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sync to a legacy server, quarantining changes that violate its column limits."""
    source, target = _read_source_and_target(spark, data_dir, *RELATED_SPECS)
    limits = {
        name: {
            c: LIMITS_BY_TYPE[dtype]
            for c, dtype in table.rows.dtypes
            if dtype in LIMITS_BY_TYPE
        }
        for name, table in source.tables.items()
    }
    limits[CREDIT.name]["norder"] = BILLING_LIMIT
    tables = sync_within_limits(
        source, target, limits, resolve_output_location(spark, output, "limited")
    )
    violating_columns = F.array_join("unfit", ",").alias("unfit_columns")
    is_applied = (F.size("unfit") == 0).alias("applied")
    return union_all(
        list_by_key_text(
            table.applied.union(table.quarantine), name, violating_columns, is_applied
        )
        for name, table in tables.items()
    )


def sync_keeping_references(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a script that satisfies foreign keys, and list the scripted and withheld changes."""
    location = resolve_output_location(spark, output, "checked-script")
    databases = _read_source_and_target(spark, data_dir, *RELATED_SPECS)
    result = write_foreign_key_safe_script(
        *databases, FOREIGN_KEYS, location, ROW_BY_ROW_STYLE
    )
    scripted_df = result.written.script.statements().select(
        "table_name", "key_text", "op", F.lit(False).alias("held"), "seq_no"
    )
    withheld_df = union_all(
        list_by_key_text(table.changes, name, F.lit(True).alias("held"))
        for name, table in result.held.items()
    )
    return scripted_df.unionByName(withheld_df, allowMissingColumns=True)


def sync_renumbered_keys(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sync people and credits, cascading detected person id changes to the credits."""

    def list_table_changes(name: str, table: RemappedTable) -> DataFrame:
        df = table.corrected.changes.join(table.moves, "key", "full").fillna(
            {"op": "rekey"}
        )
        old_key_text = F.when(
            F.isnotnull("old_key"), key_text(get_typed_columns(df, within="old_key"))
        )
        changed_columns = F.concat_ws(",", "changed").alias("changed_columns")
        return list_by_key_text(
            df, name, old_key_text.alias("old_key_text"), changed_columns
        )

    location = resolve_output_location(spark, output, "renumbered")
    databases = _read_source_and_target(spark, data_dir, CREDIT, PERSON)
    tables = sync_with_key_remapping(
        *databases, PERSON.name, {CREDIT.name: "npersonid"}, location
    )
    changes = union_all(
        list_table_changes(name, table) for name, table in tables.items()
    )
    return changes.select(
        "table_name", "key_text", "old_key_text", "op", "changed_columns"
    )


def _read_source_and_target(
    spark: SparkSession, data_dir: str, *specs: TableSpec
) -> list[Database]:
    return [read_database(spark, data_dir, side, *specs) for side in (SOURCE, TARGET)]
