"""Jobs for the programme export, which holds rows from several origins and has no constraints."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablerecon.functions.columns import get_typed_columns
from tablerecon.functions.equality import (
    Rule,
    fold_case,
    instants_within,
    within,
    within_share,
)
from tablerecon.listings.tables import (
    PROGRAMME_DUMP,
    ROW_BY_ROW_STYLE,
    resolve_output_location,
    read_table,
)
from tablerecon.model import Database, Table, TableSpec
from tablerecon.operators import copies, fingerprints, keys, rowsets
from tablerecon.operators.causes import check_tolerances
from tablerecon.operators.diff import list_changes, filter_changes
from tablerecon.operators.statements import render_changes, render_value_list
from tablerecon.plans.quarantine import sync_export
from tablerecon.plans.script import sync_script
from tablerecon.sources.scratch import materialize

TOLERANCES = {
    "decfee": within(Decimal("0.01")),
    "frating": within_share(1e-6),
    "dtreleased": instants_within(timedelta(seconds=1)),
}

# Columns that a SQL table can store. Ratings (which may be NaN) and nested columns are excluded.
_SCRIPT_COLUMNS = (
    "strprovider",
    "strcode",
    "nprogrammeid",
    "strtitle",
    "decfee",
    "bsubtitled",
    "binthumb",
    "dtreleased",
)


def audit_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The null and repeated keys of each origin, and whether the repeats disagree."""
    violations_df = keys.audit_keys(
        _read_programme_dump(spark, data_dir),
        ["strorigin", *PROGRAMME_DUMP.keys],
        "nlineid",
    )
    return violations_df.withColumnRenamed("last_line", "last_lineid")


def key_hash_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct keys that have the same key hash within an origin."""
    dump_df = _read_programme_dump(spark, data_dir)
    return fingerprints.find_key_hash_collisions(
        dump_df, PROGRAMME_DUMP.keys, within=["strorigin"]
    )


def canonical_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every value to the canonical text used for hashing and SQL scripts."""
    dump_df = _read_programme_dump(spark, data_dir)
    columns = [column.name for column in PROGRAMME_DUMP.values(dump_df)]
    return fingerprints.to_canonical_text(dump_df.select("nlineid", *columns), columns)


def sql_literals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each row as two SQL value lists: one quoted by type and one fully quoted."""
    dump_df = _read_programme_dump(spark, data_dir)
    columns = get_typed_columns(dump_df, _SCRIPT_COLUMNS)
    return dump_df.select(
        "nlineid",
        render_value_list(columns).alias("typed_values"),
        render_value_list(columns, quote_all=True).alias("quoted_values"),
    )


def diff_all_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the programmes that differ between source and target, across all column types."""
    changes_df = copies.diff_origins(
        _read_programme_dump(spark, data_dir), PROGRAMME_DUMP, "source", "target"
    )
    return list_changes(filter_changes(changes_df))


def diff_caseless_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff programmes on case-insensitive keys, so a change in key case counts as an update."""
    changes_df = copies.diff_origins(
        *_read_dump_with_caseless_keys(spark, data_dir), "source", "target"
    )
    return list_changes(
        changes_df,
        F.col("new_line").alias("source_lineid"),
        F.col("old_line").alias("target_lineid"),
    )


def sync_script_text_keys(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the sync script for a case-insensitive server and return its statements by line ID."""
    spec = TableSpec("programme", PROGRAMME_DUMP.keys, fold_key=fold_case)
    dump_df, layout = _read_dump_with_caseless_keys(spark, data_dir)
    dump_df = dump_df.select(*layout.labels, *_SCRIPT_COLUMNS)
    latest_df = copies.get_latest_states(
        dump_df, layout, source="source", target="target"
    )
    latest_df = materialize(latest_df, "programmes")
    source_db, target_db = (
        Database(
            side,
            {spec.name: Table(spec, latest_df.dropna(subset=side).select(f"{side}.*"))},
        )
        for side in ("source", "target")
    )
    script_result = sync_script(
        source_db,
        target_db,
        resolve_output_location(spark, output, "programmes"),
        ROW_BY_ROW_STYLE,
    )
    statements_df = render_changes(
        script_result.tables[spec.name].changes, spec, ROW_BY_ROW_STYLE
    )
    line_id = F.coalesce("source_line", "target_line").alias("nlineid")
    return statements_df.join(latest_df, "key").select(
        line_id, "op", F.col("text").alias("statement")
    )


def diff_keyless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the copies of each row to insert into or delete from the target, using no key."""
    dump_df = _read_programme_dump(spark, data_dir)
    source_df, target_df = (
        dump_df.filter(F.col("strorigin") == side).drop("strorigin")
        for side in ("source", "target")
    )
    diff_df = rowsets.diff_keyless(source_df, target_df, line="nlineid")
    return diff_df.withColumnRenamed("first_line", "first_lineid")


def numeric_differences(
    spark: SparkSession, data_dir: str, tolerances: Mapping[str, Rule] = TOLERANCES
) -> DataFrame:
    """Check fee, rating and release time differences against tolerances for precision loss."""
    dump_df = _read_programme_dump(spark, data_dir).select(
        *PROGRAMME_DUMP.labels, *tolerances
    )
    changes_df = copies.diff_origins(dump_df, PROGRAMME_DUMP, "source", "target")
    return check_tolerances(changes_df, tolerances)


def compare_many_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each replica against the source and count the replicas that share each difference."""
    return copies.compare_replicas(
        _read_programme_dump(spark, data_dir), PROGRAMME_DUMP, "source"
    )


def three_way_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge source into the edited target, using the backup as base, and return outcomes by key.

    Writes the ``merged`` table and a ``conflicts`` table with all three versions of each conflict.
    """
    location = resolve_output_location(spark, output, "merge")
    dump_df = _read_programme_dump(spark, data_dir)
    outcomes_df = copies.three_way_merge(
        dump_df, PROGRAMME_DUMP, "backup", "source", "target"
    )
    outcomes_df = materialize(outcomes_df, "merge")
    merged_df = outcomes_df.filter(F.isnotnull("merged"))
    merged_df.select("key.*", "merged.*").write.parquet(f"{location}/merged")
    conflicts_df = outcomes_df.filter(F.col("outcome") == "conflict")
    versions_df = conflicts_df.select("key.*", "conflict_columns", "versions.*")
    versions_df.write.parquet(f"{location}/conflicts")
    return outcomes_df.select(
        "key.*",
        "outcome",
        F.isnotnull("merged").alias("is_present"),
        "merged.strtitle",
        "merged.decfee",
        F.array_join("conflict_columns", ",").alias("conflict_columns"),
    )


def sync_dump_with_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the source-to-target change set and quarantined rows, and return each row's outcome."""
    location = resolve_output_location(spark, output, "export-sync")
    sync_result = sync_export(
        _read_programme_dump(spark, data_dir),
        PROGRAMME_DUMP,
        "source",
        "target",
        location,
    )
    return sync_result.ledger.withColumnRenamed("related_line", "related_lineid")


def _read_dump_with_caseless_keys(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, copies.ExportLayout]:
    normalized_keys = {
        "provider_key": fold_case(F.col("strprovider")),
        "code_key": fold_case(F.col("strcode")),
    }
    return _read_programme_dump(spark, data_dir).withColumns(normalized_keys), replace(
        PROGRAMME_DUMP, keys=tuple(normalized_keys)
    )


def _read_programme_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "programme_dump")
