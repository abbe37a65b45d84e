"""Dry-run a sync script in Spark before executing it on a database server."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablerecon.errors import InvalidKey, InvalidScript
from tablerecon.functions.literals import NAME_PATTERN
from tablerecon.model import Database, Table
from tablerecon.operators.apply import apply_changes
from tablerecon.operators.replay import parse_row_operations, row_operations_to_changes
from tablerecon.session import concurrent_map
from tablerecon.sources import script_files
from tablerecon.sources.scratch import materialize, store
from tablerecon.sources.versions import VersionedDirectory

_FIXED_LINES_PATTERN = "|".join(
    re.escape(line.removesuffix(";")) for line in script_files.ENVELOPE
)
_ENVELOPE_PATTERN = rf"\A(?:USE {NAME_PATTERN}|{_FIXED_LINES_PATTERN})\z"


def replay_script(
    script_location: str, target: Database, location: str, op_column: str | None = None
) -> dict[str, DataFrame]:
    """Apply a script to the target's tables and publish the results to ``location``.

    Like the script's transaction, the replay is atomic: :class:`InvalidScript` is raised if the
    COMMIT or a part file is missing, or a statement cannot be parsed or would fail. Statements
    run as a single batch, so each key may be modified only once, as in any generated sync script.
    Uniqueness of other columns is not enforced. For ``op_column`` see :func:`apply_changes`.
    """
    if tables_without_keys := [
        name for name, table in target.tables.items() if not table.spec.keys
    ]:
        raise InvalidKey(
            f"no primary key is declared for: {', '.join(tables_without_keys)}"
        )
    spark = target.spark
    output_dir = VersionedDirectory(spark, location)
    output_dir.require_writable()
    subdir = output_dir.new_subfolder()

    statements_df = script_files.read_statements(spark, script_location)
    _validate_statement_count(statements_df)
    dml_df = statements_df.filter(~F.col("statement").rlike(_ENVELOPE_PATTERN))
    operations_df = materialize(parse_row_operations(dml_df), "script-steps")
    _validate_row_operations(operations_df, target)

    def replay_table(name: str) -> DataFrame:
        table = target.tables[name]
        changes_df = _build_validated_changes(
            operations_df.filter(F.col("table_name") == name), name, table
        )
        result_df = apply_changes(table.rows, changes_df, op_column)
        return store(result_df, output_dir.path_of(f"{subdir}/{name}"))

    results = list(concurrent_map(spark, replay_table, target.tables))
    output_dir.publish({"tables": subdir})
    return dict(zip(target.tables, results))


def _validate_statement_count(statements_df: DataFrame) -> None:
    statement = F.col("statement")
    n_commits, n_actual, n_expected = statements_df.agg(
        F.count_if(statement == "COMMIT"),
        F.count_if(~statement.rlike(_ENVELOPE_PATTERN)),
        F.max("n_announced"),
    ).first()
    if n_commits != 1:
        raise InvalidScript("the script must hold exactly one COMMIT")
    if n_expected not in (None, n_actual):
        raise InvalidScript(
            f"the script announces {n_expected} statements but holds {n_actual}"
        )


def _validate_row_operations(operations_df: DataFrame, target: Database) -> None:
    is_unknown_table = ~F.col("table_name").isin(list(target.tables))
    invalid_df = operations_df.filter(F.isnotnull("unreadable") | is_unknown_table)
    if invalid_row := invalid_df.select("unreadable", "table_name").first():
        if invalid_row.unreadable is not None:
            raise InvalidScript(f"unreadable statement: {invalid_row.unreadable:.200}")
        raise InvalidScript(f"the target has no table {invalid_row.table_name}")


def _build_validated_changes(
    operations_df: DataFrame, table_name: str, table: Table
) -> DataFrame:
    changes_df = materialize(
        row_operations_to_changes(operations_df, table), "script-changes"
    )
    duplicate_key_error = F.when(F.count("*") > 1, "touches a key a second time")
    key_errors_df = changes_df.groupBy("key").agg(
        F.coalesce(F.min("problem"), duplicate_key_error).alias("problem")
    )
    if invalid_row := key_errors_df.filter(F.isnotnull("problem")).first():
        raise InvalidScript(
            f"a statement on {table_name} {invalid_row.problem}: {invalid_row.key.asDict()}"
        )
    return changes_df
