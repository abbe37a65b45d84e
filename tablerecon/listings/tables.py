"""Table specs and readers for the listings database.

The data directory contains the source tables as ``src_<table>.parquet``, the stale target tables
as ``tgt_<table>.parquet``, an unvalidated export ``programme_dump.parquet`` with rows from several
database copies, and the schedule's change log ``schedule_log.parquet``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tablerecon.frames import prepend_labels, union_all
from tablerecon.model import Database, Table, TablePair, TableSpec
from tablerecon.operators.changelog import LogLayout
from tablerecon.operators.copies import ExportLayout
from tablerecon.operators.statements import ScriptStyle
from tablerecon.session import concurrent_map
from tablerecon.sources.databases import scan_database
from tablerecon.sources.scratch import new_scratch_path

SOURCE, TARGET = "src", "tgt"

CHANNEL = TableSpec("channel", ("nid",), unique=("strshortname", "strwatchliveurl"))
CREDIT = TableSpec("credit", ("nscheduleid", "npersonid", "ntype"))
KEYWORD = TableSpec("keyword", ("nprogrammeid", "nkeywordid"))
PERSON = TableSpec("person", ("nid",))
SCHEDULE = TableSpec("schedule", ("nscheduleid",))
SPECS = (CHANNEL, CREDIT, KEYWORD, PERSON, SCHEDULE)

# For jobs that deduplicate keyword rows instead of rejecting duplicates.
KEYWORD_SET = replace(KEYWORD, as_set=True)
SPECS_WITH_KEYWORD_SET = (CHANNEL, CREDIT, KEYWORD_SET, PERSON, SCHEDULE)

PROGRAMME_DUMP = ExportLayout(
    keys=("strprovider", "strcode"), origin="strorigin", line="nlineid"
)

SCHEDULE_LOG = LogLayout(
    keys=SCHEDULE.keys,
    values=("nchannelid", "nprogrammeid", "strdescription", "dtstart", "dtend"),
    position="nlogid",
    action="straction",
    committed="dtcommit",
    received="dtreceived",
)

# No column name in this database is a reserved word, so column names need no backticks.
SCRIPT_STYLE = ScriptStyle(bare_names=True)
ROW_BY_ROW_STYLE = replace(SCRIPT_STYLE, bulk=False)

# Width of the schedule ID ranges used for checksums.
SCHEDULE_KEY_RANGE_WIDTH = 1000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table by its full name, such as ``src_person``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables, listing their files concurrently."""
    return list(
        concurrent_map(spark, lambda name: read_table(spark, data_dir, name), names)
    )


def read_pairs(
    spark: SparkSession, data_dir: str, *specs: TableSpec
) -> list[TablePair]:
    """Read the source and target of each given table."""
    names = [f"{side}_{spec.name}" for spec in specs for side in (SOURCE, TARGET)]
    dfs = read_tables(spark, data_dir, *names)
    return [TablePair(*pair_args) for pair_args in zip(specs, dfs[::2], dfs[1::2])]


def read_pair(spark: SparkSession, data_dir: str, spec: TableSpec) -> TablePair:
    """Read the source and target of one table."""
    return read_pairs(spark, data_dir, spec)[0]


def read_database(
    spark: SparkSession, data_dir: str, side: str, *specs: TableSpec
) -> Database:
    """Read the given tables from either the source or the target."""
    dfs = read_tables(spark, data_dir, *(f"{side}_{spec.name}" for spec in specs))
    return Database(side, {spec.name: Table(spec, df) for spec, df in zip(specs, dfs)})


def discover_databases(
    spark: SparkSession, data_dir: str, specs: Sequence[TableSpec] = SPECS
) -> list[Database]:
    """Load the source and target databases, discovering their tables and schemas at runtime."""

    def scan_side(side: str) -> Database:
        return scan_database(spark, f"{data_dir}/{side}_{{table}}.parquet", specs)

    return list(concurrent_map(spark, scan_side, (SOURCE, TARGET)))


def union_table_reports(
    spark: SparkSession,
    data_dir: str,
    names: list[str],
    build_report: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Build a report for each table and union the results, labelled by ``table_name``."""
    dfs = read_tables(spark, data_dir, *names)
    return union_all(
        prepend_labels(build_report(df), table_name=name)
        for name, df in zip(names, dfs)
    )


def resolve_output_location(
    spark: SparkSession, output: str | None, job_name: str
) -> str:
    """Return ``output`` if given, otherwise a new path in the shared scratch directory."""
    return output or new_scratch_path(spark, job_name)
