"""Read and write sync scripts as text files.

A script is a directory containing ``head.sql``, the ``part-*`` files that tasks write in
parallel, and ``tail.sql``. Concatenated in name order they form a single transaction, so
``cat <dir>/*.* | mysql`` runs the script. Each part file contains only complete statements, and
values never contain line breaks.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablerecon.frames import sums
from tablerecon.model import ChangeCounts
from tablerecon.operators.script import SECTION_HEADERS, Script, sanitize_comment
from tablerecon.operators.statements import ScriptStyle
from tablerecon.sources.versions import VersionedDirectory

# Statements that wrap the changes. Disabling foreign key checks lets tables sync in any order.
DISABLE_FK_CHECKS = (
    "SET @OLD_FOREIGN_KEY_CHECKS=@@FOREIGN_KEY_CHECKS, FOREIGN_KEY_CHECKS=0;"
)
SET_UTC_TIME_ZONE = "SET @OLD_TIME_ZONE=@@TIME_ZONE, TIME_ZONE='+00:00';"
BEGIN = "BEGIN;"
COMMIT = "COMMIT;"
RESTORE_TIME_ZONE = "SET TIME_ZONE=@OLD_TIME_ZONE;"
RESTORE_FK_CHECKS = "SET FOREIGN_KEY_CHECKS=@OLD_FOREIGN_KEY_CHECKS;"
ENVELOPE = (
    DISABLE_FK_CHECKS,
    SET_UTC_TIME_ZONE,
    BEGIN,
    COMMIT,
    RESTORE_TIME_ZONE,
    RESTORE_FK_CHECKS,
)

_STATEMENT_COUNT_PREFIX = "-- Statements: "
_OUTLINE_LINE_PATTERN = (
    f"^(?:SET |USE |BEGIN;|COMMIT;|{'|'.join(SECTION_HEADERS.values())})"
)
_STATEMENT_START_PATTERN = "^(?:DELETE FROM|UPDATE|INSERT INTO) `(?:[^`]|``)*+`"


class ScriptWriter:
    """Writes a sync script to a location, which is checked for write access up front to fail fast.

    The script disables foreign key checks while it runs, unless ``keeps_checks`` is set.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        source_name: str,
        target_name: str,
        style: ScriptStyle = ScriptStyle(),
        keeps_checks: bool = False,
    ):
        self.spark = spark
        self.style = style
        self.keeps_checks = keeps_checks
        self.source_name = source_name
        self.target_name = target_name
        self._output = VersionedDirectory(spark, location)
        self._output.require_writable()

    def write(self, script: Script, counts: Mapping[str, ChangeCounts]) -> str:
        """Publish a script and its change counts as the latest version and return its directory.

        The header and footer are written even when there are no changes. Timestamps are rendered
        in UTC, so a script that contains any also sets its session time zone to UTC.
        """
        session_settings = (
            [] if self.keeps_checks else [(DISABLE_FK_CHECKS, RESTORE_FK_CHECKS)]
        )
        session_settings += (
            [(SET_UTC_TIME_ZONE, RESTORE_TIME_ZONE)] if script.has_instants else []
        )
        header = [
            "-- Sync script written by tablerecon",
            f"-- Source: {sanitize_comment(self.source_name)}",
            f"-- Target: {sanitize_comment(self.target_name)}",
            f"{_STATEMENT_COUNT_PREFIX}{script.n_statements}",
            "-- This changes and deletes rows of the target. Make a backup before you run it.",
            "",
            *(set_sql for set_sql, _ in session_settings),
            f"USE {self.style.name(self.target_name)};",
            BEGIN,
        ]
        footer = [
            "",
            COMMIT,
            *(restore_sql for _, restore_sql in reversed(session_settings)),
        ]

        subdir = self._output.new_subfolder()
        script_dir = self._output.root / subdir
        if script.n_statements:
            script.lines().write.text(script_dir.path)
        (script_dir / "head.sql").write_text("\n".join(header) + "\n")
        (script_dir / "tail.sql").write_text("\n".join(footer) + "\n")
        report = {name: asdict(table_counts) for name, table_counts in counts.items()}
        total = asdict(sum(counts.values(), ChangeCounts()))
        self._output.publish({"script": subdir, "counts": report, "total": total})
        return script_dir.path


def resolve_script_path(spark: SparkSession, location: str) -> str:
    """Return the path of the latest published script, or ``location`` if it is not versioned."""
    versioned_dir = VersionedDirectory(spark, location)
    return versioned_dir.current("script").path if versioned_dir.in_use else location


def read_statements(spark: SparkSession, location: str) -> DataFrame:
    """Read each ``statement`` of a script, stripped of comments and its trailing semicolon.

    ``n_announced`` is the statement count declared in a comment preceding the statement, if any.
    """
    raw_df = spark.read.text(resolve_script_path(spark, location), lineSep=";\n")
    statement = F.regexp_replace("value", r"\A(?:--[^\n]*+|\n)++", "").alias(
        "statement"
    )
    declared_count = F.regexp_extract(
        "value", rf"\A(?:--[^\n]*+\n)*?{_STATEMENT_COUNT_PREFIX}(\d+)", 1
    )
    statements_df = raw_df.select(
        statement, declared_count.try_cast("long").alias("n_announced")
    )
    return statements_df.filter(F.col("statement") != "")


def read_outline(spark: SparkSession, location: str) -> DataFrame:
    """Parse the session statements, transaction statements and section headers from a script.

    Returns ``seq_no`` in file order, ``line_text``, and ``n_statements``, the number of DML
    statements before the next outline line. Statements are pre-aggregated within each partition,
    so only a few rows per table reach the global sort.
    """
    line = F.col("value")
    lines_df = spark.read.text(
        resolve_script_path(spark, location), lineSep="\n"
    ).select(
        F.col("_metadata.file_name").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line_no"),
        F.when(line.rlike(_OUTLINE_LINE_PATTERN), line).alias("line_text"),
        F.regexp_extract(line, _STATEMENT_START_PATTERN, 0).alias("opening"),
    )
    is_statement_start = F.col("opening") != ""
    line_groups_df = (
        lines_df.filter(F.isnotnull("line_text") | is_statement_start)
        .groupBy("file", "block", "line_text", "opening")
        .agg(
            F.min("line_no").alias("line_no"),
            F.count_if(is_statement_start).alias("n_statements"),
        )
        .groupBy("line_text", "opening")
        .agg(
            F.min(F.struct("file", "block", "line_no")).alias("start"),
            *sums("n_statements"),
        )
    )
    outline_seq_no = F.count("line_text").over(Window.orderBy("start")).cast("int")
    return (
        line_groups_df.withColumn("seq_no", outline_seq_no)
        .groupBy("seq_no")
        .agg(F.max("line_text").alias("line_text"), *sums("n_statements"))
    )
