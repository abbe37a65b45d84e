"""Jobs that generate SQL scripts and statements to sync, load or roll back the target."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablerecon.frames import prepend_labels, union_all
from tablerecon.functions.equality import equal_after, fold_case, within
from tablerecon.listings.tables import (
    CHANNEL,
    CREDIT,
    KEYWORD,
    KEYWORD_SET,
    PERSON,
    ROW_BY_ROW_STYLE,
    SCHEDULE,
    SOURCE,
    SPECS,
    SPECS_WITH_KEYWORD_SET,
    SCRIPT_STYLE,
    TARGET,
    discover_databases,
    resolve_output_location,
    read_database,
    read_pair,
    read_table,
)
from tablerecon.model import TableSpec
from tablerecon.operators import batching, fingerprints, statements, unique
from tablerecon.operators.diff import as_deletes, as_inserts, diff_pair
from tablerecon.operators.rowsets import rows_to_insert
from tablerecon.operators.statements import ScriptStyle
from tablerecon.plans import script
from tablerecon.plans.replay import replay_script
from tablerecon.session import concurrent_map
from tablerecon.sources.scratch import materialize
from tablerecon.sources.script_files import read_outline

MAX_PACKET_BYTES = 32_768

_CASE_INSENSITIVE_RULE = equal_after(fold_case)
_SUBSECOND_TOLERANCE_RULE = within(timedelta(seconds=1) - timedelta.resolution)

# Ignore channel ordering (the target manages its own), name casing and sub-second differences.
LENIENT_SPECS = (
    replace(
        CHANNEL, rules={"strname": _CASE_INSENSITIVE_RULE}, ignore=("norderingno",)
    ),
    replace(CREDIT, rules={"strrole": _CASE_INSENSITIVE_RULE}),
    KEYWORD_SET,
    replace(PERSON, rules={"strname": _CASE_INSENSITIVE_RULE}),
    replace(
        SCHEDULE,
        rules={
            "dtstart": _SUBSECOND_TOLERANCE_RULE,
            "dtend": _SUBSECOND_TOLERANCE_RULE,
        },
    ),
)


def sync_script_database(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a script that syncs every target table with the source, and return its statements."""
    statements_df = _write_sync_statements(spark, data_dir, output, SCRIPT_STYLE)
    return statements_df.select("seq_no", "table_name", "op", "n_rows", "statement")


def sync_script_all_quoted(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a defensive sync script for a remote server, quoting all values and guarding deletes."""
    style = replace(SCRIPT_STYLE, quote_all=True, guard_deletes=True)
    statements_df = _write_sync_statements(spark, data_dir, output, style)
    return statements_df.select("seq_no", "table_name", "op", "statement")


def sync_script_single_inserts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a sync script with one statement per changed row, for row-level review or replay."""
    statements_df = _write_sync_statements(spark, data_dir, output, ROW_BY_ROW_STYLE)
    return statements_df.select("table_name", "key_text", "op", "statement", "seq_no")


def sync_script_custom_rules(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    specs: Sequence[TableSpec] = LENIENT_SPECS,
) -> DataFrame:
    """Write a sync script with lenient rules that skip insignificant or target-specific changes."""
    statements_df = _write_sync_statements(
        spark, data_dir, output, ROW_BY_ROW_STYLE, specs
    )
    return statements_df.select("table_name", "key_text", "op", "statement")


def sync_script_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write two sync scripts and return their outlines, parsed from the output files.

    ``drift`` syncs the actual target; ``clean`` is the script for a target that is already in sync.
    """
    location = resolve_output_location(spark, output, "scripts")
    source, target = discover_databases(spark, data_dir, SPECS_WITH_KEYWORD_SET)
    targets = {"drift": target, "clean": replace(source, name=target.name)}

    def write_and_read_outline(name: str) -> DataFrame:
        script.sync_script(source, targets[name], f"{location}/{name}", SCRIPT_STYLE)
        return prepend_labels(read_outline(spark, f"{location}/{name}"), script=name)

    return union_all(concurrent_map(spark, write_and_read_outline, targets))


def sync_script_two_steps(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the channel sync as two scripts that avoid unique constraint violations, even on swaps.

    ``park`` assigns a placeholder to each channel whose short name or URL is being reassigned to
    another channel, and ``sync`` applies the remaining changes.
    """
    source, target = (
        read_database(spark, data_dir, side, CHANNEL) for side in (SOURCE, TARGET)
    )
    location = resolve_output_location(spark, output, "two-steps")
    steps = script.two_step_scripts(source, target, location, SCRIPT_STYLE)
    statements_df = union_all(
        prepend_labels(steps[step].script.statements(), script=step) for step in steps
    )
    return statements_df.select("script", "seq_no", "op", "statement")


def sync_script_replay(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the channel sync script on the target to verify it; ``last_op`` is each row's change."""
    location = resolve_output_location(spark, output, "replay")
    source, target = (
        read_database(spark, data_dir, side, CHANNEL) for side in (SOURCE, TARGET)
    )
    script.sync_script(source, target, f"{location}/script", SCRIPT_STYLE)
    return replay_script(f"{location}/script", target, f"{location}/result", "last_op")[
        "channel"
    ]


def rollback_script(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a script that rolls back a channel sync, including the target-only editor notes."""
    source, target = (
        read_database(spark, data_dir, side, CHANNEL) for side in (SOURCE, TARGET)
    )
    style = replace(ROW_BY_ROW_STYLE, guard_updates=False)
    location = resolve_output_location(spark, output, "rollback")
    rollback_df = script.rollback_script(
        source, target, location, style
    ).script.statements()
    return rollback_df.select(
        F.col("key_text").cast("long").alias("nid"), "op", "statement", "seq_no"
    )


def full_load_script(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write bulk inserts that load the keyword and schedule tables into an empty target."""
    source = read_database(spark, data_dir, SOURCE, KEYWORD, SCHEDULE)
    location = resolve_output_location(spark, output, "full-load")
    inserts_df = script.full_load_script(
        source, TARGET, location, SCRIPT_STYLE
    ).script.statements()
    batch_id = F.col("no_in_section").alias("batch_id")
    return inserts_df.select("table_name", batch_id, "n_rows", "statement")


def size_limited_insert_batches(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_bytes: int = MAX_PACKET_BYTES,
) -> DataFrame:
    """Write person INSERTs batched to fit the server's packet limit, and return each row's batch."""
    person_df = read_table(spark, data_dir, "src_person")
    batched_df = batching.assign_size_limited_batches(
        person_df, PERSON.keys, max_bytes, SCRIPT_STYLE
    )
    header = statements.render_insert_header(
        PERSON.name, person_df.columns, SCRIPT_STYLE
    )
    inserts_df = materialize(
        batching.build_size_limited_statements(batched_df, header), "inserts"
    )
    inserts_df.select("statement").write.text(
        resolve_output_location(spark, output, "person-inserts")
    )
    members_df = inserts_df.select(F.inline("members"), "batch_id")
    return members_df.select("key.*", "n_bytes", "oversized", "batch_id")


def range_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one range DELETE per contiguous run of schedule rows missing from the source."""
    return statements.range_delete_statements(
        read_pair(spark, data_dir, SCHEDULE), SCRIPT_STYLE
    )


def unique_value_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the channel updates that would violate the unique constraint on the short name."""
    conflicts_df = unique.find_unique_conflicts(
        read_pair(spark, data_dir, CHANNEL), "strshortname"
    )
    return conflicts_df.select(
        "key.nid",
        F.col("wanted").alias("wanted_name"),
        "n_holders",
        F.col("holder.nid").alias("holder_nid"),
    )


def unique_update_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group channel short name updates into ordered waves that avoid unique constraint violations."""
    waves_df = unique.schedule_update_waves(
        read_pair(spark, data_dir, CHANNEL), "strshortname"
    )
    return waves_df.select("key.nid", "wave", "blocked")


def escape_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Escape each person's name and biography for use in a SQL string literal."""
    person_df = read_table(spark, data_dir, "src_person").select(
        "nid", "strname", "strdescription"
    )
    return fingerprints.escape_strings(person_df, ["strname", "strdescription"])


def key_predicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the WHERE predicate for each channel to be updated or deleted."""
    return statements.key_predicates(
        diff_pair(read_pair(spark, data_dir, CHANNEL)), CHANNEL, SCRIPT_STYLE
    )


def delete_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one DELETE per credit that exists only in the target."""
    credit_pair = read_pair(spark, data_dir, CREDIT)
    obsolete_df = rows_to_insert(
        credit_pair.target, credit_pair.source, credit_pair.keys
    )
    return statements.delete_statements(
        as_deletes(obsolete_df, credit_pair.keys), CREDIT, SCRIPT_STYLE
    )


def update_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one UPDATE per changed schedule row, setting only the changed columns."""
    changes_df = diff_pair(read_pair(spark, data_dir, SCHEDULE), shared_only=True)
    return statements.update_statements(changes_df, SCHEDULE, SCRIPT_STYLE)


def insert_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one INSERT per new person."""
    person_pair = read_pair(spark, data_dir, PERSON)
    new_df = rows_to_insert(person_pair.source, person_pair.target, person_pair.keys)
    return statements.insert_statements(
        as_inserts(new_df, person_pair.keys), PERSON, SCRIPT_STYLE
    )


def insert_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each new programme-keyword pair to an insert batch and a position within it."""
    keyword_pair = read_pair(spark, data_dir, KEYWORD)
    new_df = rows_to_insert(keyword_pair.source, keyword_pair.target, keyword_pair.keys)
    return batching.assign_insert_batches(
        KEYWORD_SET.each_once(new_df), keyword_pair.keys
    )


def bulk_insert_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bulk INSERTs for the new credits, in batches of 200 rows."""
    credit_pair = read_pair(spark, data_dir, CREDIT)
    new_df = rows_to_insert(credit_pair.source, credit_pair.target, credit_pair.keys)
    return batching.build_bulk_insert_statements(new_df, CREDIT, SCRIPT_STYLE)


def _write_sync_statements(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    style: ScriptStyle,
    specs: Sequence[TableSpec] = SPECS,
) -> DataFrame:
    source, target = discover_databases(spark, data_dir, specs)
    result = script.sync_script(
        source, target, resolve_output_location(spark, output, "script"), style
    )
    return result.script.statements()
