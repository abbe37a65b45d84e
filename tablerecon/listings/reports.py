"""Reports on the extent, location and causes of drift between source and target."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tablerecon.frames import prepend_labels, union_all
from tablerecon.functions.columns import get_typed_columns
from tablerecon.functions.hashing import key_text
from tablerecon.functions.times import format_month
from tablerecon.listings.tables import (
    CHANNEL,
    CREDIT,
    PERSON,
    SCHEDULE,
    SPECS,
    discover_databases,
    read_pair,
    read_pairs,
    read_table,
)
from tablerecon.operators import (
    causes,
    key_discovery,
    matching,
    profiles,
    relations,
    schema,
    summary,
)
from tablerecon.operators.diff import diff_cells, diff_pair, diff_table

ORDER_LINE_KEY_CANDIDATES = (
    "l_orderkey",
    "l_partkey",
    "l_suppkey",
    "l_linenumber",
    "l_shipdate",
)


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare source and target row counts for every table, as a cheap first check."""
    return summary.row_counts(read_pairs(spark, data_dir, *SPECS))


def compare_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each source column for a compatible target column, reporting types and null counts."""
    pairs = schema.pair_tables(*discover_databases(spark, data_dir), check=False)
    return schema.compare_schemas(pairs)


def table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count identical, updated, inserted and deleted rows in the credit table, the largest one."""
    return summary.table_summary(read_pair(spark, data_dir, CREDIT))


def database_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by change type, per table and in total, and flag if the databases are in sync."""
    return summary.database_summary(
        schema.pair_tables(*discover_databases(spark, data_dir))
    )


def column_change_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each column differs and how often a sync would change it to or from null."""
    pairs = read_pairs(spark, data_dir, CHANNEL, CREDIT, PERSON, SCHEDULE)
    return profiles.column_change_profile(pairs)


def compare_column_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare null counts, distinct counts, min/max and lengths of person and schedule columns."""
    return profiles.compare_column_profiles(
        read_pairs(spark, data_dir, PERSON, SCHEDULE)
    )


def difference_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the cause of each name and biography mismatch."""
    person_pair = read_pair(spark, data_dir, PERSON)
    source_text_df = person_pair.source.select("nid", "strname", "strdescription")
    cell_diffs_df = diff_cells(
        diff_table(
            source_text_df, person_pair.target, person_pair.keys, shared_only=True
        )
    )
    return causes.classify_text_differences(cell_diffs_df).select(
        "nid", "column_name", "cause"
    )


def moved_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per column pair, the source values found in a different column in the target."""
    return _build_update_report(spark, data_dir, causes.moved_values, ["first_key"])


def systematic_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find numeric, date and time offsets between source and target that recur across rows."""
    return _build_update_report(
        spark, data_dir, causes.systematic_shifts, ["first_key", "last_key"]
    )


def drift_by_channel_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count schedule rows by change type per channel and broadcast month, with all subtotals."""
    changes_df = diff_pair(read_pair(spark, data_dir, SCHEDULE), keep_identical=True)
    dimensions = {
        "channel": lambda slot: slot["nchannelid"],
        "month": lambda slot: format_month(slot["dtstart"]),
    }
    breakdown_df = summary.drift_breakdown(changes_df, dimensions)
    return breakdown_df.withColumnsRenamed(
        {"channel": "nchannelid", "month": "start_month"}
    )


def diff_parent_with_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the schedule slots to republish because they or their credits changed."""
    schedule_pair, credit_pair = read_pairs(spark, data_dir, SCHEDULE, CREDIT)
    changed_slots_df = relations.diff_with_children(
        schedule_pair, credit_pair, ["nscheduleid"]
    )
    return changed_slots_df.withColumnRenamed("parent_op", "slot_op")


def most_changed_parents(
    spark: SparkSession, data_dir: str, top: int = 100
) -> DataFrame:
    """Return the ``top`` people ranked by number of changed credits."""
    person_pair, credit_pair = read_pairs(spark, data_dir, PERSON, CREDIT)
    top_people_df = relations.most_changed_parents(
        person_pair, credit_pair, ["npersonid"], "strname", top
    )
    return top_people_df.withColumnRenamed("nid", "npersonid")


def orphans_after_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys that will reference missing channels, slots or people after a sync."""
    channel_pair, person_pair, schedule_pair = read_pairs(
        spark, data_dir, CHANNEL, PERSON, SCHEDULE
    )
    credits_df = read_table(spark, data_dir, "src_credit")
    foreign_keys = {
        "schedule_channel": (schedule_pair.source, "nchannelid", channel_pair),
        "credit_schedule": (credits_df, "nscheduleid", schedule_pair),
        "credit_person": (credits_df, "npersonid", person_pair),
    }
    return union_all(
        prepend_labels(relations.find_orphans_after_sync(*foreign_key), link_name=name)
        for name, foreign_key in foreign_keys.items()
    )


def rekeyed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find people who appear as a delete and an insert because only their ID changed."""
    person_pair = read_pair(spark, data_dir, PERSON)
    rekeyed_df = matching.find_rekeyed_rows(
        person_pair.source, person_pair.target, "nid"
    )
    return rekeyed_df.toDF("old_nid", "new_nid", "ambiguous")


def discover_keys(
    spark: SparkSession,
    data_dir: str,
    table: str = "lineitem",
    candidates: Sequence[str] = ORDER_LINE_KEY_CANDIDATES,
) -> DataFrame:
    """Search for minimal candidate keys in a table with no declared key."""
    return key_discovery.discover_keys(read_table(spark, data_dir, table), candidates)


def _build_update_report(
    spark: SparkSession,
    data_dir: str,
    explain: Callable[[DataFrame], DataFrame],
    key_columns: Sequence[str],
) -> DataFrame:
    """Union the per-table update reports, converting keys to strings because their types differ."""
    reports = []
    for pair in read_pairs(spark, data_dir, CHANNEL, CREDIT, PERSON, SCHEDULE):
        report_df = explain(diff_pair(pair, shared_only=True))
        key_text_columns = {
            name: key_text(get_typed_columns(report_df, within=name))
            for name in key_columns
        }
        reports.append(
            prepend_labels(
                report_df.withColumns(key_text_columns), table_name=pair.name
            )
        )
    return union_all(reports)
