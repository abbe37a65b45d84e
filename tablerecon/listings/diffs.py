"""Row-level diffs of individual tables."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablerecon.functions.equality import (
    Rule,
    equal_after,
    fold_case,
    differs_by_exactly,
    within,
)
from tablerecon.listings.tables import (
    CHANNEL,
    CREDIT,
    KEYWORD,
    PERSON,
    SCHEDULE,
    read_pair,
)
from tablerecon.operators import diff, rowsets, schema
from tablerecon.operators.fingerprints import with_key_hash


def _normalise_line_endings(text: Column) -> Column:
    return F.replace(F.coalesce(text, F.lit("")), F.lit("\r\n"), F.lit("\n"))


PERSON_RULES = {
    "strname": equal_after(fold_case),
    "dtbirth": within(timedelta(days=1)),
    "strdescription": equal_after(_normalise_line_endings),
}


def diff_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every person as insert, delete, update or identical, listing changed columns."""
    pair = read_pair(spark, data_dir, PERSON)
    return diff.list_changes(diff.diff_pair(pair, keep_identical=True))


def diff_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff credits on the composite key (slot, person, type), returning new and old values."""
    return diff.list_versions(diff.diff_pair(read_pair(spark, data_dir, CREDIT)))


def diff_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a cell-level diff of the channel tables, which have different schemas."""
    return diff.diff_cells(
        diff.diff_pair(read_pair(spark, data_dir, CHANNEL), shared_only=True)
    )


def changed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List and count the changed columns of each channel present on both sides."""
    changes = diff.diff_pair(read_pair(spark, data_dir, CHANNEL), shared_only=True)
    return diff.list_changes(changes, F.size("changed").alias("n_changed")).drop("op")


def align_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the target channels to the source schema for comparison, widening types."""
    pair = read_pair(spark, data_dir, CHANNEL)
    return schema.align_columns(pair.source, pair.target)[1]


def diff_custom_equality(
    spark: SparkSession,
    data_dir: str,
    rules: Mapping[str, Rule] = PERSON_RULES,
    ignore: tuple[str, ...] = ("bmale",),
) -> DataFrame:
    """Classify every person using lenient equality rules to avoid unnecessary updates.

    The default rules ignore case and trailing spaces in names, allow a one-day tolerance on birth
    dates, and ignore line endings and null versus empty strings in biographies.
    """
    pair = read_pair(spark, data_dir, PERSON)
    changes = diff.diff_pair(pair, keep_identical=True, rules=rules, ignore=ignore)
    return diff.list_changes(changes)


def diff_despite_clock_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return changed slots, ignoring shifts of exactly one hour (e.g. a missed DST change)."""
    hour_shift_rule = differs_by_exactly(timedelta(hours=1))
    pair = read_pair(spark, data_dir, SCHEDULE)
    changes = diff.diff_pair(
        pair, rules={"dtstart": hour_shift_rule, "dtend": hour_shift_rule}
    )
    return diff.list_changes(changes)


def rows_to_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full schedule rows that are missing from the target."""
    pair = read_pair(spark, data_dir, SCHEDULE)
    return rowsets.rows_to_insert(pair.source, pair.target, pair.keys)


def rows_to_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (programme, keyword) rows that exist only in the target."""
    pair = read_pair(spark, data_dir, KEYWORD)
    return rowsets.rows_to_delete(pair.source, pair.target, pair.keys)


def rows_to_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new and old values of every updated slot."""
    pair = read_pair(spark, data_dir, SCHEDULE)
    return rowsets.rows_to_update(pair.source, pair.target, pair.keys)


def rows_in_both(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return source person rows whose id also exists in the target, with the SHA-1 of the id."""
    pair = read_pair(spark, data_dir, PERSON)
    matched_df = rowsets.rows_in_both(pair.source, pair.target, pair.keys)
    return with_key_hash(matched_df, pair.keys, "sha1")


def rows_identical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return person rows that are identical on both sides, with the SHA-1 of id and name."""
    pair = read_pair(spark, data_dir, PERSON)
    unchanged_df = rowsets.rows_identical(pair.source, pair.target, may_repeat=False)
    return with_key_hash(unchanged_df, ["nid", "strname"], "sha1")


def rows_new_or_changed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the person rows to upsert, with the SHA-1 of id and name."""
    pair = read_pair(spark, data_dir, PERSON)
    upserts_df = rowsets.rows_new_or_changed(pair.source, pair.target, may_repeat=False)
    return with_key_hash(upserts_df, ["nid", "strname"], "sha1")
