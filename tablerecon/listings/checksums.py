"""Table and key-range checksums, and checksum-based comparisons."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablerecon.frames import prepend_labels, union_all
from tablerecon.functions import ranges
from tablerecon.listings.tables import (
    CREDIT,
    SCHEDULE,
    SCHEDULE_KEY_RANGE_WIDTH,
    SPECS,
    union_table_reports,
    read_pair,
    read_pairs,
    read_table,
)
from tablerecon.operators import checksums, pruning
from tablerecon.operators.diff import list_changes

log = logging.getLogger(__name__)

# Channel columns in hashing order, and the subset declared NOT NULL.
CHANNEL_HASH_ORDER = (
    "ncategoryid",
    "nid",
    "strdescription",
    "stremail",
    "strimagepath",
    "strname",
    "strpostaladdress",
    "strtelephone",
    "strwebsiteurl",
    "norderingno",
    "bincludeinlibrarysearch",
    "strshortname",
    "ncountryid",
    "strcountryname",
    "strshortcountryname",
    "strwatchliveurl",
)
CHANNEL_REQUIRED_COLUMNS = ("nid", "strname", "bincludeinlibrarysearch", "strshortname")

# Identifying columns of a channel or person, and the viewer-facing columns of a slot.
ID_AND_NAME_COLUMNS = ("nid", "strname")
SLOT_CHECKSUM_COLUMNS = ("nscheduleid", "strdescription", "dtstart", "dtend")


def checksum_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a row count and a checksum of id and name for each channel and person table."""
    tables = ["src_channel", "tgt_channel", "src_person", "tgt_person"]
    return union_table_reports(
        spark,
        data_dir,
        tables,
        lambda df: checksums.checksum_sum(df, ID_AND_NAME_COLUMNS),
    )


def checksum_sum_null_marked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checksum each schedule table with null markers to detect values moved between columns."""
    tables = ["src_schedule", "tgt_schedule"]
    return union_table_reports(
        spark,
        data_dir,
        tables,
        lambda df: checksums.checksum_sum_nullsafe(df, SLOT_CHECKSUM_COLUMNS),
    )


def checksum_key_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and checksum each bucket of a million person ids per side, ranked by checksum."""

    def compute_bucket_checksums(df: DataFrame) -> DataFrame:
        return checksums.checksum_buckets(df, "nid", ID_AND_NAME_COLUMNS)

    # Labels are a sign and three digits, so a window has at most 2,000 rows at any table size.
    checksum_window = Window.partitionBy("table_name").orderBy("sig", "bucket")
    return (
        union_table_reports(
            spark, data_dir, ["src_person", "tgt_person"], compute_bucket_checksums
        )
        .withColumnRenamed("min_key", "min_nid")
        .withColumn("seq_no", F.row_number().over(checksum_window))
    )


def key_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each person id to its checksum bucket, for looking up rows in a mismatched bucket."""
    person_df = read_table(spark, data_dir, "src_person")
    return person_df.select("nid", ranges.key_bucket("nid").alias("bucket"))


def checksum_xor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 128-bit XOR checksum over the 16 shared columns of each channel table."""

    def compute_checksum(df: DataFrame) -> DataFrame:
        return checksums.checksum_xor(df, CHANNEL_HASH_ORDER, CHANNEL_REQUIRED_COLUMNS)

    return union_table_reports(
        spark, data_dir, ["src_channel", "tgt_channel"], compute_checksum
    )


def checksum_xor_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute XOR checksums of each credit table in chunks of 1,000 slot ids."""
    chunk_id = ranges.key_range_id("nscheduleid", SCHEDULE_KEY_RANGE_WIDTH)

    def compute_chunk_checksums(df: DataFrame) -> DataFrame:
        return checksums.checksum_xor(df, required=CREDIT.keys, chunk=chunk_id)

    return union_table_reports(
        spark, data_dir, ["src_credit", "tgt_credit"], compute_chunk_checksums
    )


def compare_range_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ranges of 1,000 slot ids using checksums computed independently on each side."""
    pair = read_pair(spark, data_dir, SCHEDULE)
    range_id = ranges.key_range_id("nscheduleid", SCHEDULE_KEY_RANGE_WIDTH)
    return pruning.compare_checksums(pair.source, pair.target, range_id)


def compare_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each table is in sync using one checksum per side, without shuffling rows."""
    comparisons = union_all(
        prepend_labels(
            pruning.compare_checksums(pair.source, pair.target), table_name=pair.name
        )
        for pair in read_pairs(spark, data_dir, *SPECS)
    )
    return comparisons.select("table_name", "source_cnt", "target_cnt", "in_sync")


def diff_changed_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all changed slots, diffing rows only in key ranges with mismatched checksums."""
    pair = read_pair(spark, data_dir, SCHEDULE)
    range_id = ranges.key_range_id("nscheduleid", SCHEDULE_KEY_RANGE_WIDTH)
    result = pruning.diff_table_pruned(pair.source, pair.target, pair.keys, range_id)
    log.info(
        "ranges: %d compared, %d skipped", result.ranges_compared, result.ranges_skipped
    )
    return list_changes(result.changes).select(
        "nscheduleid", range_id.alias("range_id"), "op", "changed_columns"
    )


def checksum_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drill down into mismatched slot id ranges, from a million ids wide to at most ten rows."""
    pair = read_pair(spark, data_dir, SCHEDULE)
    return pruning.checksum_drilldown(pair.source, pair.target, "nscheduleid")
