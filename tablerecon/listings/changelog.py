"""Batch jobs over the changelog of the source schedule since its initial snapshot."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tablerecon.listings.tables import (
    SCHEDULE_LOG,
    resolve_output_location,
    read_table,
    read_tables,
)
from tablerecon.operators import changelog
from tablerecon.operators.diff import changed_columns
from tablerecon.sources.scratch import store


def log_net_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the changelog into at most one net change per slot."""
    changes = changelog.compute_net_changes(
        read_table(spark, data_dir, "schedule_log"), SCHEDULE_LOG
    )
    new_value_columns = (f"new.{column}" for column in SCHEDULE_LOG.values)
    return changes.select(
        "key.*", "op", *new_value_columns, changed_columns(), "n_entries"
    )


def log_chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changelog entries that would not apply cleanly; their slots must be diffed again."""
    schedule_df, log_df = read_tables(spark, data_dir, "src_schedule", "schedule_log")
    breaks = changelog.find_chain_breaks(schedule_df, log_df, SCHEDULE_LOG)
    return breaks.withColumnRenamed("previous_position", "previous_logid")


def log_row_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 history table with every slot version and its validity interval."""
    schedule_df, log_df = read_tables(spark, data_dir, "src_schedule", "schedule_log")
    history = changelog.build_row_history(schedule_df, log_df, SCHEDULE_LOG)
    return store(history, resolve_output_location(spark, output, "schedule-history"))


def diff_as_of_time(
    spark: SparkSession, data_dir: str, moment: datetime = datetime(2024, 6, 17)
) -> DataFrame:
    """Diff the target against the source schedule as of ``moment``, flagging new differences."""
    table_names = ["src_schedule", "tgt_schedule", "schedule_log"]
    source, target, log_df = read_tables(spark, data_dir, *table_names)
    return changelog.diff_as_of(source, target, log_df, SCHEDULE_LOG, moment)
