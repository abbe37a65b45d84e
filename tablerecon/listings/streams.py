"""Streaming jobs, backfilled from the stored tables.

Each job receives its input in several batches, stopping after each and restarting for the next.
An interrupted run resumes when called again with the same ``output``. To keep a job running after
the backfill, create it with that ``output`` and pass it the live stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablerecon.functions.ranges import key_range_id
from tablerecon.listings.checksums import SLOT_CHECKSUM_COLUMNS
from tablerecon.listings.tables import (
    CREDIT,
    PROGRAMME_DUMP,
    SCHEDULE,
    SCHEDULE_LOG,
    SCHEDULE_KEY_RANGE_WIDTH,
    SCRIPT_STYLE,
    resolve_output_location,
    read_pair,
    read_table,
)
from tablerecon.operators.diff import list_changes
from tablerecon.streaming.changelog import (
    ChangeMonitor,
    Replica,
    RunningChecksums,
    StatementFeed,
)
from tablerecon.streaming.compare import StreamingDiff, TwoSidedStreamMatcher
from tablerecon.streaming.job import StreamJob, backfill


def stream_apply_log(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the change log to a schedule replica; ``last_logid`` is a row's latest applied entry."""
    replica = Replica(
        spark, resolve_output_location(spark, output, "replica"), SCHEDULE_LOG
    )
    replica.seed(read_table(spark, data_dir, "src_schedule"))
    return _read_log_stream(replica, data_dir).withColumnRenamed(
        "last_position", "last_logid"
    )


def stream_log_to_script(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Generate one SQL statement for the target per change log entry, skipping no-ops."""
    location = resolve_output_location(spark, output, "statement-feed")
    feed = StatementFeed(spark, location, SCHEDULE_LOG, SCHEDULE.name, SCRIPT_STYLE)
    return _read_log_stream(feed, data_dir).withColumnRenamed("position", "nlogid")


def stream_running_checksums(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the schedule's range checksums from its change log."""
    location = resolve_output_location(spark, output, "running-checksums")
    range_id = key_range_id("nscheduleid", SCHEDULE_KEY_RANGE_WIDTH)
    checksums = RunningChecksums(
        spark, location, SCHEDULE_LOG, SLOT_CHECKSUM_COLUMNS, range_id
    )
    checksums.seed(read_table(spark, data_dir, "src_schedule"))
    return _read_log_stream(checksums, data_dir)


def stream_change_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count change log entries by hour and action, and report their arrival lag."""
    monitor = ChangeMonitor(
        spark, resolve_output_location(spark, output, "change-counts"), SCHEDULE_LOG
    )
    return _read_log_stream(monitor, data_dir).withColumnRenamed("n_keys", "n_slots")


def stream_diff_against_target(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Diff credits against the target as source files arrive; deletes are emitted at the end."""
    credit_pair = read_pair(spark, data_dir, CREDIT)
    location = resolve_output_location(spark, output, "arriving-diff")
    diff_job = StreamingDiff(spark, location, credit_pair.target, credit_pair.keys)
    backfill(diff_job, credit_pair.source, order=F.xxhash64(*credit_pair.keys))
    diff_job.finish()
    return list_changes(diff_job.result())


def stream_match_both_sides(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a diff result per programme, updated as source and target export rows arrive."""
    location = resolve_output_location(spark, output, "two-sided-match")
    matcher = TwoSidedStreamMatcher(spark, location, PROGRAMME_DUMP, "source", "target")
    backfill(
        matcher, read_table(spark, data_dir, "programme_dump"), order=F.col("nlineid")
    )
    return matcher.result().withColumnsRenamed(
        {"source_line": "source_lineid", "target_line": "target_lineid"}
    )


def _read_log_stream(job: StreamJob, data_dir: str) -> DataFrame:
    """Backfill the job from the change log in arrival order, to reproduce late-arriving entries."""
    arrival_time = F.unix_timestamp(F.coalesce("dtreceived", "dtcommit"))
    backfill(job, read_table(job.spark, data_dir, "schedule_log"), order=arrival_time)
    return job.result()
