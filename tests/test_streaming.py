"""Tests for streaming jobs under out-of-order data, cross-batch duplicates, restarts and crashes."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tablerecon import list_changes
from tablerecon.functions.ranges import key_range_id
from tablerecon.listings import streams, streams_sql
from tablerecon.listings.checksums import SLOT_CHECKSUM_COLUMNS
from tablerecon.listings.tables import (
    PROGRAMME_DUMP,
    SCHEDULE_LOG,
    SCRIPT_STYLE,
    read_table,
)
from tablerecon.sources.filesystem import HadoopPath
from tablerecon.streaming import merged_table
from tablerecon.streaming.changelog import (
    ChangeMonitor,
    Replica,
    RunningChecksums,
    StatementFeed,
)
from tablerecon.streaming.compare import StreamingDiff, TwoSidedStreamMatcher
from tablerecon.streaming.dedup import DeduplicationStore
from tablerecon.streaming.job import StreamJob
from tests.made_up_listings import write_edge_case_listings
from tests.support import (
    Listings,
    assert_matches_sql,
    to_multiset,
    make_df,
    get_physical_plan,
)

JOBS = {
    "replica": (Replica, [SCHEDULE_LOG], streams_sql.CURRENT_SCHEDULE),
    "feed": (
        StatementFeed,
        [SCHEDULE_LOG, "schedule", SCRIPT_STYLE],
        streams_sql.LOG_STATEMENTS,
    ),
    "checksums": (
        RunningChecksums,
        [SCHEDULE_LOG, SLOT_CHECKSUM_COLUMNS],
        streams_sql.RUNNING_CHECKSUMS,
    ),
    "monitor": (ChangeMonitor, [SCHEDULE_LOG], streams_sql.HOURLY_CHANGE_COUNTS),
    "match": (
        TwoSidedStreamMatcher,
        [PROGRAMME_DUMP, "source", "target"],
        streams_sql.FINAL_DIFF_RESULTS,
    ),
}


@pytest.fixture(scope="module")
def awkward(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("streamed")
    write_edge_case_listings(data_dir, seed=11)
    return Listings.open(data_dir)


def append_and_read_stream(df, input_dir: Path):
    """Append a DataFrame to the input directory and return a stream over that directory."""
    df.write.mode("append").parquet(str(input_dir))
    return df.sparkSession.readStream.schema(df.schema).parquet(str(input_dir))


def delete_last_commit(job_dir: Path) -> None:
    """Simulate a crash between writing a batch and committing it to the checkpoint."""
    commits_dir = job_dir / "progress" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", JOBS)
def test_results_are_unaffected_by_out_of_order_and_duplicate_rows(
    spark, awkward, tmp_path, name
):
    job_class, job_args, sql = JOBS[name]
    if job_class is RunningChecksums:
        job_args = [*job_args, key_range_id("nscheduleid", 1000)]
    table_name = (
        "programme_dump" if job_class is TwoSidedStreamMatcher else "schedule_log"
    )
    df = read_table(spark, awkward.folder, table_name)
    bucket = F.pmod(F.hash(df.columns[0]), F.lit(5))

    for bucket_ids in ([3, 4], [0, 1], [1, 2, 3]):
        job = job_class(spark, str(tmp_path / "job"), *job_args)
        if hasattr(job, "seed"):
            job.seed(read_table(spark, awkward.folder, "src_schedule"))
        job.catch_up(
            append_and_read_stream(
                df.filter(bucket.isin(bucket_ids)), tmp_path / "inbox"
            )
        )
        if bucket_ids == [0, 1]:
            delete_last_commit(tmp_path / "job")

    assert to_multiset(job.result()) == to_multiset(awkward.rows(sql))
    if job_class is Replica:
        assert to_multiset(job.quarantine()) == to_multiset(
            df.filter(~SCHEDULE_LOG.is_valid).distinct()
        )


def test_deletes_are_deferred_until_source_is_complete(spark, tmp_path):
    schema = "id int, text string"
    target_rows = [("a", 1, 0), ("b", 2, 0), ("c", 3, 0)]
    target = make_df(spark, "text string, id bigint, own int", target_rows)

    def ingest(rows):
        job = StreamingDiff(spark, str(tmp_path / "job"), target, ["id"])
        job.catch_up(
            append_and_read_stream(make_df(spark, schema, rows), tmp_path / "inbox")
        )
        return job

    assert to_multiset(list_changes(ingest([(9, "new")]).result())) == to_multiset(
        [(9, "insert", "")]
    )
    delete_last_commit(tmp_path / "job")
    job = ingest([(1, "a"), (3, "changed")])
    expected_upserts = [(9, "insert", ""), (3, "update", "text")]
    assert to_multiset(list_changes(job.result())) == to_multiset(expected_upserts)
    job.finish()
    job.finish()
    assert to_multiset(list_changes(job.result())) == to_multiset(
        [*expected_upserts, (2, "delete", "")]
    )
    with pytest.raises(ValueError, match="finished"):
        ingest([(2, "too late")])


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (streams.stream_apply_log, streams_sql.CURRENT_SCHEDULE),
        (streams.stream_log_to_script, streams_sql.LOG_STATEMENTS),
        (streams.stream_running_checksums, streams_sql.RUNNING_CHECKSUMS),
        (streams.stream_change_counts, streams_sql.HOURLY_CHANGE_COUNTS),
        (streams.stream_diff_against_target, streams_sql.CHANGED_CREDITS),
        (streams.stream_match_both_sides, streams_sql.FINAL_DIFF_RESULTS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_interrupted_job_resumes_on_restart(
    spark, awkward, tmp_path, monkeypatch, job, sql
):
    def fail_on_second_call(self, stream):
        calls.append(stream)
        if len(calls) == 2:
            raise InterruptedError
        original_catch_up(self, stream)

    original_catch_up, calls = StreamJob.catch_up, []
    monkeypatch.setattr(StreamJob, "catch_up", fail_on_second_call)
    with pytest.raises(InterruptedError):
        job(spark, awkward.folder, str(tmp_path))
    for _ in range(2):
        assert_matches_sql(
            job(spark, awkward.folder, str(tmp_path)), awkward.duckdb, sql
        )
    assert len(calls) == 4


def test_micro_batch_diff_does_not_shuffle_target(
    spark, tmp_path, monkeypatch, no_broadcasts
):
    def spy_merge_batch(self, df, batch_id):
        plans.append(get_physical_plan(df))
        original_merge_batch(self, df, batch_id)

    original_merge_batch = merged_table.MergeOnReadTable.merge_batch
    plans = []
    monkeypatch.setattr(merged_table.MergeOnReadTable, "merge_batch", spy_merge_batch)
    target = spark.range(100).selectExpr("int(id) AS id", "id AS amount")
    job = StreamingDiff(spark, str(tmp_path / "a job's folder"), target, ["id"])
    sparse_batch_df = spark.range(0, 120, 20).selectExpr(
        "id", "least(id, 60) AS amount"
    )
    job.catch_up(append_and_read_stream(sparse_batch_df, tmp_path / "inbox"))
    assert to_multiset(list_changes(job.result())) == to_multiset(
        [(80, "update", "amount"), (100, "insert", "")]
    )
    (plan,) = plans
    # Both shuffles are on the batch side: one for its full rows and one for its keys only.
    assert plan.count("Bucketed: true") == 1 and plan.count("Exchange") == 2


def test_uses_rocksdb_state_store_without_changing_session_config(
    spark, awkward, tmp_path
):
    job = TwoSidedStreamMatcher(
        spark, str(tmp_path / "job"), PROGRAMME_DUMP, "source", "target"
    )
    stream_df = append_and_read_stream(
        read_table(spark, awkward.folder, "programme_dump"), tmp_path / "inbox"
    )
    query = job.start(stream_df, availableNow=True)
    query.awaitTermination()
    (state_operator,) = query.lastProgress["stateOperators"]
    assert any(
        metric.startswith("rocksdb") for metric in state_operator["customMetrics"]
    )
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_deduplication_is_idempotent_on_batch_replay(spark, tmp_path):
    first_rows = [
        (1, "hot", None),
        (1, None, "hot"),
        (2, "a", "bc"),
        (2, "ab", "c"),
        (9, None, None),
    ]
    second_rows = [(0, "a", "bc"), (9, None, "")]
    dedup_store = DeduplicationStore(HadoopPath(spark, str(tmp_path)), ["n", "a", "b"])
    replayed_batch = (1, first_rows + second_rows, second_rows)
    for batch_id, rows, expected_new in [
        (0, first_rows + first_rows[:1] * 5000, first_rows),
        replayed_batch,
        replayed_batch,
    ]:
        batch_df = make_df(spark, "n int, a string, b string", rows)
        dedup_store.create(batch_df.schema)
        assert to_multiset(dedup_store.add(batch_df, batch_id)) == to_multiset(
            expected_new
        )
    assert to_multiset(dedup_store.read()) == to_multiset(first_rows + second_rows)


def test_layers_are_compacted_as_they_accumulate(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(merged_table, "LAYERS_PER_MERGE", 2)
    table = merged_table.MergeOnReadTable(
        HadoopPath(spark, str(tmp_path)),
        lambda df: df.groupBy("id").agg(F.sum("n").alias("n")),
    )
    increments_df = spark.range(0, 2, 1, 1).selectExpr("id", "1L AS n")
    table.create(increments_df.schema, increments_df)
    for batch_id in [0, 1, 2, 2, 3, 4, 5]:
        table.merge_batch(increments_df, batch_id)
    assert to_multiset(table.read()) == to_multiset([(0, 7), (1, 7)])
    assert len(table.read().inputFiles()) == 3
