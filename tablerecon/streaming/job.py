"""Base class for streaming jobs, and support for backfilling a job from a static table."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tablerecon.functions.columns import sum_columns
from tablerecon.operators.ordering import compute_split_points
from tablerecon.sources.filesystem import HadoopPath
from tablerecon.sources.versions import VersionedDirectory

DEFAULT_BACKFILL_CHUNKS = 3

# A large backfill chunk is split into micro-batches of at most this size.
MAX_BATCH_BYTES = 2**38

_BACKFILL_CHUNK_COL = "backfill_delivery"

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_QUERY_START_LOCK = Lock()


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and results under one location.

    A new instance with the same location resumes from the checkpoint.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = HadoopPath(spark, location)

    def start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        """Start the streaming query; ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        checkpoint_dir = self.location / "progress"
        writer = self._writer(stream_df).option(
            "checkpointLocation", checkpoint_dir.path
        )
        with _use_rocksdb_state_store(stream_df.sparkSession):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(stream_df, availableNow=True).awaitTermination()

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""

    @abstractmethod
    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the job's transformations and sink."""


def backfill(
    job: StreamJob,
    df: DataFrame,
    order: Column,
    n_chunks: int = DEFAULT_BACKFILL_CHUNKS,
) -> None:
    """Run a static table through a streaming job in chunks.

    ``order`` is an integer column that determines which rows are processed first. The job stops
    after each chunk and restarts from its checkpoint for the next. Chunks are staged only once,
    so another call with the same location resumes with the pending chunks.
    """
    staging = VersionedDirectory(job.spark, (job.location / "backfill").path)
    if staging.latest is None:
        splits = compute_split_points(
            df.select(order.alias("place")), "place", n_chunks
        ).collect()
        chunk_col = sum_columns(
            (order > split.boundary).eqNullSafe(True).cast("int") for split in splits
        )
        subdir = staging.new_subfolder()
        chunked_df = df.withColumn(_BACKFILL_CHUNK_COL, chunk_col)
        chunked_df.write.parquet(
            staging.path_of(subdir), partitionBy=_BACKFILL_CHUNK_COL
        )
        staging.publish({"waiting": subdir, "deliveries": n_chunks, "done": 0})
    input_dir = staging.root / "arrived"
    input_dir.make_folder()
    stream_df = (
        job.spark.readStream.schema(df.schema)
        .options(recursiveFileLookup=True, maxBytesPerTrigger=MAX_BATCH_BYTES)
        .parquet(input_dir.path)
    )
    for chunk_id in range(staging.latest["done"], staging.latest["deliveries"]):
        chunk_dir = staging.current("waiting") / f"{_BACKFILL_CHUNK_COL}={chunk_id}"
        if chunk_dir.exists():
            chunk_dir.move_to(input_dir / str(chunk_id))
        job.catch_up(stream_df)
        staging.publish(staging.latest | {"done": chunk_id + 1})


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily set the RocksDB configs, keeping user overrides. Queries copy them at startup."""
    with _QUERY_START_LOCK:
        unset_keys = [
            key for key in _ROCKSDB_STATE_CONF if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, _ROCKSDB_STATE_CONF[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
