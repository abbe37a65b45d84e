"""Persist intermediate DataFrames to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tablerecon.errors import LocationError
from tablerecon.session import is_single_node
from tablerecon.sources.filesystem import HadoopPath


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may go without."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not is_single_node(spark):
        raise LocationError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tablerecon-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/tablerecon/{prefix}-{uuid.uuid4().hex}"


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a directory under the checkpoint directory that is deleted on application exit."""
    scratch_dir = HadoopPath(spark, new_scratch_path(spark, prefix))
    scratch_dir.make_temporary_folder()
    return scratch_dir.path


def store(
    rows: DataFrame, path: str, partition_by: list[str] | None = None
) -> DataFrame:
    """Write a DataFrame to a new Parquet directory and read it back."""
    rows.write.parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(
    rows: DataFrame, prefix: str, partition_by: list[str] | None = None
) -> DataFrame:
    """Write a DataFrame to scratch storage so that it can be reused without recomputation.

    This truncates the lineage and gives Spark accurate size statistics, so that a join
    broadcasts the data only if it is below the session's threshold.
    """
    return store(
        rows, f"{create_scratch_dir(rows.sparkSession, prefix)}/rows", partition_by
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but preserve partitioning and row order within each partition."""
    sc = rows.sparkSession.sparkContext
    checkpoint_dir = get_checkpoint_dir(rows.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return rows.checkpoint()
