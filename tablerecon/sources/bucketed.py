"""Bucketed table copies for repeated joins on the same key without a shuffle."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tablerecon.functions.columns import quote_columns
from tablerecon.session import get_parallelism
from tablerecon.sources.filesystem import HadoopPath
from tablerecon.sources.versions import VersionedDirectory

# Spark's limit on the number of buckets.
MAX_BUCKETS = 100_000


def get_or_create_bucketed_copy(
    df: DataFrame, keys: Sequence[str], location: HadoopPath
) -> DataFrame:
    """Return a copy of ``df`` bucketed and sorted by key, writing it only on first use."""
    spark = df.sparkSession
    table_dir = VersionedDirectory(df.sparkSession, location.path)
    if table_dir.latest is None:
        subdir = table_dir.new_subfolder()
        n_buckets = min(get_parallelism(spark), MAX_BUCKETS)
        writer = df.repartition(n_buckets, *quote_columns(keys)).write
        with _temporary_catalog_table(spark) as table_name:
            bucketed_writer = writer.bucketBy(n_buckets, *keys).sortBy(*keys)
            bucketed_writer.saveAsTable(
                table_name, "parquet", path=(location / subdir).uri()
            )
        table_dir.publish({"rows": subdir, "buckets": n_buckets})
    with _temporary_catalog_table(spark) as table_name:
        bucket_spec = f"({', '.join(quote_columns(keys))}) INTO {table_dir.latest['buckets']} BUCKETS"
        spark.sql(
            f"CREATE TABLE {table_name} ({df.schema.toNullable().toDDL()}) USING parquet "
            f"CLUSTERED BY {bucket_spec} LOCATION :path",
            args={"path": table_dir.current("rows").uri()},
        )
        return spark.table(table_name)


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Bucketing metadata requires a catalog table, but the data files remain after it is dropped.
    """
    table_name = f"tablerecon_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
