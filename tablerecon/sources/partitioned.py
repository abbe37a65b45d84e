"""A partitioned Parquet table that supports atomic overwrites of individual partitions."""

from __future__ import annotations

from collections.abc import Collection
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablerecon.functions.columns import quote_columns
from tablerecon.model import TableSpec
from tablerecon.session import get_parallelism
from tablerecon.sources.versions import VersionedDirectory


class PartitionedTable:
    """A table stored in Hive-style ``<column>=<value>`` partition directories.

    ``partition_expr`` must compute a non-null string partition value for every row.

    The published manifest maps each partition value to its directory. An overwrite swaps all
    affected entries atomically, so readers never see a partial sync, and drops partitions that
    have become empty. Spark's dynamic partition overwrite does neither.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        spec: TableSpec,
        partition_column: str,
        partition_expr: Column,
    ):
        self.spark = spark
        self.spec = spec
        self.column = partition_column
        self.label = partition_expr
        self._folder = VersionedDirectory(spark, location)

    @property
    def exists(self) -> bool:
        return self._folder.latest is not None

    @property
    def folders(self) -> dict[str, str]:
        """The path of each partition, keyed by partition value."""
        partitions = self._folder.require_latest()["partitions"]
        return {
            value: self._folder.path_of(relative_path)
            for value, relative_path in partitions.items()
        }

    def read(self, partition_values: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions (all by default) without listing the other directories."""
        schema = StructType.fromJson(self._folder.require_latest()["schema"])
        paths = [
            path
            for value, path in self.folders.items()
            if partition_values is None or value in partition_values
        ]
        return (
            self.spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )

    def write(self, df: DataFrame, replacing: Collection[str] | None = None) -> None:
        """Overwrite the partitions in ``replacing`` (the whole table by default) with ``df``."""
        subdir = self._folder.new_subfolder()
        # Range-partition by partition value and key so that small partitions get one file
        # and large ones get many.
        repartitioned_df = df.withColumn(self.column, self.label).repartitionByRange(
            get_parallelism(self.spark), *quote_columns([self.column, *self.spec.keys])
        )
        repartitioned_df.write.parquet(
            self._folder.path_of(subdir), partitionBy=self.column
        )

        partitions = {}
        if replacing is not None:
            existing_partitions = self._folder.require_latest()["partitions"]
            partitions = {
                value: existing_partitions[value]
                for value in existing_partitions
                if value not in replacing
            }
        for dir_name in (self._folder.root / subdir).names():
            value = unquote(dir_name.partition("=")[2])
            if value in partitions:
                raise ValueError(
                    f"partition {value} was given rows but is not being replaced"
                )
            partitions[value] = f"{subdir}/{dir_name}"
        self._folder.publish(
            {"schema": df.schema.jsonValue(), "partitions": partitions}
        )
