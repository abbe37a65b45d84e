"""Persisted tables that merge each micro-batch of a stream exactly once."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.streaming import DataStreamWriter

from tablerecon.operators.keys import get_latest_rows
from tablerecon.sources.filesystem import HadoopPath
from tablerecon.sources.versions import VersionedDirectory

LAYERS_PER_MERGE = 8

_BATCH_ID_COL = "batch_id"


class MergeOnReadTable:
    """A merge-on-read Parquet table with tiered compaction.

    Plain Parquet has no MERGE, and rewriting a large table for every batch is too expensive. Each
    batch is therefore written as a separate layer, and ``merge_fn`` combines the layers on read.
    Once a generation has enough layers they are compacted into one, which keeps the layer count
    logarithmic. ``merge_fn`` must accept its own output as input and must not depend on row
    order; the default keeps all rows.
    """

    def __init__(
        self,
        location: HadoopPath,
        merge_fn: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ):
        self._folder = VersionedDirectory(location.spark, location.path)
        self._spark = location.spark
        self._merge = merge_fn

    @property
    def exists(self) -> bool:
        return self._folder.latest is not None

    def create(self, schema: StructType, rows: DataFrame | None = None) -> None:
        """Create the table if it does not exist, optionally with initial rows."""
        if not self.exists:
            layers = [] if rows is None else [self._write(rows, generation=None)]
            self._folder.publish(
                {"schema": schema.jsonValue(), "batch_id": -1, "layers": layers}
            )

    def merge_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Append a batch, skipping it if it is already committed and is replayed after a crash."""
        manifest = self._folder.require_latest()
        if batch_id <= manifest["batch_id"]:
            # Spark only commits a batch's state store updates when its rows are consumed.
            rows.write.format("noop").mode("append").save()
            return
        layers = [*manifest["layers"], self._write(rows, generation=0)]
        generation = 0
        while (
            sum(layer["generation"] == generation for layer in layers)
            >= LAYERS_PER_MERGE
        ):
            generation += 1
            compacted_df = self._merge(self._read(layers[-LAYERS_PER_MERGE:]))
            layers[-LAYERS_PER_MERGE:] = [self._write(compacted_df, generation)]
        self._folder.publish(manifest | {"batch_id": batch_id, "layers": layers})

    def read(self) -> DataFrame:
        return self._merge(self._read(self._folder.require_latest()["layers"]))

    def _read(self, layers: Sequence[dict]) -> DataFrame:
        schema = StructType.fromJson(self._folder.require_latest()["schema"])
        paths = (self._folder.path_of(layer["folder"]) for layer in layers)
        return self._spark.read.schema(schema).parquet(*paths)

    def _write(self, rows: DataFrame, generation: int | None) -> dict:
        subdir = self._folder.new_subfolder()
        rows.write.parquet(self._folder.path_of(subdir))
        return {"folder": subdir, "generation": generation}


class UpsertTable:
    """A sink for update-mode aggregations that keeps the row from the latest batch for each key."""

    def __init__(self, location: HadoopPath, keys: Sequence[str]):
        self._table = MergeOnReadTable(
            location, lambda rows: get_latest_rows(rows, keys, _BATCH_ID_COL)
        )

    def writer(self, updates_df: DataFrame) -> DataStreamWriter:
        self._table.create(
            StructType([*updates_df.schema, StructField(_BATCH_ID_COL, LongType())])
        )
        return updates_df.writeStream.outputMode("update").foreachBatch(self._revise)

    def read(self) -> DataFrame:
        return self._table.read().drop(_BATCH_ID_COL)

    def _revise(self, rows: DataFrame, batch_id: int) -> None:
        self._table.merge_batch(
            rows.withColumn(_BATCH_ID_COL, F.lit(batch_id).cast("long")), batch_id
        )
