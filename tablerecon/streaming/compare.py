"""Streaming jobs that compare a source and a target while one or both are still arriving."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, StringType
from pyspark.sql.streaming import DataStreamWriter

from tablerecon.functions.columns import get_typed_column
from tablerecon.operators.copies import ExportLayout, diff_origins
from tablerecon.operators.diff import (
    as_deletes,
    diff_table,
    filter_changes,
    drop_identical_values,
)
from tablerecon.operators.rowsets import rows_in_both, rows_to_insert
from tablerecon.operators.schema import align_columns
from tablerecon.sources.bucketed import get_or_create_bucketed_copy
from tablerecon.streaming.job import StreamJob
from tablerecon.streaming.merged_table import MergeOnReadTable, UpsertTable


class StreamingDiff(StreamJob):
    """Compares a streaming source with a static target.

    Inserts and updates are stored with each micro-batch. Deletes can only be determined once the
    source is complete, when :meth:`finish` is called. The target is written once, bucketed by
    key, so only the source batches are shuffled, regardless of arrival order.
    """

    def __init__(
        self, spark: SparkSession, location: str, target: DataFrame, keys: Sequence[str]
    ):
        super().__init__(spark, location)
        self.target, self.keys = target, keys
        self._delivered = MergeOnReadTable(self.location / "delivered")
        self._deletes = MergeOnReadTable(self.location / "deletes")

    def finish(self) -> None:
        """Mark the source as complete and store the unmatched target rows as deletes."""
        processed_df = self._delivered.read()
        target_df = self._stored_target(processed_df.select("old.*"))
        unmatched_df = rows_to_insert(
            target_df, processed_df.select("key.*"), self.keys
        )
        self._deletes.create(processed_df.schema, as_deletes(unmatched_df, self.keys))

    def result(self) -> DataFrame:
        """Return the change set so far. It is complete only after :meth:`finish`."""
        changes_df = filter_changes(self._delivered.read())
        return (
            changes_df.union(self._deletes.read())
            if self._deletes.exists
            else changes_df
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        if self._deletes.exists:
            raise ValueError(f"the comparison at {self.location.path} is finished")
        empty_df = self.spark.read.schema(stream_df.schema).parquet()
        target_df = self._stored_target(empty_df)
        self._delivered.create(self._compare(empty_df, target_df).schema)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._delivered.merge_batch(
                self._compare(batch_df, self._near(batch_df, target_df)), batch_id
            )

        return stream_df.writeStream.foreachBatch(process_batch)

    def _stored_target(self, source: DataFrame) -> DataFrame:
        _, target = align_columns(source, self.target)
        return get_or_create_bucketed_copy(target, self.keys, self.location / "target")

    def _compare(self, batch_df: DataFrame, target: DataFrame) -> DataFrame:
        batch_df, target = align_columns(batch_df, target)
        matched_df = rows_in_both(target, batch_df, self.keys)
        return drop_identical_values(
            diff_table(batch_df, matched_df, self.keys, keep_identical=True)
        )

    def _near(self, batch_df: DataFrame, target: DataFrame) -> DataFrame:
        """Prune the target to the batch's key range; key-ordered exports then skip most files."""
        key = get_typed_column(batch_df, self.keys[0])
        if not isinstance(key.type, (IntegralType, StringType, DateType)):
            return target
        min_key, max_key = batch_df.agg(F.min(key.value), F.max(key.value)).first()
        return target.filter(key.value.between(F.lit(min_key), F.lit(max_key)))


class TwoSidedStreamMatcher(StreamJob):
    """Maintains a diff result per key from one stream of both source and target export lines.

    The state for a key is the latest line from each side, so an unmatched line is retained
    indefinitely, and a newer line updates the result.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        layout: ExportLayout,
        source: str,
        target: str,
    ):
        super().__init__(spark, location)
        self.layout = layout
        self.source = source
        self.target = target
        self._verdicts = UpsertTable(self.location / "verdicts", layout.keys)

    def result(self) -> DataFrame:
        """Return the key columns, ``op``, and the latest ``source_line`` and ``target_line``."""
        return self._verdicts.read()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        lines_df = self.layout.fingerprinted(stream_df)
        diff_df = diff_origins(lines_df, self.layout, self.source, self.target).select(
            "key.*",
            "op",
            F.col("new_line").alias("source_line"),
            F.col("old_line").alias("target_line"),
        )
        return self._verdicts.writer(diff_df)
