"""Streaming jobs that consume a change data capture (CDC) log."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType
from pyspark.sql.streaming import DataStreamWriter

from tablerecon.frames import sums
from tablerecon.functions.columns import (
    TypedColumn,
    column_at,
    get_typed_columns,
    quote_columns,
)
from tablerecon.functions.times import epoch_micros, truncate_to_hour
from tablerecon.model import DELETE, INSERT, UPDATE, TableSpec
from tablerecon.operators.changelog import LogLayout, log_to_changes
from tablerecon.operators.checksums import (
    NULL_MARKED_SUM_ENCODING,
    digest_words,
    with_digest_halves,
)
from tablerecon.operators.keys import get_latest_rows
from tablerecon.operators.rowsets import rows_to_insert
from tablerecon.operators.statements import ScriptStyle, render_changes
from tablerecon.streaming.dedup import DeduplicationStore
from tablerecon.streaming.job import StreamJob
from tablerecon.streaming.merged_table import MergeOnReadTable


class Replica(StreamJob):
    """Maintains a replica of a table by applying its change log.

    For each key, the entry with the highest log position wins. Deletes are kept as tombstones,
    so an older entry that arrives late cannot restore a deleted row, and duplicates need no
    streaming state. The cost of a batch scales with the batch size, not the table size.
    """

    def __init__(self, spark: SparkSession, location: str, layout: LogLayout):
        super().__init__(spark, location)
        self.layout = layout
        self._copy = MergeOnReadTable(self.location / "copy")
        self._latest = MergeOnReadTable(self.location / "latest", self._deciding)
        self._quarantine = MergeOnReadTable(
            self.location / "quarantine",
            lambda df: df.dropDuplicates([layout.position]),
        )

    def seed(self, snapshot_df: DataFrame) -> None:
        """Store the initial snapshot that the log applies to. Subsequent calls are no-ops."""
        initial_df = snapshot_df.select(
            *quote_columns(self.layout.keys + self.layout.values)
        )
        self._copy.create(initial_df.schema, initial_df)

    def result(self) -> DataFrame:
        """Return the current rows with their ``last_position`` in the log, null if unchanged."""
        snapshot_df = self._copy.read()
        latest_df = self._latest.read()
        upserted_df = latest_df.filter(column_at(self.layout.action) != DELETE).select(
            *quote_columns(snapshot_df.columns),
            column_at(self.layout.position).alias("last_position"),
        )
        unchanged_df = rows_to_insert(snapshot_df, latest_df, self.layout.keys)
        return upserted_df.unionByName(unchanged_df, allowMissingColumns=True)

    def quarantine(self) -> DataFrame:
        """Return the deduplicated entries that have an incomplete key or an unknown action."""
        return self._quarantine.read()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        self._latest.create(self._deciding(stream_df).schema)
        self._quarantine.create(stream_df.schema)
        return stream_df.writeStream.foreachBatch(self._merge)

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        self._latest.merge_batch(
            self._deciding(batch_df.filter(self.layout.is_valid)), batch_id
        )
        self._quarantine.merge_batch(batch_df.filter(~self.layout.is_valid), batch_id)

    def _deciding(self, log_df: DataFrame) -> DataFrame:
        """Return the latest entry for each key, without its before image."""
        layout = self.layout
        required_cols = quote_columns(
            [*layout.keys, *layout.values, layout.action, layout.position]
        )
        return get_latest_rows(
            log_df.select(*required_cols), layout.keys, layout.position
        )


class StatementFeed(StreamJob):
    """Appends one SQL statement per log entry, exactly once, skipping no-op entries."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        layout: LogLayout,
        table_name: str,
        style: ScriptStyle = ScriptStyle(),
    ):
        super().__init__(spark, location)
        self.layout = layout
        self.spec = TableSpec(table_name, layout.keys)
        self.style = replace(style, bulk=False)
        self._statements = DeduplicationStore(
            self.location / "statements", ["position"]
        )

    def result(self) -> DataFrame:
        """Return each ``statement`` with the log ``position`` that defines its execution order."""
        return self._statements.read()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        changes_df = log_to_changes(stream_df.filter(self.layout.is_valid), self.layout)
        statements_df = render_changes(changes_df, self.spec, self.style).select(
            F.col("position").cast("long"), F.col("text").alias("statement")
        )
        self._statements.create(statements_df.schema)
        return statements_df.writeStream.foreachBatch(self._statements.add)


class RunningChecksums(StreamJob):
    """Incrementally updates range checksums from a change log, without rescanning the table.

    A range's ``cnt`` and ``sum_1`` to ``sum_4`` match those of the null-marked sum signature.
    They are additive, so each entry subtracts its before image and adds its after image. Neither
    image is validated against the table.
    """

    _FIGURES = ("cnt", "sum_1", "sum_2", "sum_3", "sum_4")

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        layout: LogLayout,
        columns: Sequence[str],
        range_id: Column,
    ):
        super().__init__(spark, location)
        self.layout = layout
        self.columns = columns
        self.range_id = range_id
        self._checksums = MergeOnReadTable(self.location / "checksums", self._added_up)
        # An entry has up to two row images, distinguished by the sign of their count.
        self._seen = DeduplicationStore(self.location / "seen", ["__position", "cnt"])

    def seed(self, snapshot_df: DataFrame) -> None:
        """Store the checksums of the initial snapshot. Subsequent calls are no-ops."""
        checksums_df = self._added_up(
            self._shares(snapshot_df.withColumn("__sign", F.lit(1)))
        )
        self._checksums.create(checksums_df.schema, checksums_df)

    def result(self) -> DataFrame:
        """Return one row for each range seen in the snapshot or the log."""
        return self._checksums.read()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        after_image = F.struct(
            self.layout.new_image(stream_df).alias("image"), F.lit(1).alias("__sign")
        )
        before_image = F.struct(
            self.layout.old_image(stream_df).alias("image"), F.lit(-1).alias("__sign")
        )
        position = column_at(self.layout.position).alias("__position")
        images_df = (
            stream_df.filter(self.layout.is_valid)
            .select(position, F.inline(F.array(after_image, before_image)))
            .filter(F.isnotnull("image"))
            .select("image.*", "__position", "__sign")
        )
        deltas_df = self._shares(images_df).select(
            "__position", "range_id", *self._FIGURES
        )
        self._seen.create(deltas_df.schema)
        return deltas_df.writeStream.foreachBatch(self._merge)

    def _merge(self, deltas_df: DataFrame, batch_id: int) -> None:
        self._checksums.merge_batch(
            self._added_up(self._seen.add(deltas_df, batch_id)), batch_id
        )

    def _shares(self, df: DataFrame) -> DataFrame:
        """Add each row's ``range_id`` and checksum deltas, negated where ``__sign`` is -1."""
        hashed_df = with_digest_halves(
            df, self.columns, NULL_MARKED_SUM_ENCODING, "md5"
        )
        deltas = (F.col("__sign") * term for term in [F.lit(1), *digest_words()])
        return hashed_df.withColumns(
            {"range_id": self.range_id, **dict(zip(self._FIGURES, deltas))}
        )

    def _added_up(self, partials_df: DataFrame) -> DataFrame:
        return partials_df.groupBy("range_id").agg(*sums(*self._FIGURES))


class ChangeMonitor(StreamJob):
    """Tracks hourly entry counts and arrival lag for a change log."""

    _KINDS = (INSERT, UPDATE, DELETE, "invalid", "keys")

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        layout: LogLayout,
        late_after: timedelta = timedelta(minutes=10),
    ):
        super().__init__(spark, location)
        self.layout, self.late_after = layout, late_after
        self._hours = MergeOnReadTable(self.location / "hours", self._added_up)
        self._seen = DeduplicationStore(
            self.location / "seen", ["hour_micros", "position", "key"]
        )

    def result(self) -> DataFrame:
        """Return action counts, ``n_invalid``, ``n_keys``, ``n_late`` and max lag by commit hour."""
        return self._hours.read()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        layout = self.layout
        committed_at, received_at = get_typed_columns(
            stream_df, [layout.committed, layout.received]
        )
        # Distinct counts are not additive, so each valid entry is exploded into two events: one for
        # its action and one for its key in that hour. A single deduplication step handles both.
        valid_event_types = F.when(
            layout.is_valid, F.array(column_at(layout.action), F.lit("keys"))
        )
        event_type = F.col("__fact")
        is_key_event = F.col("__fact") == "keys"
        lag_micros = epoch_micros(received_at) - epoch_micros(committed_at)
        hour = TypedColumn(
            "hour_start", truncate_to_hour(committed_at), TimestampNTZType()
        )
        exploded_types = F.explode(
            valid_event_types.otherwise(F.array(F.lit("invalid")))
        )
        events_df = stream_df.withColumn("__fact", exploded_types).select(
            event_type,
            hour.value.alias(hour.name),
            F.zeroifnull(epoch_micros(hour)).alias("hour_micros"),
            F.when(~is_key_event, column_at(layout.position)).alias("position"),
            F.when(is_key_event, layout.key(stream_df)).alias("key"),
            F.when(event_type.isin(INSERT, UPDATE, DELETE), lag_micros).alias("lag"),
        )
        self._seen.create(events_df.schema)
        self._hours.create(self._counted(events_df).schema)
        return events_df.writeStream.foreachBatch(self._merge)

    def _merge(self, events_df: DataFrame, batch_id: int) -> None:
        self._hours.merge_batch(
            self._counted(self._seen.add(events_df, batch_id)), batch_id
        )

    def _counted(self, events_df: DataFrame) -> DataFrame:
        return events_df.groupBy("hour_start").agg(
            *(
                F.count_if(F.col("__fact") == kind).alias(f"n_{kind}")
                for kind in self._KINDS
            ),
            F.count_if(
                F.col("lag") > self.late_after // timedelta(microseconds=1)
            ).alias("n_late"),
            F.max("lag").alias("max_lag_micros"),
        )

    def _added_up(self, partials_df: DataFrame) -> DataFrame:
        counts = sums(*(f"n_{kind}" for kind in self._KINDS), "n_late")
        max_lag = F.max("max_lag_micros").alias("max_lag_micros")
        return partials_df.groupBy("hour_start").agg(*counts, max_lag)
