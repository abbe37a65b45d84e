"""Deduplication of streaming rows across micro-batches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tablerecon.operators.rowsets import rows_new_or_changed
from tablerecon.sources.filesystem import HadoopPath
from tablerecon.streaming.merged_table import MergeOnReadTable

_BATCH_COL = "__batch"


class DeduplicationStore:
    """A persisted table of the distinct rows seen so far in a stream.

    Streaming ``dropDuplicates`` shuffles every duplicate of a row to the single task that holds
    its state. Here duplicates are dropped map-side, and a batch is checked only against stored
    rows within its range of the first ``by`` column, which should be a mostly increasing integer.
    """

    def __init__(self, location: HadoopPath, by: Sequence[str]):
        self._table = MergeOnReadTable(location)
        self._by = list(by)

    def create(self, schema: StructType) -> None:
        """Create the table if it does not exist."""
        self._table.create(StructType([*schema, StructField(_BATCH_COL, LongType())]))

    def add(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Store and return the rows not seen in earlier batches. A replay returns the same rows."""
        range_col = F.col(self._by[0])
        min_value, max_value = batch_df.agg(F.min(range_col), F.max(range_col)).first()
        existing_df = self._table.read().filter(
            range_col.between(F.lit(min_value), F.lit(max_value))
        )
        deduplicated_df = batch_df.dropDuplicates(self._by)
        new_df = rows_new_or_changed(
            deduplicated_df, existing_df, self._by, may_repeat=False
        )
        self._table.merge_batch(
            new_df.withColumn(_BATCH_COL, F.lit(batch_id).cast("long")), batch_id
        )
        return self._table.read().filter(F.col(_BATCH_COL) == batch_id).drop(_BATCH_COL)

    def read(self) -> DataFrame:
        return self._table.read().drop(_BATCH_COL)
