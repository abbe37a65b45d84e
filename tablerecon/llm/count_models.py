"""Count-based language models that score a text by summing values over its events.

The counts table grows with the corpus. To score texts without shuffling them, the values of a
bounded set of the most frequent events (the *head*) are broadcast. The remaining rare events are
joined against the full table, so the size of the head affects cost but never the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Protocol

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from tablerecon.frames import sums
from tablerecon.functions.columns import column_at
from tablerecon.llm.arrays import (
    to_list_array,
    segment_ids,
    run_length_encode,
    segment_sums,
    slice_batches,
    sum_by_key,
)
from tablerecon.llm.frames import utf8_bytes_or_empty, stored, materialize_with_row_id
from tablerecon.operators.skew import find_hot_groups_from_counts, salted_join

HEAD_EVENTS = 2**20

# A task flushes its partial counts to the shuffle once it has buffered about this many.
_EVENTS_PER_FLUSH = 2**21

_EVENT_COUNTS_TYPE = ArrayType(StructType().add("event", "long").add("times", "long"))

# Maps a batch of binary texts to a flat array of 64-bit events and the event count per text.
EventExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


class CountModel(Protocol):
    """A model whose ``counts`` table holds the ``count`` of each ``event`` in the training data."""

    counts: DataFrame
    events_of: EventExtractor

    def values_of(self, events: DataFrame) -> DataFrame:
        """Return the score contributions (doubles) of each distinct ``event``, seen or unseen."""


def count_events(
    docs: DataFrame, extractor: EventExtractor, text_column: str = "text"
) -> DataFrame:
    """Count events over the full text of all documents, pre-aggregating before the shuffle."""

    def merge_counts(buffer: list[pa.StructArray]) -> pa.RecordBatch:
        events, counts = pa.concat_arrays(buffer).flatten()
        totals = sum_by_key(events.to_numpy(), counts.to_numpy())
        return pa.record_batch(list(totals), names=["event", "count"])

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in slice_batches(batches):
            buffer.append(pc.value_counts(extractor(batch["text"])[0]))
            if sum(map(len, buffer)) >= _EVENTS_PER_FLUSH:
                yield merge_counts(buffer)
                buffer = []
        if buffer:
            yield merge_counts(buffer)

    texts = docs.select(utf8_bytes_or_empty(text_column).alias("text"))
    partial_counts = texts.mapInArrow(count_partition, "event long, count long")
    return stored(partial_counts.groupBy("event").agg(*sums("count")), "counts")


def score_texts(
    docs: DataFrame,
    models: Sequence[CountModel],
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per input row with its id and each model's values summed over the full text.

    The texts are scanned once for all models. A null text is treated as empty. Duplicate rows and
    null ids are scored normally, other columns are ignored, and empty input produces empty output.
    """
    texts = docs.select(
        column_at(id_column).alias("id"), utf8_bytes_or_empty(text_column).alias("text")
    )
    head_tables = [
        model.values_of(_select_frequent_events(model.counts)).toArrow()
        for model in models
    ]
    value_columns = [name for table in head_tables for name in table.column_names[1:]]
    rare_columns = [f"rest_{i}" for i in range(len(models))]
    broadcast_tables = docs.sparkSession.sparkContext.broadcast(head_tables)
    extractors = [model.events_of for model in models]

    def score_frequent_events(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        lookups = [_FrequentEventLookup(table) for table in broadcast_tables.value]
        for batch in slice_batches(batches):
            results = [
                lookup.sums(*extract(batch["text"]))
                for lookup, extract in zip(lookups, extractors)
            ]
            totals = [total for model_totals, _ in results for total in model_totals]
            columns = [
                batch["id"],
                *totals,
                *(rare_counts for _, rare_counts in results),
            ]
            yield pa.record_batch(columns, names=["id", *value_columns, *rare_columns])

    fields = [StructField("id", texts.schema["id"].dataType)]
    fields += [StructField(name, DoubleType()) for name in value_columns]
    fields += [StructField(name, _EVENT_COUNTS_TYPE) for name in rare_columns]
    partial_scores = materialize_with_row_id(
        texts.mapInArrow(score_frequent_events, StructType(fields)), "head-scores"
    )
    terms = partial_scores.drop(*rare_columns)
    for model, name in zip(models, rare_columns):
        rare_terms = _compute_score_terms(
            partial_scores.select("serial", F.inline(name)), model
        )
        terms = terms.unionByName(rare_terms, allowMissingColumns=True)
    totals = terms.groupBy("serial").agg(
        F.first("id", True).alias("id"), *sums(*value_columns)
    )
    return totals.select(F.col("id").alias(id_column), *value_columns)


def _compute_score_terms(event_counts: DataFrame, model: CountModel) -> DataFrame:
    """Multiply the values of each ``event`` by its count (``times``) in each text (``serial``).

    An event that is rare in training can be a hot key in the scored texts, so the join is salted.
    """
    events = stored(event_counts.groupBy("event").count(), "rare-events")
    values = stored(model.values_of(events.select("event")), "rare-values")
    hot_keys = find_hot_groups_from_counts(events, ["event"], "count")
    terms = [(F.col(name) * F.col("times")).alias(name) for name in values.columns[1:]]
    return salted_join(event_counts, values, ["event"], "serial", hot_keys).select(
        "serial", *terms
    )


def _select_frequent_events(counts: DataFrame) -> DataFrame:
    """Select at most ``HEAD_EVENTS`` frequent events, using a count histogram to avoid a sort."""
    bucket = F.floor(4 * F.log2("count"))
    remaining = HEAD_EVENTS
    for bucket_id, n_events in sorted(
        counts.groupBy(bucket).count().collect(), reverse=True
    ):
        remaining -= n_events
        if remaining < 0:
            return counts.where(bucket > bucket_id).select("event")
    return counts.select("event")


class _FrequentEventLookup:
    def __init__(self, table: pa.Table):
        self.events = pd.Index(table["event"].to_numpy())
        # Events missing from the lookup get index -1, which selects the appended zero.
        self.values = [
            np.append(column.to_numpy(), 0.0) for column in table.columns[1:]
        ]

    def sums(
        self, events: np.ndarray, lengths: np.ndarray
    ) -> tuple[list[np.ndarray], pa.Array]:
        """For each text, sum each value over the frequent events and count the rare events."""
        indices = self.events.get_indexer(events)
        is_rare = indices < 0
        totals = [segment_sums(values[indices], lengths) for values in self.values]
        return totals, _count_events_per_text(
            events[is_rare], segment_sums(is_rare, lengths)
        )


def _count_events_per_text(events: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Return the distinct events of each text with their occurrence counts."""
    codes, distinct_events = pd.factorize(events)
    packed_keys, counts = run_length_encode(np.sort(segment_ids(lengths) << 32 | codes))
    event_counts = pa.StructArray.from_arrays(
        [distinct_events[packed_keys % 2**32], counts], ["event", "times"]
    )
    return to_list_array(
        event_counts, np.bincount(packed_keys >> 32, minlength=len(lengths))
    )
