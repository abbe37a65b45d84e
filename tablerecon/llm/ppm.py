"""Prediction by partial matching (PPM): a byte-level model for text in any script or format.

Each byte is predicted from the longest context in which it occurred during training. Every longer
context contributes an escape probability, estimated from its number of distinct symbols (method C
of Moffat, 1990). Its symbols are then excluded from shorter contexts, so the probabilities in any
context sum to 1.

The context trie is stored as a table of leaves. An *event* is a trie path packed into an integer:
the predicted symbol in the lowest nine bits, then the preceding symbols, most recent first. The top
two levels are small enough to broadcast. Deeper levels are partitioned by subtree, so each subtree
(at most 257 ** 3 leaves) is processed by a single task.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tablerecon.frames import sums
from tablerecon.llm.arrays import (
    flatten_binary,
    segment_offsets,
    run_length_encode,
    segment_sums,
    sum_by_key,
)
from tablerecon.llm.count_models import EventExtractor, count_events
from tablerecon.llm.frames import GROUPS_PER_TASK
from tablerecon.session import get_parallelism

# Marks the end of a text and pads the context before its first byte.
BOUNDARY_SYMBOL = 256
N_SYMBOLS = 257

MAX_ORDER = 4
LEAVES_PER_GROUP = 2**19

_BITS_PER_SYMBOL = 9

# The sorted events of one trie level and their counts.
LevelCounts = tuple[np.ndarray, np.ndarray]


def byte_events(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return one event per byte plus one end-of-text event, and the event count for each text."""
    data, lengths = flatten_binary(texts)
    symbols = np.insert(
        data.astype(np.uint16), segment_offsets(lengths)[1:], BOUNDARY_SYMBOL
    )
    starts = segment_offsets(lengths + 1)[:-1]
    events = symbols.astype(np.int64)
    for lag in range(1, order + 1):
        symbols = np.roll(symbols, 1)
        symbols[starts] = BOUNDARY_SYMBOL
        events |= np.left_shift(symbols, _BITS_PER_SYMBOL * lag, dtype=np.int64)
    return events, lengths + 1


@dataclass(frozen=True, eq=False)
class PpmModel:
    """A fitted PPM model that outputs each text's log10 probability as ``score``.

    A text's code length in bits is ``-score / log10(2)``. To persist the model, write ``counts``
    to a table and reload it with the same ``order``.
    """

    counts: DataFrame
    order: int

    @classmethod
    def fit(
        cls, docs_df: DataFrame, order: int = MAX_ORDER, *, text_column: str = "text"
    ) -> PpmModel:
        """Fit the model by counting each byte in the context of its ``order`` preceding symbols.

        Null text is treated as empty. An empty training set gives a uniform distribution.
        """
        if not 1 <= order <= MAX_ORDER:
            raise ValueError(f"order must be from 1 to {MAX_ORDER}")
        return cls(
            count_events(docs_df, partial(byte_events, order=order), text_column), order
        )

    @property
    def events_of(self) -> EventExtractor:
        return partial(byte_events, order=self.order)

    def values_of(self, events_df: DataFrame) -> DataFrame:
        spark, order = events_df.sparkSession, self.order
        by_bigram = self.counts.groupBy(
            F.col("event").bitwiseAND(_context_mask(1)).alias("event")
        )
        bigram_counts = by_bigram.agg(
            *sums("count"), F.count("*").alias("n_leaves")
        ).toArrow()
        n_leaves = int(bigram_counts["n_leaves"].to_numpy().sum())
        n_groups = max(
            GROUPS_PER_TASK * get_parallelism(spark),
            math.ceil(n_leaves / LEAVES_PER_GROUP),
        )
        top_levels = spark.sparkContext.broadcast(
            [_aggregate_level(bigram_counts, 0), _aggregate_level(bigram_counts, 1)]
        )

        def group_by_subtree(df: DataFrame) -> GroupedData:
            subtree = F.shiftright("event", _BITS_PER_SYMBOL).bitwiseAND(
                _context_mask(1)
            )
            group = F.pmod(F.xxhash64(subtree), F.lit(n_groups))
            return df.withColumn("group", group).groupBy("group")

        def score_events(events: pa.Table, leaves: pa.Table) -> pa.Table:
            levels = top_levels.value + [
                _aggregate_level(leaves, depth) for depth in range(2, order + 1)
            ]
            scores = log10_probabilities(levels, events["event"].to_numpy())
            return pa.table({"event": events["event"], "score": scores})

        # The alias avoids an ambiguous column reference when events_df derives from self.counts.
        grouped_events = group_by_subtree(
            events_df.select(F.col("event").alias("event"))
        )
        cogrouped = grouped_events.cogroup(group_by_subtree(self.counts))
        return cogrouped.applyInArrow(score_events, "event long, score double")


def log10_probabilities(levels: list[LevelCounts], events: np.ndarray) -> np.ndarray:
    """Score each event, backing off from its longest context until one predicts its symbol."""
    scores = np.zeros(len(events))
    pending = np.arange(len(events))
    n_excluded = excluded_total = np.zeros(len(events), np.int64)
    for depth in reversed(range(len(levels))):
        paths, counts = levels[depth]
        contexts, n_symbols = run_length_encode(paths >> _BITS_PER_SYMBOL)
        lookup_keys = events[pending] & _context_mask(depth)
        count = _lookup_sorted(paths, counts, lookup_keys)
        n_seen = _lookup_sorted(contexts, n_symbols, lookup_keys >> _BITS_PER_SYMBOL)
        total = _lookup_sorted(
            contexts, segment_sums(counts, n_symbols), lookup_keys >> _BITS_PER_SYMBOL
        )
        escape_count = np.where(n_seen < N_SYMBOLS, n_seen - n_excluded, 0)
        # Skip contexts with no symbols left after exclusion; they incur no escape cost.
        has_candidates = n_seen > n_excluded
        weight = np.where(count > 0, count, escape_count)[has_candidates]
        scores[pending[has_candidates]] += np.log10(
            weight / (total - excluded_total + escape_count)[has_candidates]
        )

        escaped = count == 0
        pending = pending[escaped]
        n_excluded = n_seen[escaped]
        if depth:
            parent_counts = _lookup_sorted(
                *levels[depth - 1], paths & _context_mask(depth - 1)
            )
            parent_counts = segment_sums(parent_counts, n_symbols)
            excluded_total = _lookup_sorted(
                contexts, parent_counts, lookup_keys[escaped] >> _BITS_PER_SYMBOL
            )
    scores[pending] -= np.log10(N_SYMBOLS - n_excluded)
    return scores


def _context_mask(depth: int) -> int:
    """Return the bitmask for an event's symbol and the ``depth`` symbols preceding it."""
    return 2 ** (_BITS_PER_SYMBOL * (depth + 1)) - 1


def _aggregate_level(leaves: pa.Table, depth: int) -> LevelCounts:
    return sum_by_key(
        leaves["event"].to_numpy() & _context_mask(depth), leaves["count"].to_numpy()
    )


def _lookup_sorted(
    keys: np.ndarray, values: np.ndarray, lookup_keys: np.ndarray
) -> np.ndarray:
    """Return the value for each lookup key, or 0 if it is missing. ``keys`` must be sorted."""
    if not len(keys):
        return np.zeros(len(lookup_keys), np.int64)
    indices = np.minimum(np.searchsorted(keys, lookup_keys), len(keys) - 1)
    return np.where(keys[indices] == lookup_keys, values[indices], 0)
