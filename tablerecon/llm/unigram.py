"""A word-level unigram language model, used as the baseline for other scores."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablerecon.llm.arrays import segment_offsets, hash_words
from tablerecon.llm.count_models import count_events

SMOOTHING = 0.5


def word_events(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit word hashes, with a zero marking each text's end, and per-text token counts."""
    hashes, counts = hash_words(texts)
    return np.insert(hashes.view(np.int64), segment_offsets(counts)[1:], 0), counts + 1


@dataclass(frozen=True, eq=False)
class UnigramModel:
    """Adds ``n_tokens``, ``n_known`` and the log10 probability ``base_score`` to a text's scores.

    Tokens are words split on ASCII whitespace, with A-Z lowercased, plus one end-of-text token.
    Counts use additive smoothing of 0.5, and all out-of-vocabulary words share one extra entry.
    """

    counts: DataFrame
    n_tokens: int
    n_distinct: int

    events_of = staticmethod(word_events)

    @classmethod
    def fit(cls, docs: DataFrame, *, text_column: str = "text") -> UnigramModel:
        """Count the tokens in all texts. Null texts are treated as empty; ``docs`` may be empty."""
        counts = count_events(docs, word_events, text_column)
        return cls(
            counts, *counts.agg(F.zeroifnull(F.sum("count")), F.count("*")).first()
        )

    def values_of(self, events: DataFrame) -> DataFrame:
        log_total = math.log10(self.n_tokens + SMOOTHING * (self.n_distinct + 1))
        return events.join(self.counts, "event", "left").select(
            "event",
            F.lit(1.0).alias("n_tokens"),
            F.isnotnull("count").cast("double").alias("n_known"),
            (F.log10(F.zeroifnull("count") + SMOOTHING) - log_total).alias(
                "base_score"
            ),
        )
