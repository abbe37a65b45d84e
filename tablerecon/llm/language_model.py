"""Text-only language identification using naive Bayes over hashed byte trigrams."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablerecon.frames import create_small_df, sums
from tablerecon.functions.columns import column_at
from tablerecon.llm.arrays import (
    flatten_binary,
    to_list_array,
    segment_offsets,
    segment_sums,
    slice_batches,
)
from tablerecon.llm.frames import utf8_bytes_or_empty, hash_fraction

# Together these cap the model at 128 MB, since it is broadcast to every executor.
TRIGRAM_BITS = 17
MAX_LANGUAGES = 256

# Fraction of a text's trigrams, such as names and quotations, modeled as uniform noise.
NOISE_WEIGHT = 0.01

_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Log-likelihood ratios of each trigram in each language, relative to random text."""

    languages: tuple[str, ...]
    log_ratios: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        *,
        examples_per_language: int = 5_000,
        text_column: str = "text",
        label_column: str = "lang",
    ) -> LanguageModel:
        """Train on the full text of about ``examples_per_language`` documents per label.

        Documents are sampled by text hash, and only counts are collected to the driver. Rows with
        a null label are ignored and null text is treated as empty. Empty input yields a model with
        no languages.
        """
        labelled = docs.select(
            column_at(label_column).cast("string").alias("label"),
            utf8_bytes_or_empty(text_column).alias("text"),
        ).filter(F.isnotnull("label"))
        label_counts = sorted(
            labelled.groupBy("label").count().limit(MAX_LANGUAGES + 1).collect()
        )
        if len(label_counts) > MAX_LANGUAGES:
            raise ValueError(f"a model holds at most {MAX_LANGUAGES} languages")
        sample_rates = [
            (name, index, examples_per_language / n)
            for index, (name, n) in enumerate(label_counts)
        ]
        sample_rates = create_small_df(
            docs.sparkSession, sample_rates, "label string, language long, rate double"
        )
        trigram_counts = (
            labelled.join(F.broadcast(sample_rates), "label")
            .filter(hash_fraction("text") < F.col("rate"))
            .select("language", "text")
            .mapInArrow(_count_trigrams, "slot long, count long")
            .groupBy("slot")
            .agg(*sums("count"))
            .toArrow()
        )
        counts = np.zeros((len(label_counts), 2**TRIGRAM_BITS), np.float32)
        counts.flat[trigram_counts["slot"].to_numpy()] = trigram_counts[
            "count"
        ].to_numpy()
        frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        log_ratios = np.log(
            (1 - NOISE_WEIGHT) * 2**TRIGRAM_BITS * frequencies + NOISE_WEIGHT
        )
        return cls(tuple(name for name, _ in label_counts), log_ratios)

    def evidence(self, spark: SparkSession, text: Column) -> Column:
        """Score the full text in a binary column, returning ``n_trigrams`` and ``log_likelihoods``.

        The last log-likelihood is for the undetermined class. Trigrams overlap and words repeat,
        so they are far from independent. Scores are therefore tempered to grow with the square
        root of the length, which lets other evidence outweigh a short text.
        """
        broadcast_ratios = spark.sparkContext.broadcast(self.log_ratios)

        def score_texts(texts: pa.Array) -> pa.StructArray:
            buckets, counts = _hash_trigrams(texts)
            totals = [
                segment_sums(ratios[buckets], counts)
                for ratios in broadcast_ratios.value
            ]
            totals = np.column_stack([*totals, np.zeros(len(texts))])
            tempered = totals / np.sqrt(np.maximum(counts, 1))[:, None]
            log_likelihoods = to_list_array(
                tempered.ravel(), np.full(len(texts), totals.shape[1])
            )
            return pa.StructArray.from_arrays(
                [counts, log_likelihoods], ["n_trigrams", "log_likelihoods"]
            )

        @F.arrow_udf("n_trigrams long, log_likelihoods array<double>")
        def text_evidence(texts: pa.Array) -> pa.Array:
            batches = slice_batches([pa.record_batch({"text": texts})])
            return pa.concat_arrays([score_texts(batch["text"]) for batch in batches])

        return text_evidence(text)


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centered on each letter byte, and counts per text."""
    data, lengths = flatten_binary(texts)
    translation_table = bytes(
        byte if byte > 127 or chr(byte).isalpha() else _SPACE for byte in range(256)
    )
    normalized = np.frombuffer(
        data.tobytes().translate(translation_table.lower()), np.uint8
    )
    padded = np.insert(
        normalized, np.append(segment_offsets(lengths), len(data)), _SPACE
    ).astype(np.uint32)
    is_letter = padded[1:-1] != _SPACE
    trigrams = (padded[:-2] << 16 | padded[1:-1] << 8 | padded[2:])[is_letter]
    buckets = trigrams * _HASH_MULTIPLIER >> (32 - TRIGRAM_BITS)
    return buckets.astype(np.int64), segment_sums(is_letter, lengths + 1)


def _count_trigrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        buckets, lengths = _hash_trigrams(batch["text"])
        buckets += np.repeat(batch["language"].to_numpy() << TRIGRAM_BITS, lengths)
        yield pa.record_batch(
            pa.array(buckets).value_counts().flatten(), names=["slot", "count"]
        )
