"""A document quality classifier that learns a small set of rules from text statistics only."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablerecon.functions.columns import column_at
from tablerecon.llm.arrays import (
    drop_empty_parts,
    flatten_binary,
    segment_ids,
    run_length_encode,
    segment_sums,
    slice_batches,
    split_words,
)
from tablerecon.llm.frames import (
    utf8_bytes_or_empty,
    hash_fraction,
    unpack_row,
    stored,
    pack_row,
)
from tablerecon.llm.rule_ensemble import RuleEnsemble

# Each class's fraction of a text's bytes is a feature. Later classes take precedence on overlap.
BYTE_CLASSES = {
    "control_share": bytes(range(128)),
    "non_ascii_share": bytes(range(128, 256)),
    "lower_case_share": string.ascii_lowercase.encode(),
    "upper_case_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "symbol_share": string.punctuation.encode(),
    "punctuation_share": b".,;:?'\"()-",
    "space_share": string.whitespace.encode(),
    "line_break_share": b"\n",
}

STATISTICS = (
    *BYTE_CLASSES,
    "n_words",
    "mean_word_bytes",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "doubled_word_share",
    "mean_line_words",
    "repeated_line_share",
)

SHORT_WORD_BYTES = 3


def text_statistics(text: Column) -> Column:
    """Return a struct of ``STATISTICS`` over the full binary text. All are 0 for empty text."""

    @F.arrow_udf(", ".join(f"{name} double" for name in STATISTICS))
    def statistics(texts: pa.Array) -> pa.Array:
        batches = slice_batches([pa.record_batch({"text": texts})])
        return pa.concat_arrays(
            [_compute_statistics(batch["text"]) for batch in batches]
        )

    return statistics(text)


def fit_quality_rules(
    docs_df: DataFrame,
    labels_df: DataFrame,
    *,
    max_examples: int = 20_000,
    penalty: float = 1e-3,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> RuleEnsemble:
    """Fit a rule ensemble on the documents labeled 1 (good) or 0 (bad) in ``labels_df``.

    Samples at most ``max_examples`` documents by id hash and collects only their statistics to the
    driver. Null ids, other label values and labels with no matching document are ignored. Duplicate
    labels count once, and conflicting labels are both used. With no examples, every score is 0.5.
    """
    valid_labels_df = labels_df.select(
        column_at(id_column).alias("id"), column_at(label_column).alias("label")
    )
    valid_labels_df = valid_labels_df.filter(
        F.isnotnull("id") & F.col("label").isin(0, 1)
    )
    sample_key = hash_fraction("id")
    candidates_df = valid_labels_df.filter(
        sample_key * valid_labels_df.count() < 2 * (max_examples + 16)
    ).distinct()
    sample_df = stored(
        candidates_df.orderBy(sample_key, "label").limit(max_examples), "quality-labels"
    )
    texts_df = docs_df.select(
        column_at(id_column).alias("id"), utf8_bytes_or_empty(text_column).alias("text")
    )
    features_df = texts_df.join(F.broadcast(sample_df), "id").select(
        sample_key.alias("draw"),
        "label",
        text_statistics(F.col("text")).alias("statistics"),
    )
    examples = features_df.orderBy(*features_df.columns).limit(max_examples).toArrow()
    features = {
        name: pc.struct_field(examples["statistics"], name) for name in STATISTICS
    }
    return RuleEnsemble.fit(
        {name: values.to_numpy() for name, values in features.items()},
        examples["label"].to_numpy().astype(float),
        penalty,
    )


def score_quality(
    docs_df: DataFrame,
    rules: RuleEnsemble,
    threshold: float = 0.3,
    *,
    text_column: str = "text",
) -> DataFrame:
    """Add ``score`` (the probability of label 1) and ``predicted`` (1 if ``score >= threshold``).

    The score depends only on the full text, so identical texts and duplicate rows get the same
    score. Null text is scored as empty. Existing ``score`` and ``predicted`` columns are replaced;
    all others are preserved. Does not shuffle, and empty input returns an empty DataFrame.
    """
    features_df = docs_df.select(
        pack_row(docs_df), text_statistics(utf8_bytes_or_empty(text_column)).alias("of")
    )
    scored_df = features_df.withColumn("score", rules.probability(F.col("of")))
    score = F.col("score")
    return unpack_row(
        scored_df, score=score, predicted=(score >= threshold).cast("int")
    )


def _compute_statistics(texts: pa.Array) -> pa.StructArray:
    stats = _compute_byte_statistics(texts) | _compute_word_statistics(texts)
    lines, n_lines = drop_empty_parts(pc.split_pattern(texts, "\n"))
    n_distinct_lines, _ = _compute_repetition_counts(lines.indices.to_numpy(), n_lines)
    stats["mean_line_words"] = _safe_divide(stats["n_words"], n_lines)
    stats["repeated_line_share"] = _safe_divide(n_lines - n_distinct_lines, n_lines)
    return pa.StructArray.from_arrays([stats[name] for name in STATISTICS], STATISTICS)


def _compute_byte_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, byte_values in enumerate(BYTE_CLASSES.values()):
        byte_to_class[list(byte_values)] = class_id
    data, lengths = flatten_binary(texts)
    n_classes = len(BYTE_CLASSES)
    bin_indices = np.repeat(n_classes * np.arange(len(texts)), lengths)
    bin_indices += byte_to_class[data]
    counts = np.bincount(bin_indices, minlength=n_classes * len(texts)).reshape(
        -1, n_classes
    )
    return {
        name: _safe_divide(counts[:, class_id], lengths)
        for class_id, name in enumerate(BYTE_CLASSES)
    }


def _compute_word_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    words, n_words = split_words(texts)
    codes = words.indices.to_numpy()
    n_bytes = pc.binary_length(words.dictionary).to_numpy()[codes]
    n_distinct, max_counts = _compute_repetition_counts(codes, n_words)
    repeats_previous = np.diff(segment_ids(n_words) << 32 | codes, prepend=-1) == 0
    return {
        "n_words": n_words.astype(float),
        "mean_word_bytes": _safe_divide(segment_sums(n_bytes, n_words), n_words),
        "short_word_share": _safe_divide(
            segment_sums(n_bytes <= SHORT_WORD_BYTES, n_words), n_words
        ),
        "distinct_word_share": _safe_divide(n_distinct, n_words),
        "top_word_share": _safe_divide(np.maximum(max_counts - 1, 0), n_words),
        "doubled_word_share": _safe_divide(
            segment_sums(repeats_previous, n_words), n_words
        ),
    }


def _compute_repetition_counts(
    codes: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's number of distinct items and the count of its most frequent item."""
    distinct_keys, counts = run_length_encode(
        np.sort(segment_ids(lengths) << 32 | codes)
    )
    max_counts = np.zeros(len(lengths), np.int64)
    np.maximum.at(max_counts, distinct_keys >> 32, counts)
    return np.bincount(distinct_keys >> 32, minlength=len(lengths)), max_counts


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
