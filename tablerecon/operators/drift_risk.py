"""Predict which target rows are likely to be stale, so that later checks can prioritize them."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, TimestampNTZType, TimestampType

from tablerecon.frames import create_small_df
from tablerecon.functions.columns import (
    TypedColumn,
    column_at,
    get_typed_columns,
    quote_columns,
)
from tablerecon.model import IDENTICAL, INSERT
from tablerecon.operators.diff import diff_table
from tablerecon.sources.scratch import materialize

_NUM_HASH_FEATURES = 2**14

# Inverse variance of the prior on each coefficient (L2 penalty); shrinks rare features towards zero.
_PRIOR_PRECISION = 2.0

# One pseudo-observation of weight 0.5 per class keeps the fit defined when a class is missing.
_PSEUDO_OBSERVATIONS = [(True, 0.5), (False, 0.5)]


def label_stale(source: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the target rows with ``is_stale``, true unless the source has an identical row."""
    op = F.col("op")
    changes = diff_table(source, target, keys, keep_identical=True)
    return changes.filter(op != INSERT).select(
        "old.*", (op != IDENTICAL).alias("is_stale")
    )


@dataclass(frozen=True)
class DriftRiskModel:
    """Logistic regression on a row's date and value-format features.

    Drift clusters in time, so month, week and day are all features, and a day with few rows
    falls back on its week and month. Corruption also shows in the format of a value: a null,
    a string that starts in lowercase or is truncated, or a timestamp with fractional seconds.
    """

    signals: dict[str, Column]
    regression: LogisticRegressionModel

    @classmethod
    def learn(
        cls, labelled_df: DataFrame, columns: Sequence[str], time_column: str
    ) -> DriftRiskModel:
        """Fit on rows labelled with ``is_stale``, using only ``columns``, including ``time_column``.

        Rows with identical features are pre-aggregated, so the solver iterates over counts only.
        """
        day = column_at(time_column).cast("date")
        time_features = [F.trunc(day, "month"), F.trunc(day, "week"), day]
        value_features = [
            _bucketize_value(column)
            for column in get_typed_columns(labelled_df, columns)
        ]
        features = {
            f"__signal{i}": F.coalesce(feature.cast("string"), F.lit("null"))
            for i, feature in enumerate(time_features + value_features)
        }
        counts = (
            labelled_df.withColumns(features).groupBy(*features, "is_stale").count()
        )
        pseudo_counts = create_small_df(
            labelled_df.sparkSession,
            _PSEUDO_OBSERVATIONS,
            "is_stale boolean, count double",
        )
        smoothed_counts = materialize(
            counts.unionByName(pseudo_counts, allowMissingColumns=True), "drift-cells"
        )
        (n_rows,) = smoothed_counts.agg(F.sum("count")).first()
        estimator = LogisticRegression(
            featuresCol="__features",
            weightCol="count",
            predictionCol="",
            rawPredictionCol="",
            probabilityCol="__chances",
            regParam=_PRIOR_PRECISION / n_rows,
            standardization=False,
            maxIter=40,
            tol=1e-4,
        )
        training_df = smoothed_counts.withColumn(
            "label", F.col("is_stale").cast("double")
        )
        return cls(features, estimator.fit(_with_features(training_df, features)))

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``risk``, the predicted probability that a row is stale."""
        features_df = _with_features(df.withColumns(self.signals), self.signals)
        risk = vector_to_array(F.col("__chances"))[1].alias("risk")
        return self.regression.transform(features_df).select(
            *quote_columns(df.columns), risk
        )


def _with_features(df: DataFrame, input_columns: Collection[str]) -> DataFrame:
    hasher = FeatureHasher(numFeatures=_NUM_HASH_FEATURES, outputCol="__features")
    return hasher.setInputCols(list(input_columns)).transform(df)


def _bucketize_value(column: TypedColumn) -> Column:
    """Map a value to a coarse category, preserving nulls."""
    value = column.value
    match column.type:
        case StringType():
            starts_with_uppercase = value.rlike(r"^\p{Lu}").cast("int")
            ends_with_punctuation = (
                F.substring(value, -1, 1).rlike(r"\p{P}").cast("int")
            )
            return 2 * starts_with_uppercase + ends_with_punctuation
        case TimestampType() | TimestampNTZType():
            return F.extract(F.lit("SECOND"), value) == 0
    return F.when(value.isNotNull(), True)
