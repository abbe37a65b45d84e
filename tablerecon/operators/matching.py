"""Record linkage: match rows by content when their keys have changed."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablerecon.functions.columns import (
    any_of,
    column_at,
    get_typed_columns,
    to_struct,
    sum_columns,
)
from tablerecon.functions.equality import comparable
from tablerecon.functions.hashing import fingerprint_as_longs
from tablerecon.operators.rowsets import rows_to_insert
from tablerecon.operators.schema import align_columns
from tablerecon.operators.skew import (
    Neighbour,
    RunningSum,
    SplitWindow,
    salted_left_join,
)
from tablerecon.session import fits_broadcast
from tablerecon.sources.scratch import materialize

_COMBINATION_BYTES = 8

FeatureGroup = Sequence[Column]
"""Match features derived from one attribute of a row, e.g. a raw name and its last word."""


def find_rekeyed_rows(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Pair deletes with inserts that have identical content, ordered by an integer key.

    Returns ``old_key``, ``new_key`` and ``ambiguous``, which is true if the content has more than
    one delete or insert. Rows are paired by rank, which avoids comparing duplicates pairwise.
    """
    source, target = align_columns(source, target)
    content = to_struct(map(comparable, get_typed_columns(source, without=[key])))
    inserts = rows_to_insert(source, target, [key]).select(
        column_at(key), content, F.lit(True)
    )
    deletes = rows_to_insert(target, source, [key]).select(
        column_at(key), content, F.lit(False)
    )
    unmatched_df = materialize(
        inserts.union(deletes).toDF("id", "content", "is_new"), "unmatched-rows"
    )

    row_id, is_new = F.col("id"), F.col("is_new")
    ranked_df = SplitWindow.of(unmatched_df, ["content", "is_new"], ["id"]).annotate(
        unmatched_df, rank=RunningSum(F.lit(1)), next_id=Neighbour(row_id, after=True)
    )
    return (
        ranked_df.groupBy("content", "rank")
        .agg(
            F.max(F.when(~is_new, row_id)).alias("old_key"),
            F.max(F.when(is_new, row_id)).alias("new_key"),
            F.bool_or((F.col("rank") > 0) | F.isnotnull("next_id")).alias("ambiguous"),
        )
        .select("old_key", "new_key", "ambiguous")
        .dropna()
    )


def normalize_text(text: Column) -> Column:
    """Lowercase text and remove whitespace, so that matching ignores case and spacing."""
    return F.regexp_replace(F.lower(text), r"\s+", "")


def sort_letters(text: Column) -> Column:
    """Sort the normalized characters, so that matching also ignores transposed letters and words."""
    return F.sort_array(F.split(normalize_text(text), ""))


def word(text: Column, position: int) -> Column:
    """Extract the lowercased word at ``position`` (-1 for the last), to tolerate edits elsewhere."""
    return F.try_element_at(F.split(F.trim(F.lower(text)), r"\s+"), F.lit(position))


def build_match_features(
    df: DataFrame, key: str, feature_groups: Sequence[FeatureGroup]
) -> DataFrame:
    """Materialize the inputs to matching: ``id``, a ``content`` fingerprint and feature hashes.

    The feature groups must not depend on the key.
    """
    high, low = fingerprint_as_longs(get_typed_columns(df, without=[key]))
    content = F.struct(high.alias("high"), low.alias("low")).alias("content")
    feature_hashes = (
        F.xxhash64(F.lit(name), feature.isNull(), feature).alias(name)
        for index, group in enumerate(feature_groups)
        for name, feature in zip(_feature_column_names(index, len(group)), group)
    )
    return materialize(
        df.select(column_at(key).alias("id"), content, *feature_hashes), "traits"
    )


@dataclass(frozen=True)
class ChangeModel:
    """A model of how rows change between source and target, based on Fellegi and Sunter (1969).

    When two rows agree on a feature, their match odds are multiplied by the probability that a
    change preserves the feature (``survival``), divided by the fraction of source rows with that
    value. Only the best agreeing feature of each group counts; if none agrees, the probability
    of that outcome (``total_loss``) is used instead.
    """

    survival: tuple[tuple[float, ...], ...]
    total_loss: tuple[float, ...]
    odds_of_counterpart: float

    @classmethod
    def learn(
        cls,
        source: DataFrame,
        target: DataFrame,
        feature_groups: Sequence[FeatureGroup],
    ) -> ChangeModel:
        """Fit the model from feature agreement rates among changed rows, joined by key.

        Both DataFrames must come from :func:`build_match_features`.
        """

        def agrees(name: str) -> Column:
            return F.col(f"new.{name}") == F.col(f"old.{name}")

        is_changed = ~agrees("content")
        n_changed = F.count_if(is_changed)

        def smoothed_rate(condition: Column) -> Column:
            return (F.count_if(is_changed & condition) + 1) / (n_changed + 2)

        agreements = [
            [agrees(name) for name in _feature_column_names(index, len(group))]
            for index, group in enumerate(feature_groups)
        ]
        joined_df = target.alias("old").join(source.alias("new"), agrees("id"), "left")
        survival, total_loss, odds = joined_df.agg(
            F.array(
                *(F.array(*map(smoothed_rate, conditions)) for conditions in agreements)
            ),
            F.array(*(smoothed_rate(~any_of(conditions)) for conditions in agreements)),
            (n_changed + 1) / (F.count_if(F.isnull("new.id")) + 1),
        ).first()
        return cls(tuple(map(tuple, survival)), tuple(total_loss), odds)

    def match(
        self, source: DataFrame, probes: DataFrame, min_odds: float = 0.05
    ) -> DataFrame:
        """Find the most likely source row for each probe row.

        Returns ``id``, ``match_id`` and a ``score`` from 0 to 1. Both DataFrames must come from
        :func:`build_match_features`. An exact content match always takes precedence, ties resolve
        to the smallest id and split the score, and candidates below ``min_odds`` are rejected.
        Both sides are deduplicated by content before matching.
        """
        is_probe = F.col("is_probe")
        combined_df = source.withColumn("is_probe", F.lit(False)).union(
            probes.withColumn("is_probe", F.lit(True))
        )
        distinct_df = combined_df.groupBy(*source.drop("id").columns).agg(
            F.min(F.when(~is_probe, F.col("id"))).alias("match_id"),
            F.count_if(~is_probe).alias("n_rows"),
            F.bool_or(is_probe).alias("is_sought"),
        )
        distinct_df = materialize(distinct_df, "contents")
        exact_matches = distinct_df.filter(
            F.col("is_sought") & (F.col("n_rows") > 0)
        ).select("content", "match_id", (1 / F.col("n_rows")).alias("score"))
        matches = exact_matches.union(
            self._most_similar(distinct_df, max(source.count(), 1), min_odds)
        )
        matched_df = salted_left_join(
            probes.select("id", "content"), matches, ["content"], "id"
        )
        return matched_df.select("id", "match_id", "score")

    def _most_similar(
        self, distinct_df: DataFrame, n_source: int, min_odds: float
    ) -> DataFrame:
        """Find the best fuzzy match for each content fingerprint with no exact match in the source.

        This avoids pairwise row comparison. Each fingerprint is expanded into all feature
        combinations that meet the match threshold, and the source is aggregated to one row per
        combination. All rows sharing a probe's best combination tie, so the best match is never lost.
        """
        log_prior = math.log(self.odds_of_counterpart / n_source)
        evidence = materialize(self._evidence(distinct_df, n_source), "evidence")
        min_weight = math.log(min_odds) - log_prior
        is_unmatched = F.col("n_rows") == 0
        probe_combos = self._combinations(evidence.filter(is_unmatched), min_weight)
        probe_combos = materialize(
            probe_combos.select("content", "combination", "weight"), "sought"
        )
        n_probe_combos = probe_combos.count()
        source_combos = self._combinations(evidence.filter(~is_unmatched), min_weight)
        # Prefilter only via broadcast: a shuffle join would cost more than aggregating everything.
        if fits_broadcast(
            distinct_df.sparkSession, n_probe_combos * _COMBINATION_BYTES
        ):
            probe_keys = F.broadcast(probe_combos.select("combination"))
            source_combos = source_combos.join(probe_keys, "combination", "left_semi")
        candidates_df = source_combos.groupBy("combination").agg(
            F.min("match_id").alias("match_id"), F.sum("n_rows").alias("n_tied")
        )
        candidate = F.struct((-F.col("weight")).alias("cost"), "match_id", "n_tied")
        score = 1 / (F.col("best.n_tied") + F.exp(F.col("best.cost") - log_prior))
        return (
            salted_left_join(
                probe_combos, candidates_df, ["combination"], "content", n_probe_combos
            )
            .filter(F.isnotnull("match_id"))
            .groupBy("content")
            .agg(F.min(candidate).alias("best"))
            .select("content", "best.match_id", score.alias("score"))
        )

    def _evidence(self, distinct_df: DataFrame, n_source: int) -> DataFrame:
        """Collect features found on both sides, with log weights, per fingerprint and feature group."""
        feature_structs = [
            F.struct(
                F.col(name).alias("trait"),
                F.lit(index).alias("aspect"),
                F.lit(probability).alias("survival"),
            )
            for index, probabilities in enumerate(self.survival)
            for name, probability in zip(
                _feature_column_names(index, len(probabilities)), probabilities
            )
        ]
        features_df = distinct_df.select(
            "content", "match_id", "n_rows", F.inline(F.array(*feature_structs))
        )
        weight = F.log(F.col("survival") * n_source / F.col("n_holders")).alias(
            "weight"
        )
        weights_df = (
            features_df.groupBy("trait", "aspect", "survival")
            .agg(F.sum("n_rows").alias("n_holders"), F.min("n_rows").alias("fewest"))
            .filter((F.col("n_holders") > 0) & (F.col("fewest") == 0))
            .select("trait", weight)
        )
        # Each fingerprint has one row per feature, which bounds the size of the collected lists.
        weighted_feature = F.struct("trait", "weight")
        feature_lists = (
            F.collect_list(F.when(F.col("aspect") == index, weighted_feature)).alias(
                f"options{index}"
            )
            for index in range(len(self.survival))
        )
        return (
            salted_left_join(
                features_df,
                materialize(weights_df, "trait-weights"),
                ["trait"],
                "content",
            )
            .filter(F.isnotnull("weight"))
            .groupBy("content", "match_id", "n_rows")
            .agg(*feature_lists)
        )

    def _combinations(self, evidence: DataFrame, min_weight: float) -> DataFrame:
        """Enumerate combinations of at most one feature per group that reach ``min_weight``."""
        option_cols = [f"options{index}" for index in range(len(self.total_loss))]
        choice_cols = [f"pick{index}" for index in range(len(self.total_loss))]
        df = evidence
        for name, mismatch_prob in zip(option_cols, self.total_loss):
            no_feature = F.struct(
                F.lit(0).cast("long").alias("trait"),
                F.lit(math.log(mismatch_prob)).alias("weight"),
            )
            df = df.withColumn(name, F.array_append(name, no_feature))
            df = df.withColumn(f"best_of_{name}", F.array_max(f"{name}.weight"))

        # Prune a partial combination once even the best remaining features cannot reach min_weight.
        weights = [F.col(f"best_of_{name}") for name in option_cols]
        for index, (name, choice_col) in enumerate(zip(option_cols, choice_cols)):
            weights[index] = F.col(f"{choice_col}.weight")
            df = df.withColumn(choice_col, F.explode(name)).filter(
                sum_columns(weights) >= min_weight
            )
        return df.select(
            "content",
            "match_id",
            "n_rows",
            F.xxhash64(*(f"{choice_col}.trait" for choice_col in choice_cols)).alias(
                "combination"
            ),
            sum_columns(weights).alias("weight"),
        )


def _feature_column_names(group_index: int, n_features: int) -> list[str]:
    return [f"trait{group_index}_{index}" for index in range(n_features)]
