"""Approximate and model-based jobs, for when a full diff is too costly or keys are unreliable."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablerecon.frames import prepend_labels, union_all
from tablerecon.functions.columns import get_typed_columns
from tablerecon.functions.hashing import digest_fraction, key_digest
from tablerecon.listings.tables import (
    CREDIT,
    PERSON,
    SCHEDULE,
    SCHEDULE_LOG,
    SOURCE,
    SPECS,
    SPECS_WITH_KEYWORD_SET,
    resolve_output_location,
    read_database,
    read_pair,
    read_pairs,
)
from tablerecon.model import TablePair
from tablerecon.operators import matching, profiles
from tablerecon.operators.drift_risk import DriftRiskModel, label_stale
from tablerecon.operators.ordering import compute_split_points
from tablerecon.operators.schema import align_columns
from tablerecon.operators.sketches import KeyFilter, build_diff_sketch, estimate_changes
from tablerecon.operators.summary import sampled_summary
from tablerecon.session import concurrent_map
from tablerecon.sources.scratch import materialize

HOLDOUT_FRACTION = 0.25


def sampled_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff every table using the same deterministic 1/16 sample of keys on both sides."""
    return sampled_summary(read_pairs(spark, data_dir, *SPECS_WITH_KEYWORD_SET))


def approx_diff_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each table's inserts, updates and deletes from sketches under 2 MB per side."""

    def estimate_table_changes(pair: TablePair) -> DataFrame:
        aligned_dfs = align_columns(pair.source, pair.target)
        source_sketch, target_sketch = (
            build_diff_sketch(df, pair.keys) for df in aligned_dfs
        )
        return prepend_labels(
            estimate_changes(source_sketch, target_sketch), table_name=pair.name
        )

    return union_all(
        concurrent_map(
            spark, estimate_table_changes, read_pairs(spark, data_dir, *SPECS)
        )
    )


def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's distinct count on both sides to detect drops in cardinality."""
    return profiles.approx_distinct_values(read_pairs(spark, data_dir, *SPECS))


def approx_split_points(
    spark: SparkSession, data_dir: str, chunks: int = 16
) -> DataFrame:
    """Find split points on each source table's first key column for roughly equal chunks."""
    source = read_database(spark, data_dir, SOURCE, *SPECS)
    return union_all(
        prepend_labels(
            compute_split_points(table.rows, table.spec.keys[0], chunks),
            table_name=name,
        )
        for name, table in source.tables.items()
    )


def approx_missing_keys(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find nearly all credits missing from the target using a stored Bloom filter of its keys."""
    location = resolve_output_location(spark, output, "key-filter")
    pair = read_pair(spark, data_dir, CREDIT)
    KeyFilter.of(pair.target, pair.keys).write(location)
    source_keys = pair.source.select(*pair.keys)
    return KeyFilter.read(spark, location).certainly_absent(source_keys, pair.keys)


def learned_drift_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on 75% of the target slots to predict staleness, and score the holdout set."""
    pair = read_pair(spark, data_dir, SCHEDULE)
    labelled_df = materialize(
        label_stale(pair.source, pair.target, pair.keys), "stale-slots"
    )
    is_holdout = _is_holdout(labelled_df, "nscheduleid")
    model = DriftRiskModel.learn(
        labelled_df.filter(~is_holdout), SCHEDULE_LOG.values, "dtstart"
    )
    return model.score(labelled_df.filter(is_holdout)).select(
        "nscheduleid", "is_stale", "risk"
    )


def learned_row_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a record linkage model on 75% of the target person rows, and match the holdout set.

    Matching uses only non-key values. ``is_changed`` is true when the source has a row with the
    same id but different values.
    """
    pair = read_pair(spark, data_dir, PERSON)
    feature_groups = person_matching_features()
    dfs = (pair.source, pair.target)
    source, target = concurrent_map(
        spark, lambda df: matching.build_match_features(df, "nid", feature_groups), dfs
    )
    is_holdout = _is_holdout(target, "id")
    model = matching.ChangeModel.learn(
        source, target.filter(~is_holdout), feature_groups
    )
    holdout_df = target.filter(is_holdout)
    ground_truth_df = source.select("id", F.col("content").alias("true_content"))
    is_changed = (F.col("content") != F.col("true_content")).eqNullSafe(True)
    return (
        holdout_df.join(ground_truth_df, "id", "left")
        .join(model.match(source, holdout_df), "id")
        .select("id", is_changed.alias("is_changed"), "match_id", "score")
        .withColumnsRenamed({"id": "nid", "match_id": "match_nid"})
    )


def person_matching_features() -> list[matching.FeatureGroup]:
    """Return person features that are usually robust to typos, truncation and shifted dates."""
    name = F.col("strname")
    biography = F.col("strdescription")
    first_date = F.coalesce("dtbirth", "dtdeath")
    return [
        [
            name,
            matching.sort_letters(name),
            matching.word(name, 1),
            matching.word(name, -1),
        ],
        [first_date, F.trunc(first_date, "month")],
        [F.when(F.isnotnull("dtbirth"), F.col("dtdeath"))],
        [F.col("bmale")],
        [matching.normalize_text(biography)],
    ]


def _is_holdout(rows: DataFrame, key: str) -> Column:
    return (
        digest_fraction(key_digest(get_typed_columns(rows, [key]))) < HOLDOUT_FRACTION
    )
