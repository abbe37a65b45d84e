"""Content-based matching must find the best source row without a pairwise comparison."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tablerecon.operators.matching import ChangeModel, build_match_features
from tests.support import make_df

MODEL = ChangeModel(
    ((0.6, 0.8), (0.9,), (0.7,)), (0.2, 0.1, 0.3), odds_of_counterpart=3.0
)
SCHEMA = "id int, name string, town int, job int"


def extract_features(row):
    _, name, town, job = row
    return [(name, name.lower()), (town,), (job,)]


def expected_odds(probe, candidate, source_rows):
    """Compute the match odds for a pair of rows directly from the model's definition."""
    odds = MODEL.odds_of_counterpart / len(source_rows)
    for group, (probe_values, candidate_values) in enumerate(
        zip(extract_features(probe), extract_features(candidate))
    ):
        factors = [MODEL.total_loss[group]]
        for level, probability in enumerate(MODEL.survival[group]):
            if probe_values[level] == candidate_values[level]:
                value_counts = Counter(
                    extract_features(row)[group][level] for row in source_rows
                )
                factors.append(
                    probability * len(source_rows) / value_counts[probe_values[level]]
                )
        odds *= max(factors)
    return odds


def test_matches_agree_with_brute_force_search(spark, split_early):
    rng = random.Random(3)

    def make_person(key):
        name = "Common" if rng.random() < 0.35 else f"Name{rng.randrange(40)}"
        town = rng.choice([None, *range(12)])
        return key, rng.choice([name, name.upper()]), town, rng.randrange(25)

    source_rows = [make_person(key) for key in range(90)]
    probes = [make_person(key) for key in range(60)]
    probes.append((60, *source_rows[0][1:]))
    feature_groups = [[F.col("name"), F.lower("name")], [F.col("town")], [F.col("job")]]
    features = (
        build_match_features(make_df(spark, SCHEMA, rows), "id", feature_groups)
        for rows in (source_rows, probes)
    )
    matches = sorted(MODEL.match(*features, min_odds=0.5).collect())

    assert 5 < sum(match.match_id is None for match in matches) < 55
    for probe, match in zip(probes, matches, strict=True):
        exact_match_ids = [row[0] for row in source_rows if row[1:] == probe[1:]]
        best_odds = max(expected_odds(probe, row, source_rows) for row in source_rows)
        if exact_match_ids:
            assert (match.match_id, match.score) == (
                min(exact_match_ids),
                1 / len(exact_match_ids),
            )
        elif best_odds < 0.5:
            assert match.match_id is None
        else:
            assert expected_odds(
                probe, source_rows[match.match_id], source_rows
            ) == pytest.approx(best_odds)
