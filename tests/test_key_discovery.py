"""Tests that key discovery returns exact counts and limits the number of groups per task."""

from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tablerecon.operators import key_discovery, ordering
from tablerecon.operators.key_discovery import discover_keys
from tablerecon.sources.scratch import materialize
from tests.support import to_multiset, make_df

TASK_ROWS = 1_000


@pytest.fixture
def largest_tasks(monkeypatch):
    """Record the largest partition's row count for each materialized DataFrame of groups."""
    max_partition_sizes = []

    def materialize_spy(df, label, **options):
        rows_with_partition_id = df.select(F.spark_partition_id(), "*").collect()
        max_partition_sizes.append(
            max(
                to_multiset([row[:1] for row in rows_with_partition_id]).values(),
                default=0,
            )
        )
        return materialize(df, label, **options)

    monkeypatch.setattr(ordering, "MAX_SLICE_ROWS", TASK_ROWS)
    monkeypatch.setattr(key_discovery, "materialize", materialize_spy)
    return max_partition_sizes


def expected_report(rows, column_names):
    """Compute the key report by brute force over the leading ``len(column_names)`` columns."""
    distinct_rows = list(to_multiset(rows))
    report = []
    keys = []
    for size in range(1, len(column_names) + 1):
        for indices in combinations(range(len(column_names)), size):
            if any(key < set(indices) for key in keys):
                continue
            distinct_values = {
                tuple(row[index] for index in indices) for row in distinct_rows
            }
            if is_unique := len(distinct_values) == len(distinct_rows):
                keys.append(set(indices))
            label = ",".join(column_names[index] for index in indices)
            has_null = any(None in value for value in distinct_values)
            report.append(
                (label, len(distinct_rows), len(distinct_values), is_unique, has_null)
            )
    return to_multiset(report)


@pytest.mark.usefixtures("split_early")
@pytest.mark.parametrize("half_null", [False, True])
def test_partition_sizes_stay_within_limit(spark, largest_tasks, half_null):
    value_pairs = [(n, -n) for n in range(4_000)]
    if half_null:
        value_pairs = [(a, None) if a % 2 else (None, b) for a, b in value_pairs]
    rows = [(*pair, copy_index) for pair in value_pairs for copy_index in range(2)]
    report_df = discover_keys(
        make_df(spark, "a int, b int, copy int", rows), ["a", "b"]
    )
    assert to_multiset(report_df) == expected_report(rows, "ab")
    assert 0 < max(largest_tasks) <= TASK_ROWS


@pytest.mark.usefixtures("split_early", "no_broadcasts")
def test_counts_are_exact_with_duplicate_rows_and_skewed_values(spark):
    edge_case_values = [0.0, -0.0, float("nan"), None]
    rows = [
        (
            None if n < 100 else n,
            edge_case_values[n % 4] if n % 3 else n / 2,
            [n % 50],
            n % 7,
        )
        for n in range(600)
    ]
    rows += [(None, zero, [0], 0) for zero in (0.0, -0.0)] * 200
    df = make_df(spark, "a int, b double, c array<int>, d int", rows)
    assert to_multiset(discover_keys(df, df.columns)) == expected_report(rows, "abcd")


def test_every_column_is_a_key_of_an_empty_table(spark):
    report_df = discover_keys(make_df(spark, "a int, b string", []), ["a", "b"])
    assert to_multiset(report_df) == to_multiset(
        [("a", 0, 0, True, False), ("b", 0, 0, True, False)]
    )
