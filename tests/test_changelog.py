"""Tests for change log compaction, validation and replay, using hand-computed results on a composite key."""

from datetime import datetime

import pytest

from tablerecon import list_changes
from tablerecon.operators.changelog import (
    LogLayout,
    find_chain_breaks,
    diff_as_of,
    compute_net_changes,
    build_row_history,
)
from tests.support import to_multiset, make_df

LAYOUT = LogLayout(
    ("shop", "item"), ("qty",), "lsn", "verb", "made", "seen", old_prefix="was "
)
STOCK = [("a", 1, 10), ("a", 2, 20), ("b", 1, None)]

# LSN, action, key columns, after image and before image. The LSN is also the day of the commit date.
ENTRIES = [
    (1, "update", "a", 1, 11, 10),
    (2, "update", "a", 1, 11, 11),
    (3, "delete", "a", 2, None, 20),
    (3, "delete", "a", 2, None, 20),
    (4, "insert", "c", 1, 5, None),
    (5, "UPDATE", "b", 1, 99, None),
    (6, "insert", "a", 2, 20, None),
    (7, "delete", None, 1, None, 1),
    (8, "update", "a", 1, None, 12),
    (9, "insert", "c", 1, 6, None),
    (10, "delete", "d", 1, None, 0),
]


def make_date(day):
    return day and datetime(2024, 1, day)


@pytest.fixture
def stock(spark):
    return make_df(spark, "shop string, item int, qty int", STOCK)


@pytest.fixture
def log(spark):
    base_schema = (
        "lsn long, verb string, shop string, item long, qty int, `was qty` int"
    )
    entries = [(*entry, make_date(entry[0]), None) for entry in reversed(ENTRIES)]
    return make_df(
        spark, f"{base_schema}, made timestamp_ntz, seen timestamp_ntz", entries
    )


def test_net_changes_exclude_row_reinserted_unchanged(log):
    assert to_multiset(
        list_changes(compute_net_changes(log, LAYOUT), "new.qty", "n_entries")
    ) == to_multiset(
        [
            ("a", 1, "update", "qty", None, 3),
            ("c", 1, "insert", "", 6, 2),
            ("d", 1, "delete", "", None, 1),
        ]
    )


def test_classifies_each_chain_break_type(stock, log):
    assert to_multiset(find_chain_breaks(stock, log, LAYOUT)) == to_multiset(
        [
            (8, "a", 1, "stale_image", 2),
            (9, "c", 1, "row_exists", 4),
            (10, "d", 1, "row_missing", None),
        ]
    )


def test_row_history_skips_noop_entries_and_leaves_gaps_for_deletes(stock, log):
    versions = [
        ("a", 1, 1, 10, None, 1),
        ("a", 1, 2, 11, 1, 8),
        ("a", 1, 3, None, 8, None),
        ("a", 2, 1, 20, None, 3),
        ("a", 2, 2, 20, 6, None),
        ("b", 1, 1, None, None, None),
        ("c", 1, 1, 5, 4, 9),
        ("c", 1, 2, 6, 9, None),
    ]
    expected = [
        (*version, make_date(start), make_date(end))
        for *version, start, end in versions
    ]
    assert to_multiset(build_row_history(stock, log, LAYOUT)) == to_multiset(expected)


def test_diff_as_of_distinguishes_new_changes_from_existing_drift(spark, stock, log):
    target = make_df(
        spark, "qty int, item int, shop string", [(11, 1, "a"), (20, 2, "a")]
    )
    assert to_multiset(
        diff_as_of(stock, target, log, LAYOUT, make_date(6))
    ) == to_multiset(
        [("a", 2, "delete", True), ("b", 1, "insert", False), ("c", 1, "insert", True)]
    )
