"""Tests for drift diagnostics and replica merges, using hand-computed expected results."""

from datetime import date

import pytest

from tablerecon import TablePair, TableSpec, diff_cells, diff_table
from tablerecon.operators.causes import (
    moved_values,
    systematic_shifts,
    classify_text_differences,
)
from tablerecon.operators.copies import ExportLayout, compare_replicas, three_way_merge
from tablerecon.operators.key_discovery import discover_keys
from tablerecon.operators.matching import find_rekeyed_rows
from tablerecon.operators.relations import diff_with_children, find_orphans_after_sync
from tablerecon.operators.statements import range_delete_statements
from tests.support import to_multiset, make_df

EXPORT_LAYOUT = ExportLayout(("code",), "copy", "line")

# Expected cause -> (source, target). Each target value is deliberately corrupted in a different way.
CORRUPTED_TEXTS = {
    "null_lookalike": (None, "NULL"),
    "one_null": ("text", None),
    "white_space": ("a b\r\n", "ab\t"),
    "letter_case": ("Zoë", "ZOË"),
    "unicode_form": ("Zoë", "Zoe\u0308"),
    "encoding": ("Zoë", "ZoÃ«"),
    "truncated": ("long text", "long"),
    "edited": ("long", "long text"),
}


def pair(spark, schema, keys, source_rows, target_rows):
    dfs = (make_df(spark, schema, rows) for rows in (source_rows, target_rows))
    return TablePair(TableSpec("t", keys), *dfs)


def make_export_df(spark, rows_by_code):
    """Build an export DataFrame with line numbers from ``{code: {replica: (a, b)}}``."""
    rows = [
        (code, replica, *row)
        for code, replicas in rows_by_code.items()
        for replica, row in replicas.items()
    ]
    numbered_rows = [(line_number, *row) for line_number, row in enumerate(rows)]
    return make_df(
        spark, "line int, code string, copy string, a int, b int", numbered_rows
    )


def test_classifies_text_differences_by_cause(spark):
    cases = [(cause, *texts) for cause, texts in CORRUPTED_TEXTS.items()]
    cases_df = make_df(spark, "id string, new string, old string", cases)
    source_df, target_df = (
        cases_df.select("id", side).toDF("id", "text") for side in ("new", "old")
    )
    causes_df = classify_text_differences(
        diff_cells(diff_table(source_df, target_df, ["id"]))
    )
    assert to_multiset(causes_df.select("id", "cause")) == to_multiset(
        [(cause, cause) for cause in CORRUPTED_TEXTS]
    )


def test_detects_moved_values_and_systematic_shifts(spark):
    schema = "id int, n int, text string, day date"
    early, late = date(2024, 2, 28), date(2024, 3, 1)
    source_df = make_df(
        spark, schema, [(1, 7, None, late), (2, 8, "8", late), (3, 9, "x", early)]
    )
    target_df = make_df(
        spark, schema, [(1, None, "7", early), (2, 0, "8", early), (3, 2, "x", late)]
    )
    changes_df = diff_table(source_df, target_df, ["id"])
    assert to_multiset(moved_values(changes_df)) == to_multiset(
        [("n", "text", 1, (1,))]
    )
    assert to_multiset(systematic_shifts(changes_df)) == to_multiset(
        [("day", 2, "day", 2, (1,), (2,))]
    )


def test_counts_replicas_with_identical_drift(spark):
    rows_by_code = {
        "edited": {"live": (1, 1), "x": (1, None), "y": (1, None), "z": (None, 1)},
        "new": {"live": (1, 1), "x": (1, 1)},
        "gone": {"y": (1, 1)},
    }
    assert to_multiset(
        compare_replicas(make_export_df(spark, rows_by_code), EXPORT_LAYOUT, "live")
    ) == to_multiset(
        [
            ("x", "edited", "update", 2),
            ("y", "edited", "update", 2),
            ("z", "edited", "update", 1),
            ("y", "new", "insert", 2),
            ("z", "new", "insert", 2),
            ("y", "gone", "delete", 1),
        ]
    )


def test_three_way_merge_outcomes(spark):
    rows_by_code = {
        "both added": {"live": (1, 1), "copy": (1, 1)},
        "removed": {"base": (1, 1), "copy": (1, 1)},
        "local edit": {"base": (1, 1), "live": (1, 1), "copy": (2, 1)},
        "apart": {"base": (1, 1), "live": (None, 1), "copy": (1, 3)},
        "clash": {"base": (1, 1), "live": (2, 2), "copy": (2, 3)},
    }
    merged_df = three_way_merge(
        make_export_df(spark, rows_by_code), EXPORT_LAYOUT, "base", "live", "copy"
    )
    assert to_multiset(
        merged_df.select("key.code", "outcome", "merged", "conflict_columns")
    ) == to_multiset(
        [
            ("both added", "same", (1, 1), []),
            ("removed", "take_source", None, []),
            ("local edit", "keep_target", (2, 1), []),
            ("apart", "merged", (None, 3), []),
            ("clash", "conflict", (2, 3), ["b"]),
        ]
    )


def test_reports_orphans_and_child_changes_per_parent(spark):
    parents = pair(spark, "id int", ("id",), [(1,), (2,), (3,)], [(1,), (2,), (4,)])
    source_children = [(10, 1), (11, 2), (12, 4), (13, 5)]
    target_children = [(10, 1), (11, 1), (12, 4)]
    children = pair(
        spark, "no int, parent int", ("no",), source_children, target_children
    )
    assert to_multiset(
        find_orphans_after_sync(children.source, "parent", parents)
    ) == to_multiset([(4, 1, True), (5, 1, False)])
    assert to_multiset(
        diff_with_children(parents, children, ["parent"])
    ) == to_multiset(
        [
            (2, "identical", 0, 1, 0, 0),
            (3, "insert", 0, 0, 0, 0),
            (4, "delete", 1, 0, 0, 0),
            (5, "absent", 0, 0, 1, 0),
        ]
    )


def test_range_deletes_split_only_at_retained_rows(spark):
    source_rows = [(0,), (5,)]
    target_rows = [(-9,), (-1,), (3,), (5,), (6,)]
    deletes_df = range_delete_statements(
        pair(spark, "id int", ("id",), source_rows, target_rows)
    )
    assert to_multiset(deletes_df) == to_multiset(
        [
            (-9, 3, 3, "DELETE FROM `t` WHERE `id` BETWEEN -9 AND 3;"),
            (6, 6, 1, "DELETE FROM `t` WHERE `id` BETWEEN 6 AND 6;"),
        ]
    )


@pytest.mark.usefixtures("split_early")
def test_rekeyed_duplicates_are_matched_by_rank(spark):
    source_rows = [(1, "one"), (2, None), *((100 + n, "many") for n in range(30))]
    target_rows = [
        (3, "one"),
        (2, None),
        (4, None),
        *((-n, "many") for n in range(10, 45)),
    ]
    dfs = (
        make_df(spark, "id int, text string", rows)
        for rows in (source_rows, target_rows)
    )
    rekeyed_df = find_rekeyed_rows(*dfs, "id")
    assert to_multiset(rekeyed_df) == to_multiset(
        [(3, 1, False), *((n - 44, 100 + n, True) for n in range(30))]
    )


def test_key_discovery_lists_only_minimal_keys(spark):
    rows = [(1, 1, "x"), (1, 1, "x"), (1, 2, "y"), (2, 1, None), (2, 2, "z")]
    report_df = discover_keys(
        make_df(spark, "a int, b int, `c.d` string", rows), ["a", "b", "c.d"]
    )
    assert to_multiset(report_df) == to_multiset(
        [
            ("a", 4, 2, False, False),
            ("b", 4, 2, False, False),
            ("c.d", 4, 4, True, True),
            ("a,b", 4, 4, True, False),
        ]
    )
