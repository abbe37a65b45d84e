"""Tests for schema matching, row-level diffs and applying changes."""

from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tablerecon import (
    ChangeCounts,
    TablePair,
    TableSpec,
    apply_changes,
    audit_keys,
    diff_cells,
    diff_pair,
    diff_table,
    diff_table_pruned,
    list_changes,
    pair_tables,
)
from tablerecon.errors import InvalidKey, SchemaMismatch
from tablerecon.functions.equality import fold_case, within
from tablerecon.functions.ranges import key_range_id
from tablerecon.operators.apply import upsert
from tablerecon.operators.comparison import compare_pairs, count_changes
from tablerecon.operators.diff import invert_changes
from tablerecon.operators.rowsets import rows_identical, rows_new_or_changed
from tablerecon.operators.schema import compare_schemas, wider_type
from tests.support import to_multiset, make_database, make_df

ITEM = TableSpec("item", ("id",))

cells = st.sampled_from([None, "", "a", "A", "a ", "a-b", "NULL"])
tables = st.dictionaries(st.integers(-12, 12), st.tuples(cells, cells))


@settings(max_examples=12, deadline=None)
@given(tables, tables)
def test_diff_invariants(spark, source_rows, target_rows):
    source, target = (
        make_df(
            spark,
            "id int, a string, b string",
            [(key, *row) for key, row in rows.items()],
        )
        for rows in (source_rows, target_rows)
    )
    changes = diff_table(source, target, ["id"])
    synced = apply_changes(target, changes)
    assert (
        to_multiset(synced)
        == to_multiset(apply_changes(synced, changes))
        == to_multiset(source)
    )
    assert to_multiset(invert_changes(changes)) == to_multiset(
        diff_table(target, source, ["id"])
    )
    pruned = diff_table_pruned(source, target, ["id"], key_range_id("id", 3))
    assert to_multiset(pruned.changes) == to_multiset(changes)

    n_matched = len(source_rows.keys() & target_rows.keys())
    n_equal = len(source_rows.items() & target_rows.items())
    n_inserts = len(source_rows) - n_matched
    n_deletes = len(target_rows) - n_matched
    expected = ChangeCounts(n_equal, n_matched - n_equal, n_inserts, n_deletes)
    assert count_changes([TablePair(ITEM, source, target)]) == {"item": expected}
    comparison = compare_pairs([TablePair(ITEM, source, target)])["item"]
    assert comparison.counts == expected and to_multiset(
        comparison.changes
    ) == to_multiset(changes)


def test_supports_reserved_and_special_character_column_names(spark):
    schema = "`key` int, `op` string, `new` string, `a.b` string, `tick``s` string, `x,y` string"
    source = make_df(
        spark, schema, [(1, "a", "b", "c", "d", "e"), (2, "", "", "", "", "")]
    )
    target = make_df(spark, schema, [(1, "a", "B", "C", "D", "E")])
    changes = diff_table(source, target, ["key"])
    assert changes.filter("op = 'update'").first().changed == [
        "new",
        "a.b",
        "tick`s",
        "x,y",
    ]
    assert (1, "tick`s", "d", "D") in to_multiset(diff_cells(changes))
    assert to_multiset(apply_changes(target, changes)) == to_multiset(source)
    few_changes_pair = TablePair(
        TableSpec("item", ("key",), few_changes=True), source, target
    )
    assert to_multiset(
        compare_pairs([few_changes_pair])["item"].changes
    ) == to_multiset(changes)


def test_maps_variants_and_collated_text_compare_exactly(spark):
    def make_single_row_df(map_entries: str, json: str, text: str):
        return spark.range(1).selectExpr(
            "id",
            f"array(map({map_entries})) AS maps",
            f"parse_json('{json}') AS variant",
            f"'{text}' COLLATE UTF8_LCASE AS text",
        )

    source = make_single_row_df(
        "'a', 0D, 'b', double('nan')", '{"x": 1, "y": 2}', "abc"
    )
    equivalent = make_single_row_df(
        "'b', double('nan'), 'a', double('-0.0')", '{"y":2,"x":1}', "abc"
    )
    different = make_single_row_df("'a', 0D", '{"x": 1}', "ABC")
    assert diff_table(source, equivalent, ["id"]).isEmpty()
    assert diff_table(source, different, ["id"]).first().changed == [
        "maps",
        "variant",
        "text",
    ]


@pytest.mark.parametrize("fold", [fold_case, lambda key: F.collate(key, "UTF8_LCASE")])
def test_case_insensitive_key_treats_case_change_as_update(spark, fold):
    source = make_df(spark, "code string, n int", [("abc", 1)])
    target = make_df(spark, "code string, n int, note string", [("ABC", 1, "kept")])
    case_sensitive_changes = diff_table(source, target, ["code"]).collect()
    assert {row.op for row in case_sensitive_changes} == {"insert", "delete"}
    changes = diff_table(source, target, ["code"], fold_key=fold)
    assert to_multiset(list_changes(changes)) == to_multiset(
        [("abc", "update", "code")]
    )
    synced = apply_changes(target, changes)
    assert (
        to_multiset(synced)
        == to_multiset(apply_changes(synced, changes))
        == to_multiset([("abc", 1, "kept")])
    )


@pytest.mark.parametrize("few_changes", [False, True])
@pytest.mark.parametrize("rules", [{}, {"N": within(1)}])
def test_counts_and_diffs_respect_table_comparison_rules(spark, few_changes, rules):
    schema = "code string, no int, n int, note string"
    source_rows = [
        ("abc", 1, 1, "x"),
        ("abc", 2, 1, "x"),
        ("abc", 3, 1, "x"),
        ("abc", 4, None, "x"),
    ]
    target_rows = [
        ("ABC ", 1, 1, "x"),
        ("abc", 2, 1, "y"),
        ("abc", 3, 2, "y"),
        ("abc", 4, 1, "y"),
    ]
    compare_options = {"rules": rules, "ignore": ("NOTE",), "fold_key": fold_case}
    spec = TableSpec("item", ("code", "no"), few_changes=few_changes, **compare_options)
    pair = TablePair(
        spec, make_df(spark, schema, source_rows), make_df(spark, schema, target_rows)
    )
    updates = [("abc", 1, "update", "code"), ("abc", 4, "update", "n")]
    updates += [] if rules else [("abc", 3, "update", "n")]
    comparison = compare_pairs([pair])["item"]
    assert (
        to_multiset(list_changes(comparison.changes))
        == to_multiset(list_changes(diff_pair(pair)))
        == to_multiset(updates)
    )
    expected = ChangeCounts(identical=4 - len(updates), update=len(updates))
    assert comparison.counts == count_changes([pair])["item"] == expected


def test_preserves_target_schema_and_target_only_columns(spark):
    source = make_df(spark, "id bigint, qty int", [(1, 10), (2, None), (3, 30)])
    target_rows = [("a", 10, 1), ("b", 2, 2), ("c", 4, 4)]
    target = make_df(spark, "note string, QTY bigint, ID int", target_rows)
    synced = apply_changes(target, diff_table(source, target, ["id"]))
    assert synced.dtypes == target.dtypes
    assert to_multiset(synced) == to_multiset(
        [("a", 10, 1), ("b", None, 2), (None, 30, 3)]
    )

    merged = upsert(source, target, ["id"])
    assert ("c", 4, 4, "retired") in to_multiset(merged)
    merged_twice = upsert(source, merged.drop("outcome"), ["id"])
    assert to_multiset(merged_twice.drop("outcome")) == to_multiset(
        merged.drop("outcome")
    )
    assert {row.outcome for row in merged_twice.collect()} == {"unchanged", "retired"}


@pytest.fixture(params=["true", "false"])
def either_ansi_mode(request, spark):
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.unset("spark.sql.ansi.enabled")


@pytest.mark.parametrize(
    ("narrow_type", "fitting", "too_wide"),
    [
        ("decimal(3,2)", "1.2300BD", "1.2345BD"),
        (
            "date",
            "TIMESTAMP_NTZ '2024-03-10 00:00:00'",
            "TIMESTAMP_NTZ '2024-03-10 02:30:00'",
        ),
        ("int", "-2147483648L", "5000000000L"),
        ("array<float>", "array(0.5D, double('nan'), NULL)", "array(0.1D)"),
    ],
)
def test_apply_changes_allows_only_lossless_casts(
    spark, either_ansi_mode, narrow_type, fitting, too_wide
):
    target = make_df(spark, f"id bigint, amount {narrow_type}", [(0, None)])

    def sync_value(value_sql: str):
        source = spark.range(2).selectExpr(
            "id", f"IF(id = 0, {value_sql}, NULL) AS amount"
        )
        return source, apply_changes(target, diff_table(source, target, ["id"]))

    source, synced = sync_value(fitting)
    assert (
        synced.dtypes == target.dtypes and diff_table(source, synced, ["id"]).isEmpty()
    )
    with pytest.raises(PySparkException, match="column amount is .* and cannot hold"):
        sync_value(too_wide)[1].collect()


def test_row_set_operations_preserve_duplicates(spark):
    source = make_df(spark, "a string, b string", [("x", None)] * 2 + [(None, "x")] * 2)
    target = make_df(spark, "a string, b string", [("x", None)] * 3)
    assert to_multiset(rows_identical(source, target)) == to_multiset([("x", None)] * 2)
    assert to_multiset(rows_new_or_changed(source, target)) == to_multiset(
        [(None, "x")] * 2
    )


def test_pruning_skips_identical_ranges(spark):
    source = spark.range(1000).selectExpr("id", "id AS amount")
    target = spark.range(1000).selectExpr("id", "IF(id = 555, 0, id) AS amount")
    result = diff_table_pruned(source, target, ["id"], key_range_id("id", 100))
    assert (result.ranges_compared, result.ranges_skipped) == (1, 9)
    assert to_multiset(list_changes(result.changes)) == to_multiset(
        [(555, "update", "amount")]
    )


@pytest.mark.parametrize(
    ("left", "right", "wider"),
    [
        ("int", "bigint", "bigint"),
        ("int", "double", "double"),
        ("bigint", "double", None),
        ("bigint", "decimal(20,0)", "decimal(20,0)"),
        ("decimal(12,2)", "decimal(14,3)", "decimal(14,3)"),
        ("decimal(12,2)", "decimal(12,3)", None),
        ("array<float>", "array<double>", "array<double>"),
        ("struct<a:int>", "struct<b:int>", None),
        ("timestamp", "timestamp_ntz", None),
        ("string", "int", None),
    ],
)
def test_type_widening_is_lossless(spark, left, right, wider):
    types = [DataType.fromDDL(name) for name in (left, right)]
    assert (
        wider_type(*types)
        == wider_type(*types[::-1])
        == (wider and DataType.fromDDL(wider))
    )


def test_reports_all_schema_mismatches_in_one_error(spark):
    empty_df = make_df(spark, "id int, a string, b string", [])
    source = make_database(
        "live", (ITEM, empty_df), (TableSpec("gone", ("id",)), empty_df)
    )
    target = make_database(
        "copy", (TableSpec("ITEM"), make_df(spark, "id int, a date, c int", []))
    )
    error_pattern = "gone is missing.*column a is string.*column b is missing"
    with pytest.raises(SchemaMismatch, match=error_pattern):
        pair_tables(source, target)
    report = compare_schemas(
        pair_tables(make_database("live", (ITEM, empty_df)), target, check=False)
    )
    statuses = dict(report.select("column_name", "status").collect())
    assert statuses == {
        "id": "same",
        "a": "incompatible",
        "b": "missing",
        "c": "target_only",
    }


def test_rejects_table_without_key(spark):
    keyless_db = make_database("live", (TableSpec("item"), spark.range(1)))
    with pytest.raises(InvalidKey, match="item"):
        pair_tables(keyless_db, keyless_db)
    with pytest.raises(InvalidKey):
        diff_table(spark.range(1), spark.range(1), [])


def test_deduplicates_only_tables_declared_as_set(spark):
    link_spec = TableSpec("link", ("a", "b"))
    source = make_df(spark, "a int, b int", [(1, 1), (1, 1), (1, 2), (1, 2)])
    target = make_df(spark, "a int, b int", [(1, 1), (1, 1), (3, 3), (3, 3)])
    with pytest.raises(InvalidKey, match="repeated keys"):
        count_changes([TablePair(link_spec, source, target)])

    set_pair = TablePair(replace(link_spec, as_set=True), source, target)
    assert count_changes([set_pair]) == {
        "link": ChangeCounts(identical=1, insert=1, delete=1)
    }
    assert to_multiset(list_changes(diff_pair(set_pair))) == to_multiset(
        [(1, 2, "insert", ""), (3, 3, "delete", "")]
    )

    db_with_non_key_columns = make_database(
        "live", (TableSpec("link", ("a",), as_set=True), source)
    )
    with pytest.raises(SchemaMismatch, match="columns outside its key"):
        pair_tables(db_with_non_key_columns, db_with_non_key_columns)
