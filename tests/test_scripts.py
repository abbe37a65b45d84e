"""Tests for the SQL that sync scripts contain and the results of executing it."""

import re
import sqlite3
from contextlib import closing
from datetime import UTC, date, datetime
from decimal import Decimal

import duckdb
import pytest

from tablerecon import (
    ChangeCounts,
    ScriptStyle,
    TableSpec,
    full_load_script,
    replay_script,
    rollback_script,
    sync_script,
    two_step_scripts,
)
from tablerecon.errors import InvalidKey, InvalidScript, LocationError, SchemaMismatch
from tablerecon.functions.literals import ESCAPES
from tablerecon.listings.exports import sync_script_text_keys
from tablerecon.sources.script_files import read_outline, resolve_script_path
from tests.support import (
    EDGE_CASE_TEXTS,
    to_multiset,
    make_database,
    make_df,
    read_script_text,
)

ITEM = TableSpec("item", ("id",), unique=("code",))
ITEM_SCHEMA = "id int, code string, note string, qty int"
SOURCE_ITEMS = [
    (1, "A", "same", 10),
    (2, "B", "O'Neil", None),
    (3, "C2", "x", 3),
    (5, "E", None, 5),
    (6, "F", "new", 6),
]
TARGET_ITEMS = [
    (1, "A", "same", 10),
    (2, "B", "o'neil", 7),
    (3, "C", "x", 3),
    (4, None, "gone", 4),
]

ITEM_SCRIPT = """\
-- Sync script written by tablerecon
-- Source: live
-- Target: copy
-- Statements: 4
-- This changes and deletes rows of the target. Make a backup before you run it.

SET @OLD_FOREIGN_KEY_CHECKS=@@FOREIGN_KEY_CHECKS, FOREIGN_KEY_CHECKS=0;
USE `copy`;
BEGIN;

--
--  Deleting Data from Table: item
--
DELETE FROM `item` WHERE `id`=4;

--
--  Updating Data on Table: item
--
UPDATE `item` SET `note`='O\\'Neil',`qty`=NULL WHERE `id`=2 AND `code`='B';
UPDATE `item` SET `code`='C2' WHERE `id`=3 AND `code`='C';

--
--  Inserting new Data into Table: item
--
INSERT INTO `item`(`id`,`code`,`note`,`qty`) VALUES\x20
(6,'F','new',6),
(5,'E',NULL,5);

COMMIT;
SET FOREIGN_KEY_CHECKS=@OLD_FOREIGN_KEY_CHECKS;
"""

STYLES = [
    ScriptStyle(batch_size=4),
    ScriptStyle(bulk=False, quote_all=True, bare_names=True, guard_deletes=True),
]

# Spark SQL templates that generate a value of each type; @ is a placeholder for a number.
SCALAR_COLUMNS = {
    "text": "concat(@, chr(39), chr(10))",
    "bytes": "unhex(hex(@))",
    "fee": "CAST(@ / 4 AS DECIMAL(9, 2))",
    "ratio": "@ * 1.5e-12",
    "flag": "@ > 4",
    "day": "date_from_unix_date(int(@))",
    "instant": "timestamp_micros(@)",
}
ALL_COLUMNS = SCALAR_COLUMNS | {
    "list": "array(@, NULL)",
    "record": "named_struct('a.b', string(@))",
    "lookup": "map('k', array(@))",
}


def items(spark, name, rows):
    return make_database(name, (ITEM, make_df(spark, ITEM_SCHEMA, rows)))


@pytest.fixture
def source(spark):
    return items(spark, "live", SOURCE_ITEMS)


@pytest.fixture
def target(spark):
    return items(spark, "copy", TARGET_ITEMS)


@pytest.fixture
def awkward_rows():
    """Return source and target rows with each edge-case string in an INSERT, SET, guard and DELETE."""
    texts = list(enumerate(EDGE_CASE_TEXTS))
    source = [
        (n + offset, text + "!", text, n) for n, text in texts for offset in (0, 100)
    ]
    target = [(n + offset, text, None, n) for n, text in texts for offset in (100, 200)]
    return source, target


def test_sync_script_matches_expected_text(source, target, tmp_path):
    result = sync_script(source, target, str(tmp_path))
    assert read_script_text(result.path) == ITEM_SCRIPT
    assert result.total == result.counts["item"] == ChangeCounts(1, 2, 2, 1)


def test_single_row_inserts_quoted_numbers_and_guarded_deletes(
    source, target, tmp_path
):
    text = read_script_text(sync_script(source, target, str(tmp_path), STYLES[1]).path)
    assert "DELETE FROM `item` WHERE id='4' AND code IS NULL;\n" in text
    assert "INSERT INTO `item` SET id='5',code='E',note=NULL,qty='5';\n" in text
    assert "VALUES" not in text


@pytest.mark.parametrize(
    ("n_rows", "sizes"),
    [(0, []), (1, [1]), (200, [200]), (201, [200, 1]), (400, [200, 200])],
)
def test_insert_batches_fill_to_batch_size_and_are_never_empty(
    spark, tmp_path, split_early, n_rows, sizes
):
    spec = TableSpec("numbers", ("id",))
    databases = (make_database("db", (spec, spark.range(n))) for n in (n_rows, 0))
    result = sync_script(*databases, str(tmp_path))
    assert [
        row.n_rows for row in result.script.statements().sort("seq_no").collect()
    ] == sizes
    assert read_script_text(result.path).count("INSERT INTO") == len(sizes)


@pytest.mark.parametrize("style", STYLES)
def test_part_files_contain_complete_statements_in_order(
    spark, tmp_path, split_early, awkward_rows, style
):
    databases = (items(spark, "db", rows) for rows in awkward_rows)
    result = sync_script(*databases, str(tmp_path), style)
    parts = [path.read_bytes().decode() for path in sorted(tmp_path.glob("*/part-*"))]
    assert len(parts) > 4 and all(part.endswith(";\n") for part in parts)
    statement_rows = result.script.statements().sort("seq_no").collect()
    without_banners = re.sub("\n--\n--  [^\n]*\n--\n", "", "".join(parts))
    assert without_banners == "".join(row.statement + "\n" for row in statement_rows)


def test_running_script_in_duckdb_syncs_target_to_source(spark, tmp_path, awkward_rows):
    source_rows, target_rows = awkward_rows
    databases = (items(spark, "db", rows) for rows in awkward_rows)
    result = sync_script(
        *databases, str(tmp_path), ScriptStyle(batch_size=7, guard_deletes=True)
    )
    conn = duckdb.connect()
    conn.execute(
        "CREATE TABLE item (id INT PRIMARY KEY, code TEXT, note TEXT, qty INT)"
    )
    conn.executemany("INSERT INTO item VALUES (?, ?, ?, ?)", target_rows)
    unescape_map = {sequence: char for char, sequence in ESCAPES.items()}
    literal_pattern = r"'((?:[^'\\]|\\.)*)'"
    for row in result.script.statements().sort("seq_no").collect():
        literals = re.findall(literal_pattern, row.statement)
        parameters = [
            re.sub(r"\\.", lambda match: unescape_map[match[0]], literal)
            for literal in literals
        ]
        conn.execute(
            re.sub(literal_pattern, "?", row.statement).replace("`", '"'), parameters
        )
    assert to_multiset(conn.sql("FROM item").fetchall()) == to_multiset(source_rows)


@pytest.mark.parametrize("style", STYLES)
def test_rollback_restores_target_after_sync(spark, tmp_path, awkward_rows, style):
    source = items(spark, "live", awkward_rows[0])
    target_df = make_df(spark, ITEM_SCHEMA, awkward_rows[1]).selectExpr(
        "string(id) AS `own ``note`", "*"
    )
    target = make_database("copy", (ITEM, target_df))
    sync_script(source, target, f"{tmp_path}/sync", style)
    rollback_script(source, target, f"{tmp_path}/undo", style)

    synced_df = replay_script(f"{tmp_path}/sync", target, f"{tmp_path}/synced")["item"]
    assert to_multiset(synced_df.select("id", "code", "note", "qty")) == to_multiset(
        awkward_rows[0]
    )
    synced_target = make_database("copy", (ITEM, synced_df))
    restored_tables = replay_script(
        f"{tmp_path}/undo", synced_target, f"{tmp_path}/back"
    )
    assert to_multiset(restored_tables["item"]) == to_multiset(target_df)


@pytest.mark.parametrize("style", STYLES)
def test_keys_and_values_of_all_types_round_trip(spark, tmp_path, style):
    def make_all_types_database(name: str, first_id: int, value_expr: str):
        base_df = spark.range(first_id, first_id + 6).selectExpr(
            "id", f"{value_expr} AS n"
        )
        key_exprs = [
            f"{sql.replace('@', 'id')} AS key_{column}"
            for column, sql in SCALAR_COLUMNS.items()
        ]
        value_exprs = [
            f"{sql.replace('@', 'n')} AS {column}"
            for column, sql in ALL_COLUMNS.items()
        ]
        spec = TableSpec(
            "odd `name", tuple(f"key_{column}" for column in SCALAR_COLUMNS)
        )
        return make_database(name, (spec, base_df.selectExpr(*key_exprs, *value_exprs)))

    source = make_all_types_database("live", -3, "nullif(id, 1)")
    target = make_all_types_database("copy", -1, "IF(id = 2, 9, id)")
    result = sync_script(source, target, f"{tmp_path}/sync", style)
    assert result.total == ChangeCounts(identical=2, update=2, insert=2, delete=2)
    synced_tables = replay_script(f"{tmp_path}/sync", target, f"{tmp_path}/synced")
    assert to_multiset(synced_tables["odd `name"]) == to_multiset(
        source.tables["odd `name"].rows
    )


def test_key_differing_in_case_and_trailing_space_produces_one_update(spark, tmp_path):
    schema = """nlineid long, strorigin string, strprovider string, strcode string,
        nprogrammeid long, strtitle string, decfee decimal(12,2), bsubtitled boolean,
        binthumb binary, dtreleased timestamp"""
    released_at = datetime(2024, 7, 1, 0, 30, 0, 5, UTC)
    records = [
        (1, "source", "ACME", "a1", 7, "superseded", None, None, None, None),
        (
            2,
            "source",
            "Acme",
            "a1",
            7,
            "Pilot",
            Decimal("1.50"),
            True,
            b"\x00\xfe",
            released_at,
        ),
        (
            3,
            "target",
            "ACME ",
            "a1",
            7,
            "Pilot",
            Decimal("1.55"),
            True,
            b"",
            released_at,
        ),
        (4, "target", "O'Neil", "b", None, None, None, None, None, None),
        (5, "source", "Zoë", "c", -8, "", Decimal("-3.00"), False, None, released_at),
        (6, "source", None, "no key", None, None, None, None, None, None),
    ]
    make_df(spark, schema, records).write.parquet(f"{tmp_path}/programme_dump.parquet")
    expected = {
        (
            4,
            "delete",
        ): "DELETE FROM `programme` WHERE strprovider='O\\'Neil' AND strcode='b';",
        (
            2,
            "update",
        ): "UPDATE `programme` SET strprovider='Acme',decfee=1.50,binthumb=X'00FE'"
        " WHERE strprovider='ACME ' AND strcode='a1';",
        (
            5,
            "insert",
        ): "INSERT INTO `programme` SET strprovider='Zoë',strcode='c',nprogrammeid=-8,"
        "strtitle='',decfee=-3.00,bsubtitled=0,binthumb=NULL,"
        "dtreleased='2024-07-01 00:30:00.000005';",
    }
    statements_df = sync_script_text_keys(spark, str(tmp_path), f"{tmp_path}/script")
    assert to_multiset(statements_df) == to_multiset(
        [(*id_and_op, statement) for id_and_op, statement in expected.items()]
    )
    script_lines = read_script_text(
        resolve_script_path(spark, f"{tmp_path}/script")
    ).splitlines()
    assert [line for line in script_lines if "`programme`" in line] == list(
        expected.values()
    )


def test_two_step_scripts_swap_unique_values_where_single_script_fails(spark, tmp_path):
    spec = TableSpec("item", ("id",), unique=("code", "qty"))
    cycle_rows = [(1, "A", "x", 1), (2, "B", "x", 2), (3, "C", "x", 3)]
    rotated_rows = [(1, "B", "x", 2), (2, "C", "y", 1), (3, "A", "x", 3)]
    target_rows = [*cycle_rows, (4, "D", "x", None), (5, "E", "x", 5), (6, "F", "x", 6)]
    source_rows = [
        *rotated_rows,
        (4, "E", "x", 5),
        (6, "F", "x", 6),
        (7, "D", "x", None),
    ]
    source = make_database("live", (spec, make_df(spark, ITEM_SCHEMA, source_rows)))
    target = make_database("copy", (spec, make_df(spark, ITEM_SCHEMA, target_rows)))

    def run_with_constraints(*script_results):
        with closing(sqlite3.connect(":memory:")) as conn:
            conn.execute(
                "CREATE TABLE item (id PRIMARY KEY, code UNIQUE, note, qty UNIQUE)"
            )
            conn.executemany("INSERT INTO item VALUES (?, ?, ?, ?)", target_rows)
            for result in script_results:
                for row in result.script.statements().sort("seq_no").collect():
                    conn.execute(row.statement)
            return conn.execute("SELECT * FROM item").fetchall()

    with pytest.raises(sqlite3.IntegrityError, match="UNIQUE"):
        run_with_constraints(sync_script(source, target, f"{tmp_path}/one"))
    steps = two_step_scripts(source, target, f"{tmp_path}/two")
    assert to_multiset(
        run_with_constraints(steps["park"], steps["sync"])
    ) == to_multiset(source_rows)
    assert steps["park"].total == ChangeCounts(identical=3, update=3)
    assert steps["sync"].total == ChangeCounts(
        identical=1, update=4, insert=1, delete=1
    )


def make_unique_column_databases(spark, qty_type: str, *datasets: list[tuple]):
    spec = TableSpec("item", ("id",), unique=("code", "qty"))
    schema = f"id int, code string, qty {qty_type}"
    return [
        make_database("db", (spec, make_df(spark, schema, rows))) for rows in datasets
    ]


@pytest.mark.parametrize(
    ("kind", "values"),
    [
        ("int", [1, 2, 3]),
        ("tinyint", [-3, 5, 126]),
        ("decimal(3,1)", [Decimal("0.5"), Decimal("1.5"), Decimal("97.5")]),
        ("date", [date(2024, 1, day) for day in (1, 2, 3)]),
    ],
)
def test_placeholders_satisfy_not_null_and_unique_constraints(
    spark, tmp_path, kind, values
):
    unchanged_row = (3, "~1", values[2])
    target_rows = [(1, "A", values[0]), (2, "B", values[1]), unchanged_row]
    source_rows = [(1, "B", values[1]), (2, "A", values[0]), unchanged_row]
    steps = two_step_scripts(
        *make_unique_column_databases(spark, kind, source_rows, target_rows),
        str(tmp_path),
    )
    with closing(sqlite3.connect(":memory:")) as conn:
        conn.execute(
            "CREATE TABLE item (id, code UNIQUE NOT NULL, qty TEXT UNIQUE NOT NULL)"
        )
        stringified_rows = [
            [(*row[:2], str(row[2])) for row in rows]
            for rows in (target_rows, source_rows)
        ]
        conn.executemany("INSERT INTO item VALUES (?, ?, ?)", stringified_rows[0])
        for result in steps.values():
            for row in result.script.statements().sort("seq_no").collect():
                conn.execute(row.statement)
        assert to_multiset(
            conn.execute("SELECT * FROM item").fetchall()
        ) == to_multiset(stringified_rows[1])


@pytest.mark.parametrize(
    ("kind", "values"), [("tinyint", (-127, 126)), ("boolean", (True, False))]
)
def test_rejects_column_without_available_placeholders_before_writing(
    spark, tmp_path, kind, values
):
    datasets = (
        [(1, "A", first), (2, "B", second)] for first, second in (values, values[::-1])
    )
    with pytest.raises(SchemaMismatch, match="column qty .*park"):
        two_step_scripts(
            *make_unique_column_databases(spark, kind, *datasets), str(tmp_path)
        )
    assert not [path for path in tmp_path.rglob("*") if path.is_file()]


def test_guard_skips_concurrently_modified_row(spark, tmp_path):
    (tmp_path / "script.sql").write_text(ITEM_SCRIPT)
    modified_target = items(
        spark, "copy", [(2, "B", "o'neil", 7), (3, "edited", "x", 3)]
    )
    result = replay_script(
        f"{tmp_path}/script.sql", modified_target, f"{tmp_path}/out", "last_op"
    )["item"]
    expected = [
        (2, "B", "update"),
        (3, "edited", "none"),
        (5, "E", "insert"),
        (6, "F", "insert"),
    ]
    assert to_multiset(result.select("id", "code", "last_op")) == to_multiset(expected)


# Each case intentionally corrupts the script.
@pytest.mark.parametrize(
    ("original", "damaged", "complaint"),
    [
        ("COMMIT;\n", "", "COMMIT"),
        (
            "DELETE FROM `item` WHERE `id`=4;\n",
            "",
            "announces 4 statements but holds 3",
        ),
        ("DELETE FROM `item` WHERE `id`=4", "DROP TABLE `item`", "unreadable"),
        ("WHERE `id`=4", "WHERE `id`=4 OR 1=1", "unreadable"),
        ("(5,'E',NULL,5)", "(5,'E',NULL)", "unreadable"),
        ("DELETE FROM `item`", "DELETE FROM `other`", "no table other"),
        ("SET `code`='C2'", "SET `colour`='C2'", "column"),
        ("WHERE `id`=4", "WHERE `qty`=4", "whole key"),
        ("(5,'E',NULL,5)", "(1,'E',NULL,5)", "key that exists"),
        ("WHERE `id`=4", "WHERE `id`=3", "second time"),
    ],
)
def test_rejects_invalid_script_without_partial_output(
    target, tmp_path, original, damaged, complaint
):
    (tmp_path / "script.sql").write_text(ITEM_SCRIPT.replace(original, damaged))
    with pytest.raises(InvalidScript, match=complaint):
        replay_script(f"{tmp_path}/script.sql", target, f"{tmp_path}/out")
    assert not list(tmp_path.glob("out/**/*.json"))


def test_new_script_supersedes_previous_version(spark, source, target, tmp_path):
    sync_script(source, target, str(tmp_path))
    result = sync_script(source, source, str(tmp_path))
    assert (
        result.total.in_sync
        and resolve_script_path(spark, str(tmp_path)) == result.path
    )
    outline = read_outline(spark, str(tmp_path)).sort("seq_no").collect()
    first_tokens = [row.line_text.split()[0] for row in outline]
    assert first_tokens == ["SET", "USE", "BEGIN;", "COMMIT;", "SET"]


def test_script_with_timestamps_runs_in_utc(spark, tmp_path):
    spec = TableSpec("event", ("id",))
    schema = "id int, at timestamp"
    source = make_database(
        "live", (spec, make_df(spark, schema, [(1, datetime(2024, 7, 1, tzinfo=UTC))]))
    )
    target = make_database("copy", (spec, make_df(spark, schema, [])))
    text = read_script_text(sync_script(source, target, f"{tmp_path}/sync").path)
    assert text.index("TIME_ZONE='+00:00'") < text.index("'2024-07-01 00:00:00.000000'")
    synced_tables = replay_script(f"{tmp_path}/sync", target, f"{tmp_path}/synced")
    assert to_multiset(synced_tables["event"]) == to_multiset(
        source.tables["event"].rows
    )


def test_rejects_duplicate_keys_before_writing(spark, source, tmp_path):
    with pytest.raises(InvalidKey, match="item has repeated keys in the target"):
        sync_script(source, items(spark, "copy", TARGET_ITEMS * 2), str(tmp_path))
    assert not [path for path in tmp_path.rglob("*") if path.is_file()]


@pytest.mark.parametrize(("as_set", "n_rows"), [(False, 3), (True, 2)])
def test_full_load_deduplicates_only_set_tables(spark, tmp_path, as_set, n_rows):
    links_df = make_df(spark, "a int, b int", [(1, 1), (1, 1), (1, 2)])
    source = make_database(
        "live", (TableSpec("link", ("a", "b"), as_set=as_set), links_df)
    )
    result = full_load_script(source, "copy", str(tmp_path))
    assert read_script_text(result.path).count("\n(1,") == result.total.insert == n_rows


def test_unwritable_location_error_includes_path(source, target, tmp_path):
    (tmp_path / "file").write_text("in the way")
    with pytest.raises(LocationError, match="cannot write to .*file/script"):
        sync_script(source, target, f"{tmp_path}/file/script")
