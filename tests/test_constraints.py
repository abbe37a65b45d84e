"""Hand-computed tests for syncs with column constraints, foreign keys, key remapping and schema upgrades."""

import sqlite3
from contextlib import closing

import pytest

from tablerecon import ChangeCounts, TableSpec, sync_script
from tablerecon.errors import SchemaMismatch
from tablerecon.operators.references import ForeignKey
from tablerecon.plans.references import (
    write_foreign_key_safe_script,
    sync_with_key_remapping,
)
from tablerecon.plans.upgrade import upgrade_database
from tablerecon.sources.versions import VersionedDirectory
from tests.support import to_multiset, make_database, make_df, read_script_text


def tables(spark, **table_defs: tuple[str, list[tuple]]):
    """Build a database of tables keyed by ``id`` from ``name=(schema, rows)`` arguments."""
    specs = {
        TableSpec(name, ("id",)): table_def for name, table_def in table_defs.items()
    }
    return make_database(
        "db", *((spec, make_df(spark, *table_def)) for spec, table_def in specs.items())
    )


def test_foreign_key_safe_script_passes_checks_that_plain_script_fails(spark, tmp_path):
    def make_hierarchy(shelves: list, boxes: list, items: list):
        child_schema = "id int, parent int"
        return tables(
            spark,
            shelf=("id int", shelves),
            box=(child_schema, boxes),
            item=(child_schema, items),
        )

    # Shelf 9 exists on neither side, so the inserts of box 12 and its item are blocked. So is the
    # update moving item 23 into that box, which in turn blocks the deletes of box 13 and its shelf.
    target_rows = (
        [(1,), (3,), (4,)],
        [(10, 1), (13, 3), (14, 4)],
        [(20, 10), (23, 13), (24, 14)],
    )
    source = make_hierarchy(
        [(1,), (2,)], [(10, 2), (11, 2), (12, 9)], [(20, 11), (22, 12), (23, 12)]
    )
    foreign_keys = [
        ForeignKey("item", "parent", "box"),
        ForeignKey("box", "parent", "shelf"),
    ]

    def run_in_sqlite(written_script) -> list[list]:
        with closing(sqlite3.connect(":memory:")) as connection:
            connection.executescript(
                """PRAGMA foreign_keys = ON; CREATE TABLE shelf (id PRIMARY KEY);
                CREATE TABLE box (id PRIMARY KEY, parent REFERENCES shelf);
                CREATE TABLE item (id PRIMARY KEY, parent REFERENCES box);"""
            )
            table_names = ("shelf", "box", "item")
            for name, rows in zip(table_names, target_rows):
                placeholders = ",".join("?" * len(rows[0]))
                connection.executemany(
                    f"INSERT INTO {name} VALUES ({placeholders})", rows
                )
            for row in written_script.script.statements().sort("seq_no").collect():
                connection.execute(row.statement)
            return [
                sorted(connection.execute(f"SELECT * FROM {name}"))
                for name in table_names
            ]

    with pytest.raises(sqlite3.IntegrityError):
        run_in_sqlite(
            sync_script(source, make_hierarchy(*target_rows), f"{tmp_path}/plain")
        )
    result = write_foreign_key_safe_script(
        source, make_hierarchy(*target_rows), foreign_keys, f"{tmp_path}/checked"
    )
    assert run_in_sqlite(result.written) == [
        [(1,), (2,), (3,)],
        [(10, 2), (11, 2), (13, 3)],
        [(20, 11), (23, 13)],
    ]
    assert "FOREIGN_KEY_CHECKS" not in read_script_text(result.written.path)
    assert result.held["item"].counts == ChangeCounts(update=1, insert=1)
    reasons = result.held["box"].changes.select("key.id", "blocked_by")
    assert to_multiset(reasons) == to_multiset(
        [(12, "box.parent -> shelf"), (13, "item.parent -> box")]
    )

    for invalid_fk in (
        ForeignKey("shelf", "id", "item"),
        ForeignKey("box", "colour", "shelf"),
    ):
        with pytest.raises(SchemaMismatch, match="ring|missing column"):
            write_foreign_key_safe_script(
                source, source, [*foreign_keys, invalid_fk], f"{tmp_path}/none"
            )


def test_key_remapping_cascades_to_children_and_preserves_target_only_columns(
    spark, tmp_path
):
    def make_person_database(people: list, tags: list, tag_schema: str):
        person = TableSpec("person", ("id",)), make_df(
            spark, "id int, name string", people
        )
        tag = TableSpec("tag", ("who", "no")), make_df(spark, tag_schema, tags)
        return make_database("db", person, tag)

    source = make_person_database(
        [(7, "Ada"), (8, "twin")], [(7, 1), (7, 2), (8, 1)], "who int, no int"
    )
    target_tags = [
        (1, 1, "carried"),
        (1, 2, "in the way"),
        (7, 2, "there first"),
        (2, 1, "ambiguous"),
    ]
    target = make_person_database(
        [(1, "Ada"), (2, "twin"), (3, "twin")],
        target_tags,
        "who int, no int, note string",
    )
    tags = sync_with_key_remapping(
        source, target, "person", {"tag": "who"}, str(tmp_path)
    )["tag"]
    assert to_multiset(tags.corrected.rows) == to_multiset(
        [(7, 1, "carried"), (7, 2, "there first"), (8, 1, None)]
    )
    assert to_multiset(tags.moves) == to_multiset([((1, 1), (7, 1))])
    key_map = VersionedDirectory(spark, str(tmp_path)).current("key_map")
    assert to_multiset(spark.read.parquet(key_map.path)) == to_multiset([(1, 7)])


def test_upgrade_rejects_incompatible_column_type_before_writing(spark, tmp_path):
    source, target = (
        tables(spark, item=(f"id int, n {dtype}", [])) for dtype in ("int", "string")
    )
    with pytest.raises(SchemaMismatch, match="column n cannot be widened"):
        upgrade_database(source, target, str(tmp_path))
    assert not list(tmp_path.iterdir())
