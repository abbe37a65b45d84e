"""End-to-end tests that jobs publish the expected output and leave other data unchanged."""

import json
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tablerecon import TableSpec
from tablerecon.cli import main
from tablerecon.errors import LocationError
from tablerecon.listings import exports, fingerprints
from tablerecon.operators.copies import ExportLayout
from tablerecon.plans import apply
from tablerecon.plans.partitions import sync_partitions
from tablerecon.plans.quarantine import sync_export
from tablerecon.plans.resume import read_change_sets, store_change_sets
from tablerecon.sources.partitioned import PartitionedTable
from tablerecon.sources.script_files import resolve_script_path
from tests.support import (
    to_multiset,
    get_data_dir,
    make_database,
    make_df,
    read_script_text,
)

SPECS = [TableSpec(name, ("id",)) for name in ("a", "b", "c")]
SOURCE_ROWS = [(1, "same"), (2, "new text"), (3, "added")]
TARGET_ROWS = [(1, "same"), (2, "old text"), (4, "obsolete")]


@pytest.fixture
def source(spark):
    tables = [
        (spec, make_df(spark, "id int, text string", SOURCE_ROWS)) for spec in SPECS
    ]
    return make_database("live", *tables)


@pytest.fixture
def target(spark):
    tables = [
        (spec, make_df(spark, "id int, text string", TARGET_ROWS)) for spec in SPECS
    ]
    return make_database("copy", *tables)


def test_resumed_run_skips_completed_tables(spark, source, target, tmp_path):
    assert not store_change_sets(
        source, target, str(tmp_path), lambda table: table == "b"
    )
    with pytest.raises(LocationError, match="not complete"):
        read_change_sets(spark, str(tmp_path))

    with pytest.raises(LocationError, match="compares live with copy"):
        store_change_sets(source, replace(target, name="another"), str(tmp_path))

    # Diff the source against itself, so any table processed by the second run has no changes.
    assert store_change_sets(source, replace(source, name=target.name), str(tmp_path))
    change_sets = read_change_sets(spark, str(tmp_path))
    actual = {
        name: (change_set.run_no, change_set.changes.count())
        for name, change_set in change_sets.items()
    }
    assert actual == {"a": (1, 3), "b": (2, 0), "c": (2, 0)}

    assert store_change_sets(source, source, str(tmp_path))
    assert read_change_sets(spark, str(tmp_path))["a"].changes.isEmpty()


def test_sync_overwrites_only_changed_partitions(spark, tmp_path):
    schema = "id int, day string, text string"
    initial_rows = [
        (1, "kept", "x"),
        (2, "edited", "x"),
        (3, "edited", "x"),
        (4, "left: 100%", "x"),
    ]
    updated_rows = [
        (1, "kept", "x"),
        (2, "edited", "y"),
        (3, "edited", "x"),
        (4, "entered", "x"),
    ]
    table = PartitionedTable(spark, str(tmp_path), SPECS[0], "folder", F.col("day"))
    table.write(make_df(spark, schema, initial_rows))
    initial_dirs = table.folders

    changed_partitions = sync_partitions(
        make_df(spark, schema, updated_rows), table
    ).touched
    assert changed_partitions == {"edited", "left: 100%", "entered"}
    assert to_multiset(table.read()) == to_multiset(updated_rows)
    assert table.folders.keys() == {"kept", "edited", "entered"}
    assert (
        table.folders["kept"] == initial_dirs["kept"]
        and table.folders["edited"] != initial_dirs["edited"]
    )

    files = set(tmp_path.rglob("*"))
    assert not sync_partitions(make_df(spark, schema, updated_rows), table).touched
    assert set(tmp_path.rglob("*")) == files


def test_next_run_diffs_against_manifest_instead_of_target(spark, tmp_path):
    data_dir = get_data_dir("sf0.001")
    manifest_dir = f"{tmp_path}/manifests"
    first_diff = to_multiset(
        fingerprints.diff_against_manifest(spark, str(data_dir), manifest_dir)
    )
    assert (
        first_diff
        and to_multiset(
            fingerprints.diff_against_manifest(spark, str(data_dir), manifest_dir)
        )
        == first_diff
    )

    people_df = spark.read.parquet(f"{data_dir}/src_person.parquet")
    deleted_id = people_df.first().nid
    people_df.filter(people_df.nid != deleted_id).write.parquet(
        f"{tmp_path}/later/src_person.parquet"
    )
    next_diff_df = fingerprints.diff_against_manifest(
        spark, f"{tmp_path}/later", manifest_dir, synced_to=manifest_dir
    )
    assert to_multiset(next_diff_df.select("nid", "op")) == to_multiset(
        [(deleted_id, "delete")]
    )


def test_export_sync_accounts_for_every_source_and_target_row(spark, tmp_path):
    rows = [
        (1, "live", "k", "first try"),
        (2, "live", "k", "second try"),
        (3, "copy", "k", "old"),
        (4, "copy", None, "no key"),
        (5, "other", "k", "not compared"),
    ]
    layout = ExportLayout(("code",), "origin", "line")
    export_df = make_df(
        spark, "line int, origin string, code string, text string", rows
    )
    result = sync_export(export_df, layout, "live", "copy", str(tmp_path))
    assert to_multiset(result.quarantine) == to_multiset(
        [(*rows[0], "superseded"), (*rows[3], "null_key")]
    )
    changes_df = result.changes.select("op", "new.text", "old.text")
    assert to_multiset(changes_df) == to_multiset([("update", "second try", "old")])
    assert sum(result.counts.values()) == 4 and result.counts["copy", "null_key"] == 1


def test_three_way_merge_writes_merged_table_and_conflicts(spark, tmp_path):
    outcomes_df = exports.three_way_merge(
        spark, str(get_data_dir("sf0.01")), str(tmp_path)
    )
    merged_df = spark.read.parquet(f"{tmp_path}/merged")
    conflicts_df = spark.read.parquet(f"{tmp_path}/conflicts")
    compared_cols = ["strprovider", "strcode", "strtitle", "decfee"]
    assert len(merged_df.columns) == 11
    assert to_multiset(merged_df.select(compared_cols)) == to_multiset(
        outcomes_df.filter("is_present").select(compared_cols)
    )
    assert conflicts_df.columns[-3:] == ["base", "source", "target"]
    assert (
        conflicts_df.count() == outcomes_df.filter("outcome = 'conflict'").count() > 0
    )


class TestCommandLine:
    @pytest.fixture
    def run(self, spark, tmp_path, capsys):
        for side, rows in (("live", SOURCE_ROWS), ("copy", TARGET_ROWS)):
            make_df(spark, "id int, text string", rows).write.parquet(
                f"{tmp_path}/{side}/item"
            )
        Path(tmp_path, "keys.json").write_text(json.dumps({"item": {"keys": ["id"]}}))

        def run_cli(command: str) -> tuple[int, str]:
            exit_code = main(
                f"{command} --keys @/keys.json".replace("@", str(tmp_path)).split()
            )
            return exit_code, "".join(capsys.readouterr())

        return run_cli

    def test_script_replay_and_summary(self, spark, run, tmp_path):
        assert run("summary --source @/live --target @/copy")[0] == 3
        exit_code, output = run(
            "script --source @/live --target @/copy --output @/sql --no-bulk --progress"
        )
        assert (
            exit_code == 0
            and "total: 1 identical, 1 to update, 1 to insert, 1 to delete" in output
        )
        script = read_script_text(resolve_script_path(spark, f"{tmp_path}/sql"))
        assert (
            "USE `copy`;" in script
            and "INSERT INTO `item` SET `id`=3,`text`='added';" in script
        )
        assert run("replay --script @/sql --target @/copy --output @/replayed")[0] == 0
        exit_code, output = run(
            "summary --source @/live --target @/replayed --tables ITEM --snapshot"
        )
        assert exit_code == 0 and "in sync" in output

    def test_keys_file_rules_apply_to_summary_and_script(self, spark, run, tmp_path):
        def write_keys_file(**table_config):
            Path(tmp_path, "keys.json").write_text(
                json.dumps({"fee": {"keys": ["code"], **table_config}})
            )

        source_rows = [("a", "Zoë", 1.0, 1), ("b", "x", 2.0, 1)]
        target_rows = [("a", "ZOË ", 1.25, 2), ("B", "x", 3.0, 2)]
        for side, rows in (("live", source_rows), ("copy", target_rows)):
            fees_df = make_df(
                spark, "code string, name string, fee double, place int", rows
            )
            fees_df.write.parquet(f"{tmp_path}/{side}/fee")
        rules = {"name": "caseless", "fee": {"within": 0.5}}
        write_keys_file(
            rules=rules, ignore=["place"], caseless_keys=True, few_changes=True
        )
        for command in ("summary", "script --output @/sql"):
            output = run(f"{command} --source @/live --target @/copy --tables fee")[1]
            assert "total: 1 identical, 1 to update, 0 to insert, 0 to delete" in output
        script = read_script_text(resolve_script_path(spark, f"{tmp_path}/sql"))
        assert "UPDATE `fee` SET `code`='b',`fee`=2.0 WHERE `code`='B';" in script

        write_keys_file(rules={"colour": "caseless"})
        exit_code, output = run("summary --source @/live --target @/copy --tables fee")
        assert exit_code == 1 and "column colour is missing" in output
        write_keys_file(rules={"fee": {"roughly": 1}})
        with pytest.raises(SystemExit):
            run("summary --source @/live --target @/copy")

    @pytest.mark.parametrize("kind", ["sum", "null-marked", "xor"])
    def test_checksums_match_after_apply(self, run, kind):
        assert run("apply --source @/live --target @/copy --output @/synced")[0] == 0
        source_result, target_result, synced_result = (
            run(f"checksum --kind {kind} --source @/{name}")
            for name in ("live", "copy", "synced")
        )
        assert source_result == synced_result != target_result

    def test_rollback_load_and_changes_publish_output(self, run, tmp_path):
        assert run("rollback --source @/live --target @/copy --output @/undo")[0] == 0
        assert run("load --source @/live --target-name empty --output @/load")[0] == 0
        assert run("changes --source @/live --target @/copy --output @/changes")[0] == 0
        published_dirs = {
            path.parents[1].name for path in tmp_path.glob("*/_versions/*.json")
        }
        assert published_dirs == {"undo", "load", "changes"}

    def test_errors_and_invalid_arguments_exit_nonzero(self, run):
        exit_code, output = run(
            "script --source @/nowhere --target @/copy --output @/sql"
        )
        assert exit_code == 1 and "nowhere" in output
        exit_code, output = run(
            "summary --source @/live --target @/copy --tables item gone"
        )
        assert exit_code == 1 and "no table gone" in output
        for invalid_command in (
            "script --source @/live",
            "load --source a --target-name b --output c --batch-size 0",
        ):
            with pytest.raises(SystemExit) as exc_info:
                run(invalid_command)
            assert exc_info.value.code == 2
