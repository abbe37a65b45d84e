"""Tests for the invariants and error bounds of listings jobs with approximate or non-unique results."""

import json
from collections import defaultdict
from pathlib import Path

import pytest

from tablerecon.listings import (
    checksums,
    checksums_sql,
    estimates,
    exports,
    exports_sql,
    reports_sql,
    scripts,
    scripts_sql,
)
from tablerecon.listings.sql_parts import COLUMNS, KEY_COLUMNS, diff_subquery
from tests import brute_force
from tests.support import assert_matches_sql, to_multiset, read_script_text


def held_out(key_col: str) -> str:
    return f"md5(CAST({key_col} AS VARCHAR)) < '4'"


def test_range_signatures_match_only_for_ranges_in_sync(spark, listings):
    ranges_df = checksums.compare_range_checksums(spark, listings.folder)
    sync_status_df = ranges_df.drop("source_sig", "target_sig")
    assert_matches_sql(
        sync_status_df, listings.duckdb, checksums_sql.SLOT_RANGE_COMPARISON
    )
    for row in ranges_df.collect():
        assert (row.source_sig == row.target_sig) == row.in_sync
        for side in ("source", "target"):
            count = row[f"{side}_cnt"]
            signature = row[f"{side}_sig"]
            assert len(signature) <= 128 if count else signature is None


def test_canonical_text_round_trips(spark, listings):
    canonical_df = exports.canonical_text(spark, listings.folder)
    scalars_df = canonical_df.drop("frating", "arrgenres", "recvideo")
    assert_matches_sql(scalars_df, listings.duckdb, exports_sql.SCALAR_TEXTS)
    parsed_rows = [
        (
            row.nlineid,
            row.frating and float(row.frating),
            row.arrgenres and json.loads(row.arrgenres),
            row.recvideo and json.loads(row.recvideo),
        )
        for row in canonical_df.collect()
    ]
    expected_rows = listings.rows(
        "SELECT nlineid, frating, arrgenres, recvideo FROM programme_dump"
    )
    assert to_multiset(parsed_rows) == to_multiset(expected_rows)
    assert canonical_df.filter("frating = '-0.0'").isEmpty()


def test_insert_batches_respect_row_and_byte_limits(spark, listings, tmp_path):
    output_path = str(tmp_path / "inserts")
    result_df = scripts.size_limited_insert_batches(spark, listings.folder, output_path)
    sizes_df = result_df.drop("batch_id")
    assert_matches_sql(sizes_df, listings.duckdb, scripts_sql.PERSON_VALUE_LIST_SIZES)
    rows = result_df.collect()
    sizes_by_batch = defaultdict(list)
    for row in rows:
        sizes_by_batch[row.batch_id].append(row.n_bytes)
    for sizes in sizes_by_batch.values():
        assert len(sizes) == 1 or (len(sizes) <= 200 and sum(sizes) <= 32768)
    assert len(sizes_by_batch) <= 1 + 3 * (
        len(rows) / 200 + sum(row.n_bytes for row in rows) / 32768
    )
    lines = read_script_text(output_path).split("\n")
    assert sum(line.startswith("INSERT INTO `person`(") for line in lines) == len(
        sizes_by_batch
    )
    assert sum(line.startswith("(") for line in lines) == len(rows)


def test_update_waves_match_sequential_simulation(spark, listings):
    renames = listings.rows("""
        SELECT nid, s.strshortname AS wanted, t.strshortname AS held
        FROM src_channel s JOIN tgt_channel t USING (nid) WHERE wanted != held""")
    waves_df = scripts.unique_update_waves(spark, listings.folder)
    assert to_multiset(waves_df) == to_multiset(
        brute_force.simulate_update_waves(renames)
    )


def test_estimated_diff_sizes_are_within_one_percent(spark, listings):
    rows = estimates.approx_diff_size(spark, listings.folder).collect()
    estimates_by_table = {row.table_name: row for row in rows}
    summary = listings.rows(
        f"FROM ({reports_sql.DATABASE_SUMMARY}) WHERE table_name IS NOT NULL"
    )
    row_counts = listings.rows(reports_sql.ROW_COUNTS)
    assert to_multiset([row[:3] for row in rows]) == to_multiset(
        [row[:3] for row in row_counts]
    )
    for table, n_identical, n_updates, n_inserts, n_deletes, _ in summary:
        row = estimates_by_table[table]
        tolerance = 5 + 0.01 * (row.n_source + row.n_target)
        estimated_counts = (row.est_update, row.est_insert, row.est_delete)
        assert estimated_counts == pytest.approx(
            (n_updates, n_inserts, n_deletes), abs=tolerance
        )


def test_estimated_distinct_values_are_within_five_percent(spark, listings):
    rows = estimates.approx_distinct_values(spark, listings.folder).collect()
    assert to_multiset([row[:2] for row in rows]) == to_multiset(
        [(t, c) for t in COLUMNS for c in COLUMNS[t]]
    )
    for row in rows:
        for side, prefix in (("source", "src"), ("target", "tgt")):
            count_exprs = f"count({row.column_name}), count(DISTINCT {row.column_name})"
            ((n_non_null, n_distinct),) = listings.rows(
                f"SELECT {count_exprs} FROM {prefix}_{row.table_name}"
            )
            assert row[f"{side}_distinct"] <= row[f"{side}_filled"] == n_non_null
            assert abs(row[f"{side}_distinct"] - n_distinct) <= 2 + 0.05 * n_distinct


def test_split_points_produce_balanced_chunks(spark, listings):
    rows = sorted(estimates.approx_split_points(spark, listings.folder).collect())
    for table, (key_col, *_) in KEY_COLUMNS.items():
        keys = [
            value for (value,) in listings.rows(f"SELECT {key_col} FROM src_{table}")
        ]
        points = [row for row in rows if row.table_name == table]
        assert [point.split_no for point in points] == (
            list(range(1, 16)) if keys else []
        )
        assert [point.boundary for point in points] == sorted(
            point.boundary for point in points
        )
        for point in points:
            expected_rank = point.split_no * len(keys) / 16
            tolerance = 1 + 0.005 * len(keys)
            assert point.n_rows == len(keys) and point.boundary in keys
            assert (
                sum(value < point.boundary for value in keys)
                <= expected_rank + tolerance
            )
            assert (
                sum(value <= point.boundary for value in keys)
                >= expected_rank - tolerance
            )


def test_key_filter_is_small_and_finds_nearly_all_missing_keys(
    spark, listings, tmp_path
):
    detected_keys = to_multiset(
        estimates.approx_missing_keys(spark, listings.folder, str(tmp_path))
    )
    select_keys = "SELECT nscheduleid, npersonid, ntype FROM"
    missing_keys = to_multiset(
        listings.rows(f"{select_keys} src_credit EXCEPT {select_keys} tgt_credit")
    )
    assert not detected_keys - missing_keys
    assert len(missing_keys - detected_keys) <= 5 + 0.01 * len(missing_keys)
    ((n_target,),) = listings.rows("SELECT count(*) FROM tgt_credit")
    stored_bytes = sum(
        path.stat().st_size for path in Path(tmp_path).rglob("*") if path.is_file()
    )
    assert stored_bytes <= 3 * n_target + 64_000


def test_drift_risk_holdout_auc_is_comparable_to_monthly_baseline(spark, listings):
    baseline_rows = listings.rows(
        f"""
        SELECT nscheduleid, op != 'identical' AS is_stale,
            coalesce(avg(CAST(is_stale AS INT)) FILTER (NOT {held_out("nscheduleid")})
                OVER (PARTITION BY date_trunc('month', old_dtstart)), 0)
        FROM {diff_subquery("schedule")} WHERE op != 'insert' QUALIFY {held_out("nscheduleid")}"""
    )
    rows = estimates.learned_drift_risk(spark, listings.folder).collect()
    assert to_multiset([row[:2] for row in rows]) == to_multiset(
        [row[:2] for row in baseline_rows]
    )
    assert all(0 <= row.risk <= 1 for row in rows)
    if 50 <= sum(row.is_stale for row in rows) <= len(rows) - 50:
        baseline_auc = brute_force.area_under_roc([row[1:] for row in baseline_rows])
        assert (
            brute_force.area_under_roc([row[1:] for row in rows]) >= baseline_auc - 0.03
        )


def test_row_matching_is_at_least_as_accurate_as_name_baseline(spark, listings):
    def fetch_rows_by_id(sql: str) -> dict[int, tuple]:
        return {nid: tuple(values) for nid, *values in listings.rows(sql)}

    source = fetch_rows_by_id("FROM src_person ORDER BY nid")
    probes = fetch_rows_by_id(f"FROM tgt_person WHERE {held_out('nid')}")
    first_by_name = {values[0]: values for values in reversed(source.values())}
    source_values = set(source.values())

    rows = estimates.learned_row_matching(spark, listings.folder).collect()
    assert sorted(row.nid for row in rows) == sorted(probes)
    for row in rows:
        assert row.is_changed == (
            source.get(row.nid, probes[row.nid]) != probes[row.nid]
        )
        assert row.score is None if row.match_nid is None else 0 <= row.score <= 1
        assert (
            probes[row.nid] not in source_values
            or source[row.match_nid] == probes[row.nid]
        )
    changed_rows = [row for row in rows if row.is_changed]
    model_hits = sum(
        source.get(row.match_nid) == source[row.nid] for row in changed_rows
    )
    baseline_hits = sum(
        first_by_name.get(probes[row.nid][0]) == source[row.nid] for row in changed_rows
    )
    assert model_hits >= baseline_hits
