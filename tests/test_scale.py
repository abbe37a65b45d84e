"""Check that code paths for large and skewed inputs give correct results and efficient plans."""

import random
import re
from hashlib import md5

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tablerecon import (
    ChangeCounts,
    TablePair,
    TableSpec,
    diff_pair,
    diff_table,
    sync_script,
)
from tablerecon.functions.ranges import key_range_id
from tablerecon.listings import scripts
from tablerecon.operators import comparison, pruning, unique
from tablerecon.operators.checksums import exact_sum
from tablerecon.operators.comparison import compare_pairs, classify_keys
from tablerecon.operators.copies import ExportLayout, compare_replicas
from tablerecon.operators.diff import diff_with_key_validation
from tablerecon.operators.ordering import (
    PARTITION_COL,
    add_row_numbers_keeping_runs,
    order_by_key_hash,
)
from tablerecon.operators.rowsets import (
    rows_identical,
    rows_new_or_changed,
    rows_to_delete,
)
from tablerecon.operators.script import render_table, sort_statement_rows
from tablerecon.operators.sketches import KeyFilter, build_diff_sketch, estimate_changes
from tablerecon.operators.skew import (
    BLOCK_COL,
    SALT_COL,
    Neighbour,
    RunningMin,
    RunningSum,
    SplitWindow,
    find_hot_groups,
    salted_left_join,
)
from tablerecon.operators.statements import ScriptStyle
from tablerecon.operators.unique import schedule_update_waves
from tablerecon.sources.scratch import materialize, store
from tests import brute_force
from tests.support import (
    to_multiset,
    get_data_dir,
    make_database,
    make_df,
    get_physical_plan,
    read_script_text,
)


@pytest.fixture
def skewed(spark):
    """Return skewed data: group 0 has a third of the rows, with sparse sort keys; others are tiny."""
    return spark.range(0, 900, 1, 5).selectExpr(
        "IF(id % 3 = 0, 0, id DIV 5 + 1) AS grp",
        "(id - 400) * (id - 400) * (id - 400) * 1000003 AS place",
        "IF(id % 7 = 0, NULL, pmod(hash(id), 1000)) AS amount",
    )


@pytest.mark.parametrize(
    ("by", "limit"), [(["grp"], "10MB"), (["grp"], "-1"), ([], "10MB")]
)
def test_skew_aware_window_matches_native_window(
    spark, skewed, split_early, no_broadcasts, by, limit
):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    skew_window = SplitWindow.of(skewed, by, ["place"])
    result = skew_window.annotate(
        skewed,
        **{
            f"{window_func.__name__}_{following}": window_func(
                F.col("amount"), following
            )
            for following in (False, True)
            for window_func in (RunningSum, RunningMin, Neighbour)
        },
    )
    window = f"PARTITION BY {by[0] if by else 0} ORDER BY place"
    preceding_frame = f"{window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    following_frame = f"{window} ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING"
    expected = skewed.selectExpr(
        "*",
        f"coalesce(sum(amount) OVER ({preceding_frame}), 0)",
        f"min(amount) OVER ({preceding_frame})",
        f"lag(amount) OVER ({window})",
        f"coalesce(sum(amount) OVER ({following_frame}), 0)",
        f"min(amount) OVER ({following_frame})",
        f"lead(amount) OVER ({window})",
    )
    assert to_multiset(result) == to_multiset(expected)
    block_sizes = skew_window.blocked(skewed).groupBy(*by, BLOCK_COL).count()
    assert block_sizes.agg(F.max("count")).first()[0] <= (300 if by else 900) / 6


def test_salted_join_matches_left_join(spark, skewed, split_early):
    lookup_df = spark.range(100).selectExpr("id AS grp", "id * 2 AS fact")
    salted_df = salted_left_join(skewed, lookup_df, ["grp"], salt_by="place")
    assert "__salt" in get_physical_plan(salted_df)
    assert to_multiset(salted_df) == to_multiset(skewed.join(lookup_df, "grp", "left"))


def test_detects_thousands_of_hot_groups(spark, split_early, no_broadcasts):
    df = spark.range(50_000).selectExpr(
        "IF(id < 36000, id DIV 12, -(id % 2) * id) AS grp", "id"
    )
    hot_groups = find_hot_groups(df, ["grp"])
    max_salts = (
        hot_groups.salt(df, df.id).groupBy("grp").agg(F.max(SALT_COL).alias("pieces"))
    )
    assert hot_groups.n_groups == max_salts.filter("pieces > 0").count() == 3_000
    assert max_salts.filter("pieces > 5").first().grp == 0
    lookup_df = spark.range(-50_000, 2_000).selectExpr("id AS grp", "id * 2 AS fact")
    assert to_multiset(salted_left_join(df, lookup_df, ["grp"], "id")) == to_multiset(
        df.join(lookup_df, "grp", "left")
    )


def run_compare_copies(spark, records):
    numbered_records = [
        (line_number, *record) for line_number, record in enumerate(records)
    ]
    df = make_df(
        spark, "line int, origin string, code string, text string", numbered_records
    )
    return compare_replicas(df, ExportLayout(("code",), "origin", "line"), "source")


def test_compares_thousands_of_replicas(spark, split_early):
    replicas = [f"copy{i}" for i in range(2_500)]
    replicas_missing_a = {"copy7", "copy2499"}
    records = [("source", code, "true") for code in "abc"]
    records += [
        (replica, "a", "true")
        for replica in replicas
        if replica not in replicas_missing_a
    ]
    records += [
        (replica, "b", "odd" if replica == "copy7" else "common")
        for replica in replicas
    ]
    expected = [(replica, "a", "insert", 2) for replica in replicas_missing_a]
    expected += [
        (replica, "b", "update", 1 if replica == "copy7" else 2_499)
        for replica in replicas
    ]
    expected += [(replica, "c", "insert", 2_500) for replica in replicas]
    assert to_multiset(run_compare_copies(spark, records)) == to_multiset(expected)


def test_empty_source_produces_only_deletes(spark):
    records = [("left", "a", "x"), ("right", "a", "x"), ("right", "b", "y")]
    expected = [
        (origin, code, "delete", 1 + (code == "a")) for origin, code, _ in records
    ]
    assert to_multiset(run_compare_copies(spark, records)) == to_multiset(expected)


def test_heavily_duplicated_rows_are_salted_and_preserved(spark, split_early):
    shared_rows = [("x", None)] * 40 + [("once", 1)]
    new_rows = [(None, 2)] * 30 + [("once", 2)]
    source = make_df(spark, "a string, b int", shared_rows + new_rows).repartition(5)
    target = make_df(
        spark, "b bigint, a string", [(None, "x")] * 25 + [(1, "once")] * 20
    )
    identical_df = rows_identical(source, target)
    assert "__salt" in get_physical_plan(identical_df)
    assert to_multiset(identical_df) == to_multiset(shared_rows)
    assert to_multiset(rows_new_or_changed(source, target)) == to_multiset(new_rows)


@pytest.mark.parametrize(
    ("few_changes", "limit", "joins"),
    [(False, "10MB", [0]), (True, "10MB", [0, 2]), (True, "-1", [0, 2])],
)
def test_comparison_runs_single_pass_or_prefilters_to_changed_keys(
    spark, monkeypatch, no_broadcasts, few_changes, limit, joins
):
    def spy_materialize(df, label):
        plans.append(get_physical_plan(df))
        row_counts.append(df.count())
        return materialize(df, label)

    plans, row_counts = [], []
    monkeypatch.setattr(comparison, "materialize", spy_materialize)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    source = spark.range(0, 1000).selectExpr("id", "id AS amount")
    target = spark.range(1, 1001).selectExpr(
        "IF(id = 555, 0, int(id)) AS AMOUNT", "int(id) AS ID"
    )
    pair = TablePair(
        TableSpec("item", ("id",), few_changes=few_changes), source, target
    )
    result = compare_pairs([pair])["item"]
    assert result.counts == ChangeCounts(identical=998, update=1, insert=1, delete=1)
    assert to_multiset(result.changes) == to_multiset(diff_pair(pair))
    assert (
        row_counts == [1001, 3][: len(joins)]
        and [plan.count("LeftSemi") for plan in plans] == joins
    )
    assert plans[0].count("Exchange") == 1
    assert ("BroadcastHashJoin" in plans[-1]) == (few_changes and limit != "-1")


@pytest.mark.parametrize("bulk", [True, False])
def test_script_text_is_shuffled_once(spark, tmp_path, split_early, bulk):
    spec = TableSpec("item", ("id",))
    style = ScriptStyle(bulk=bulk, batch_size=9)
    databases = (
        make_database("db", (spec, spark.range(start, start + 500)))
        for start in (0, 300)
    )
    result = sync_script(*databases, str(tmp_path), style)
    table_diff = result.tables["item"]
    sorted_df = sort_statement_rows(
        [render_table(table_diff.changes, table_diff.counts, spec, style)]
    )
    assert get_physical_plan(sorted_df).count("Exchange") == 1
    for view in (result.script.lines(), result.script.statements()):
        assert "Exchange" not in get_physical_plan(
            view
        ) and "Sort" not in get_physical_plan(view)


@pytest.mark.parametrize("spread", ["id / 5000", "pow(id / 5000, 9)", "0.5D"])
@pytest.mark.parametrize("run", [1, 30, 2000])
def test_runs_are_numbered_in_order_and_never_span_partitions(
    spark, split_early, spread, run
):
    df = spark.range(5000).repartition(3)
    numbered_rows = add_row_numbers_keeping_runs(
        df,
        "no",
        F.expr(spread),
        ["id"],
        5000,
        lambda n: min(n + (1 - n) % run, 5001),
        run,
    ).collect()
    assert [(row.no, row.id) for row in numbered_rows] == list(
        enumerate(range(5000), start=1)
    )
    assert len({(row.id // run, row[PARTITION_COL]) for row in numbered_rows}) == -(
        -5000 // run
    )


def test_sync_script_handles_hundreds_of_columns(spark, tmp_path):
    def make_wide_database(name: str, last_value: str):
        column_exprs = [f"string(id + {i}) AS c{i}" for i in range(299)]
        df = spark.range(1).selectExpr("id", *column_exprs, f"'{last_value}' AS c299")
        return make_database(
            name, (TableSpec("wide", ("id",)), store(df, f"{tmp_path}/{name}"))
        )

    result = sync_script(
        make_wide_database("live", "new"),
        make_wide_database("copy", "old"),
        f"{tmp_path}/script",
    )
    assert "UPDATE `wide` SET `c299`='new' WHERE `id`=0;" in read_script_text(
        result.path
    )


@pytest.mark.parametrize("partitions", [1, 13])
def test_output_files_follow_seq_no_regardless_of_input_partitioning(
    spark, tmp_path, split_early, partitions
):
    df = spark.range(-50, 450).repartition(partitions)
    order_by_key_hash(df, ["id"]).write.parquet(f"{tmp_path}/out")
    rows_by_file = [
        pq.read_table(path).to_pylist() for path in sorted(tmp_path.glob("out/part-*"))
    ]
    assert len(rows_by_file) >= 8
    actual = [
        (row["seq_no"], row["id"]) for file_rows in rows_by_file for row in file_rows
    ]
    ids_in_hash_order = sorted(
        range(-50, 450), key=lambda key: md5(str(key).encode()).hexdigest()
    )
    assert actual == list(enumerate(ids_in_hash_order, start=1))


def test_exact_sum_avoids_bigint_overflow(spark):
    # Each synthetic value simulates the sum of the hash words of a billion rows.
    words_df = spark.range(8).selectExpr(f"{2**62 + 12345}L AS word")
    assert words_df.agg(exact_sum(words_df.word)).first()[0] == str(8 * (2**62 + 12345))


def run_update_waves(spark, renames):
    df = make_df(spark, "id int, wanted string, held string", renames)
    source_and_target = (
        df.selectExpr("id", f"{column} AS name") for column in ("wanted", "held")
    )
    pair = TablePair(TableSpec("named", ("id",)), *source_and_target)
    return schedule_update_waves(pair, "name").select("key.id", "wave", "blocked")


def test_update_waves_handle_long_chains_and_cycles(spark):
    chain = [(f"c{n + 1}", f"c{n}") for n in range(700)]
    cycle = [(f"r{(n + 1) % 101}", f"r{n}") for n in range(101)]
    chain_into_cycle = [("r5", "t0"), ("t0", "t1")]
    with_nulls = [(None, "x"), ("x", None), ("y", None)]
    renames = [
        (n, *names)
        for n, names in enumerate(chain + cycle + chain_into_cycle + with_nulls)
    ]
    assert to_multiset(run_update_waves(spark, renames)) == to_multiset(
        brute_force.simulate_update_waves(renames)
    )


def test_deep_dependency_graph_converges_in_few_shrinking_iterations(
    spark, monkeypatch
):
    def spy_materialize(df, label):
        materialized_df = materialize(df, label)
        if label == "values":
            value_counts.append(materialized_df.count())
        return materialized_df

    value_counts = []
    monkeypatch.setattr(unique, "materialize", spy_materialize)
    edges = [
        (f"{new}{n + 1}", f"{old}{n}")
        for n in range(200)
        for old in "ab"
        for new in "ab"
    ]
    renames = [(n, *names) for n, names in enumerate(edges)]
    assert to_multiset(run_update_waves(spark, renames)) == to_multiset(
        brute_force.simulate_update_waves(renames)
    )
    # The first iteration only resolves dependencies on names that no row currently holds.
    assert value_counts == [400, 400, 396, 388, 372, 340, 276, 148]


@pytest.mark.parametrize("seed", range(2))
def test_update_waves_handle_duplicate_names(spark, split_early, seed):
    rng = random.Random(seed)
    moves = [(rng.randrange(60), rng.choice([-3, *range(1, 30)])) for _ in range(110)]
    renames = [
        (n, f"n{current + offset}", f"n{current}")
        for n, (current, offset) in enumerate(moves)
    ]
    renames += [(1000 + n, "n50", f"many{n}") for n in range(60)]
    assert to_multiset(run_update_waves(spark, renames)) == to_multiset(
        brute_force.simulate_update_waves(renames)
    )


def test_sketches_stay_accurate_when_tables_exceed_sketch_capacity(spark):
    source = spark.range(0, 900_000).selectExpr("id", "id AS amount")
    target = spark.range(300_000, 1_000_000).selectExpr(
        "id", "IF(id % 3 = 0, -1, id) AS amount"
    )
    sketches = [build_diff_sketch(df, ["id"]) for df in (source, target)]
    assert all(16 * sketch.entries.count() < 2_000_000 for sketch in sketches)
    estimates = tuple(estimate_changes(*sketches).first())
    assert estimates == pytest.approx(
        (900_000, 700_000, 300_000, 200_000, 100_000), abs=8_000
    )

    absent_df = KeyFilter.of(target, ["id"]).certainly_absent(source, ["id"])
    n_absent, max_id = absent_df.selectExpr("count(*)", "max(id)").first()
    assert max_id < 300_000 and n_absent > 0.995 * 300_000


def test_diff_uses_one_join_and_delete_detection_scans_only_keys(spark, tmp_path):
    df = spark.range(10).selectExpr("id", "string(id) AS text")
    source, target = (store(df, f"{tmp_path}/{side}") for side in ("source", "target"))
    plan = get_physical_plan(diff_table(source, target, ["id"]))
    assert plan.count("Exchange") == 2 and "Python" not in plan
    plan = get_physical_plan(rows_to_delete(source, target, ["id"]))
    assert plan.count("ReadSchema: struct<id:bigint>") == 2


@pytest.mark.parametrize(
    ("job", "keys", "n_narrow_scans"),
    [
        (scripts.delete_statements, "nscheduleid:bigint,npersonid:bigint,ntype:int", 2),
        (scripts.insert_statements, "nid:bigint", 1),
    ],
)
def test_deletes_and_inserts_prune_other_side_to_key_columns(
    spark, job, keys, n_narrow_scans
):
    plan = get_physical_plan(job(spark, str(get_data_dir("sf0.001"))))
    assert "LeftAnti" in plan and "FullOuter" not in plan
    assert plan.count(f"ReadSchema: struct<{keys}>") == n_narrow_scans


@pytest.mark.parametrize("candidate_runs", [1024, 3])
def test_key_filters_are_pushed_down_to_second_scan(
    spark, tmp_path, monkeypatch, candidate_runs
):
    monkeypatch.setattr(pruning, "MAX_INTERVALS", 2)
    monkeypatch.setattr(pruning, "_CANDIDATE_RUNS", candidate_runs)
    changed_ids = [-555, -300, 120, 7_000, 7_310]
    ids_df = spark.range(-1000, 9000)
    source = store(ids_df.withColumn("flag", F.lit(False)), f"{tmp_path}/source")
    target = store(
        ids_df.withColumn("flag", ids_df.id.isin(changed_ids)), f"{tmp_path}/target"
    )
    changes = pruning.diff_table_pruned(
        source, target, ["id"], key_range_id("id", 100)
    ).changes
    first_interval_pattern = (
        r"PushedFilters: \[Or\(And\(\w+\(id,(-?\d+)\),\w+\(id,(-?\d+)"
    )
    pushed_intervals = re.findall(first_interval_pattern, get_physical_plan(changes))
    assert [start for start, _ in pushed_intervals] == ["-600"] * 2
    assert candidate_runs == 3 or pushed_intervals[0][1] == "199"
    assert sorted(row.key.id for row in changes.collect()) == changed_ids


def test_tables_bucketed_by_key_are_compared_without_a_shuffle(spark):
    for name in ("bucketed_source", "bucketed_target"):
        df = spark.range(50).withColumn("text", F.lit(name))
        df.write.bucketBy(4, "id").saveAsTable(name)
    source_and_target = (
        spark.table(name) for name in ("bucketed_source", "bucketed_target")
    )
    pair = TablePair(TableSpec("item", ("id",)), *source_and_target)
    for diff_df in (
        diff_pair(pair),
        diff_with_key_validation(pair),
        classify_keys(pair),
    ):
        assert "Exchange" not in get_physical_plan(diff_df)
        assert to_multiset(diff_df.select("op")) == {("update",): 50}
