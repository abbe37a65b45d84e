"""Tests that shards stay balanced for any link graph and that few links cross shards."""

import random
import zlib
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from tablerecon.llm import queries
from tablerecon.llm.sharding import (
    RowGroup,
    ShardMove,
    assign_balanced_shards,
    link_exact_duplicates,
    compute_move_quotas,
    allocate_row_groups,
)
from tests.llm.made_up_corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    read_table_rows,
)
from tests.support import to_multiset, make_df, get_physical_plan

SHARDS = st.integers(0, 3)
MOVES = st.builds(ShardMove, SHARDS, SHARDS, st.integers(1, 3)).filter(
    lambda m: m.shard != m.target
)


def assert_balanced_and_contiguous(rows: list, n_shards: int) -> None:
    slots_by_shard = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(n_shards)
    ]
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
    assert sum(map(len, slots_by_shard)) == len(rows)
    assert max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1


@settings(deadline=None, database=None)
@given(st.dictionaries(MOVES, st.integers(0, 9)), st.tuples(*[st.integers(-3, 9)] * 4))
def test_quotas_never_exceed_shard_capacity(requested, free_capacity):
    net_inflow = Counter()
    for move, quota in compute_move_quotas(requested, free_capacity).items():
        assert 0 < quota <= requested[move]
        net_inflow.update({move.target: quota, move.shard: -quota})
    assert all(
        net_inflow[shard] <= max(free, 0) for shard, free in enumerate(free_capacity)
    )


def test_full_shards_swap_rows_and_free_capacity_goes_to_highest_gain():
    requested = {
        ShardMove(0, 1, 1): 5,
        ShardMove(0, 1, 3): 2,
        ShardMove(1, 0, 1): 3,
        ShardMove(2, 1, 2): 4,
    }
    expected = {
        ShardMove(0, 1, 3): 2,
        ShardMove(0, 1, 1): 1,
        ShardMove(1, 0, 1): 3,
        ShardMove(2, 1, 2): 2,
    }
    assert compute_move_quotas(requested, [0, 2, 0]) == expected


def test_unlinked_rows_offset_size_skew_from_linked_group():
    linked = RowGroup(0, 40, 10**9, 1e3)
    large = RowGroup(-1, 40, 10**9, 1e3)
    small = RowGroup(-1, 9, 10**10, 4.0)
    allocation = allocate_row_groups([small, linked, large], [6 * 10**9] * 2)
    assert allocation == {
        (linked, 0): 10**9,
        (large, 1): 10**9,
        (small, 0): 5e9,
        (small, 1): 5e9,
    }


def test_colocates_linked_communities(spark):
    rng = random.Random(3)
    links = [
        (n, n // 12 * 12 + rng.randrange(12)) for n in range(1200) for _ in range(4)
    ]
    docs = spark.range(1500).toDF("doc_id")
    rows = assign_balanced_shards(
        docs, make_df(spark, "a long, b long", links), 6, max_passes=6
    ).collect()
    assert_balanced_and_contiguous(rows, 6)
    shard_by_id = {row.doc_id: row.shard for row in rows}
    assert sum(shard_by_id[a] != shard_by_id[b] for a, b in links) < 0.1 * len(links)


def test_oversized_group_fills_one_shard_and_overflows(spark, no_broadcasts):
    docs = spark.range(3000).selectExpr(
        "id AS doc_id", "IF(id % 3 = 0, 'hot', string(id)) AS text"
    )
    rows = assign_balanced_shards(docs, link_exact_duplicates(docs), 10).collect()
    assert_balanced_and_contiguous(rows, 10)
    assert max(Counter(row.shard for row in rows if row.text == "hot").values()) == 300


def test_preserves_columns_with_edge_case_documents_and_links(spark):
    links = [
        (9001, 9002),
        (9001, 9002),
        (9005, 9004),
        (9003, 9003),
        (None, 9001),
        (-5, 9001),
    ]
    docs = make_documents_df(spark, EDGE_CASE_DOCUMENTS)
    sharded_df = assign_balanced_shards(
        docs, make_df(spark, "a long, b long", links), 60
    )
    assert_balanced_and_contiguous(sharded_df.collect(), 60)
    assert to_multiset(sharded_df.drop("shard", "slot")) == to_multiset(
        docs.drop("shard", "slot")
    )


def test_empty_input_returns_no_rows(spark):
    docs = make_documents_df(spark, [])
    assert assign_balanced_shards(docs, link_exact_duplicates(docs), 4).collect() == []


def test_sharding_job_colocates_exact_duplicates(spark, corpus):
    texts = dict(read_table_rows("documents", "doc_id", "text"))
    sharded_df = queries.shard_documents(spark, corpus)
    assert "Python" not in get_physical_plan(
        sharded_df
    ) and "Arrow" not in get_physical_plan(sharded_df)
    rows = sharded_df.collect()
    shards_by_text = defaultdict(list)
    assert_balanced_and_contiguous(rows, 40)
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        text_bytes = texts[row.doc_id].encode()
        assert (row.size, row.text_crc32, row.law) == (
            len(text_bytes) + 16,
            zlib.crc32(text_bytes),
            "rows",
        )
        shards_by_text[text_bytes].append(row.shard)
    shard_sizes = [
        sum(row.size for row in rows if row.shard == shard) for shard in range(40)
    ]
    assert max(shard_sizes) < 1.15 * min(shard_sizes)
    is_colocated = [
        len(set(shards)) == 1 for shards in shards_by_text.values() if len(shards) > 1
    ]
    assert sum(is_colocated) >= 0.9 * len(is_colocated) > 0
