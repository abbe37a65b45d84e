"""Tests that the Jaccard similarity join finds exactly the same links as brute force."""

import random
from fractions import Fraction

import pytest

from tablerecon.llm import jaccard, queries, queries_sql, shingle_sets
from tablerecon.llm.components import connected_components
from tablerecon.llm.jaccard import cluster_by_jaccard_similarity
from tests.llm.brute_force import brute_force_components, word_shingles
from tests.llm.made_up_corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    mutate_words,
    random_words,
)
from tests.support import (
    Listings,
    assert_matches_sql,
    to_multiset,
    get_data_dir,
    make_df,
)


def make_near_duplicate_texts(seed: int) -> list[tuple]:
    """Generate near-duplicates around the threshold, an edit chain, and texts sharing a passage."""
    rng, texts = random.Random(seed), []
    for n_words, n_copies in [(8, 12), (30, 25), (90, 130), (200, 20)]:
        base = random_words(rng, n_words)
        texts += [mutate_words(rng, base, rng.randrange(5)) for _ in range(n_copies)]
    chain = random_words(rng, 120)
    texts += [chain := mutate_words(rng, chain, 1) for _ in range(40)]
    passage = random_words(rng, 60)
    texts += [passage + random_words(rng, rng.randrange(30)) for _ in range(60)]
    texts += [random_words(rng, rng.randrange(1, 12), vocabulary=3) for _ in range(60)]
    rng.shuffle(texts)
    return [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]


def expected_clusters(rows: list[tuple], n_words: int, threshold: str) -> list[tuple]:
    ids = [row[0] for row in rows]
    shingles = [word_shingles(row[1], n_words) for row in rows]

    def is_linked(i: int, j: int) -> bool:
        intersection_size = len(shingles[i] & shingles[j])
        union_size = len(shingles[i]) + len(shingles[j]) - intersection_size
        return (
            intersection_size > 0
            and intersection_size >= Fraction(threshold) * union_size
        )

    return [
        (doc_id, len(s), *component)
        for doc_id, s, component in zip(
            ids, shingles, brute_force_components(ids, is_linked)
        )
    ]


@pytest.mark.parametrize(
    ("n_words", "threshold"), [(4, "0.85"), (5, "0.8"), (1, "0.5")]
)
def test_links_match_brute_force(spark, monkeypatch, no_broadcasts, n_words, threshold):
    monkeypatch.setattr(jaccard, "MAX_PART_SETS", 24)
    monkeypatch.setattr(shingle_sets, "BLOCK_BYTES", 50_000)
    rows = [
        *make_near_duplicate_texts(n_words),
        *EDGE_CASE_DOCUMENTS,
        (9999, LONG_TEXT + " and one more word"),
    ]
    result_df = cluster_by_jaccard_similarity(
        make_documents_df(spark, rows), n_words, float(threshold)
    )
    assert to_multiset(result_df.drop("kept")) == to_multiset(
        expected_clusters(rows, n_words, threshold)
    )


def test_threshold_is_inclusive_lower_bound(spark):
    words = [f"w{i}" for i in range(20)]
    texts = [
        words,
        words[:17],
        [f"x{word}" for word in words],
        [f"x{word}" for word in words[:16]],
    ]
    docs_df = make_documents_df(
        spark, [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]
    )
    result_df = cluster_by_jaccard_similarity(docs_df, n_words=1, threshold=0.85)
    assert to_multiset(result_df) == to_multiset(
        [
            (0, 20, 0, 1, True),
            (1, 17, 0, 1, False),
            (2, 20, 2, 0, True),
            (3, 16, 3, 0, True),
        ]
    )


def test_handles_hot_text_in_one_third_of_rows(spark):
    docs_df = spark.range(30_000).selectExpr(
        "id AS doc_id", "IF(id % 3 = 1, 'hot', string(id)) text"
    )
    clusters_df = (
        cluster_by_jaccard_similarity(docs_df)
        .filter("n_links > 0")
        .groupBy("component_id", "n_links")
        .count()
    )
    assert to_multiset(clusters_df) == to_multiset([(1, 9_999, 10_000)])


def test_pages_sharing_a_passage_are_compared_only_to_the_passage(spark, monkeypatch):
    def tiles_spy(*dfs):
        row_counts.append(original_tiles(*dfs).count())
        return original_tiles(*dfs)

    original_tiles, row_counts = jaccard._tiles, []
    monkeypatch.setattr(jaccard, "_tiles", tiles_spy)
    passage = " ".join(f"w{i}" for i in range(18))
    pages = [(doc_id, f"{passage} a{doc_id} b{doc_id}") for doc_id in range(1, 20_000)]
    result_df = cluster_by_jaccard_similarity(
        make_documents_df(spark, [(0, passage), *pages]), 1, 0.85
    )
    assert to_multiset(result_df.select("component_id", "n_links")) == {
        (0, 19_999): 1,
        (0, 1): 19_999,
    }
    assert row_counts[0] < 20_100


def test_duplicate_rows_with_same_id_are_spread_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(shingle_sets, "BLOCK_BYTES", 10_000)
    docs_df = spark.range(9_000).selectExpr("7L AS id", "'the same row again' AS text")
    blocks_df, _ = shingle_sets._assign_blocks(docs_df)
    assert max(size for _, size in blocks_df.groupBy("block").count().collect()) < 1_000
    assert to_multiset(cluster_by_jaccard_similarity(docs_df, id_column="id")) == {
        (7, 1, 7, 8_999, True): 9_000
    }


def test_empty_input_returns_no_rows(spark):
    assert cluster_by_jaccard_similarity(make_documents_df(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, corpus):
    tables = Listings.open(get_data_dir("sf0.01"))
    result_df = queries.near_duplicate_documents(spark, corpus)
    assert_matches_sql(result_df, tables.duckdb, queries_sql.NEAR_DUPLICATE_CLUSTERS)


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((5000, leaf) for leaf in range(1000, 1200)),
        (7000, 7000),
    ]
    result_df = connected_components(make_df(spark, "one long, other long", edges))
    expected_star = [(node, 1000) for node in [*range(1001, 1200), 5000]]
    assert to_multiset(result_df) == to_multiset(
        [*((node, 0) for node in range(1, 300)), *expected_star]
    )
