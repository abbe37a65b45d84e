"""Tests that the multi-index has no false positives and high recall compared to brute force."""

import math

import numpy as np

from tablerecon.llm import embedding_dedup, queries
from tablerecon.llm.embedding_dedup import cluster_by_cosine_similarity
from tablerecon.llm.multi_index import MultiIndex, normalize_rows
from tests.llm.brute_force import brute_force_components
from tests.llm.made_up_corpus import read_table_rows, with_colliding_columns
from tests.support import to_multiset, make_df

SCHEMA = "vec_id long, embedding array<double>, label int"


def make_vectors_with_cosines(
    rng, vectors: np.ndarray, cosines: np.ndarray
) -> np.ndarray:
    """Generate a neighbour for each unit vector with exactly the given cosine similarity."""
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = normalize_rows(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines**2)[:, None] * orthogonal


def expected_clusters(rows: list[tuple]) -> list[tuple]:
    ids, vectors, labels = zip(*rows)
    vectors = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (vectors @ vectors.T >= 0.93) & np.equal.outer(labels, labels)
    ).tolist()
    components = brute_force_components(ids, lambda i, j: adjacency[i][j])
    return [
        (vec_id, n_links, component_id, vec_id == component_id)
        for vec_id, (component_id, n_links) in zip(ids, components)
    ]


def test_nearest_cells_are_ordered_by_distance():
    rng = np.random.default_rng(0)
    vectors = normalize_rows(rng.standard_normal((200, 9)))
    index = MultiIndex.fit(vectors, 6, rng)
    centroids = np.array(
        [[*front, *back] for front in index.front for back in index.back]
    )
    cells_by_distance = np.argsort(np.linalg.norm(vectors[:, None] - centroids, axis=2))
    for n_probes in (1, 4, 36):
        assert (
            index.nearest_cells(vectors, n_probes) == cells_by_distance[:, :n_probes]
        ).all()


def test_recall_of_pairs_just_above_threshold(spark):
    rng = np.random.default_rng(1)
    base_vectors = normalize_rows(rng.standard_normal((3000, 64)))
    cosines = np.concatenate(
        [rng.uniform(0.9301, 0.94, 2000), rng.uniform(0.92, 0.9299, 1000)]
    )
    vectors = np.concatenate(
        [base_vectors, 7 * make_vectors_with_cosines(rng, base_vectors, cosines)]
    )
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())]
    duplicates = (
        cluster_by_cosine_similarity(make_df(spark, SCHEMA, rows))
        .filter("NOT kept")
        .collect()
    )
    unit_vectors = normalize_rows(vectors)
    expected_pairs = set(
        zip(*np.nonzero(np.triu(unit_vectors @ unit_vectors.T >= 0.93, 1)))
    )
    actual_pairs = {(row.component_id, row.vec_id) for row in duplicates}
    assert actual_pairs <= expected_pairs and len(actual_pairs) >= 0.98 * len(
        expected_pairs
    )
    assert {row.n_links for row in duplicates} == {1}


def test_counts_each_link_once_in_skewed_cell(spark, monkeypatch, no_broadcasts):
    monkeypatch.setattr(embedding_dedup, "TILE_RESIDENTS", 60)
    monkeypatch.setattr(embedding_dedup, "TILE_VISITORS", 150)
    rng = np.random.default_rng(2)
    random_vectors = normalize_rows(rng.standard_normal((600, 32)))
    dense_cluster = make_vectors_with_cosines(
        rng, np.repeat(random_vectors[:1], 300, axis=0), rng.uniform(0.985, 1, 300)
    )
    vectors = np.concatenate(
        [random_vectors, dense_cluster, dense_cluster[:40]]
    ).tolist()
    rows = [
        (vec_id, vector, int(vec_id % 7 == 0)) for vec_id, vector in enumerate(vectors)
    ]
    assert to_multiset(
        cluster_by_cosine_similarity(make_df(spark, SCHEMA, rows))
    ) == to_multiset(expected_clusters(rows))


def test_handles_edge_case_vectors_and_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ] * 2
    unlinked_rows = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)
    ]
    unlinked_rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0], 2),
        (23, [1.0], 1),
    ]
    linked_rows = [
        (30, [1e300, 0.0], 1),
        (30, [1e300, 0.0], 1),
        (31, [1e-300, 1e-301], 1),
    ]
    linked_rows += [
        (None, [2.0, 0.1], 1),
        (40, [0.0, 0.0, 1.0], 1),
        (41, [0.0, 0.0, 2.0], 1),
    ]
    result_df = cluster_by_cosine_similarity(
        with_colliding_columns(make_df(spark, SCHEMA, unlinked_rows + linked_rows))
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id, *_ in unlinked_rows] + [
        (30, 3, 30, True)
    ] * 2
    expected += [
        (31, 3, 30, False),
        (None, 3, 30, False),
        (40, 1, 40, True),
        (41, 1, 40, False),
    ]
    assert to_multiset(result_df) == to_multiset(expected)


def test_empty_input_returns_no_rows(spark):
    assert cluster_by_cosine_similarity(make_df(spark, SCHEMA, [])).collect() == []


def test_job_matches_brute_force(spark, corpus):
    expected = expected_clusters(
        read_table_rows("embeddings", "vec_id", "embedding", "label")
    )
    assert to_multiset(queries.embedding_duplicates(spark, corpus)) == to_multiset(
        expected
    )
