"""Tests that hot keys are spread across partitions, even with adaptive query execution disabled."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablerecon.llm.components import _with_parents, connected_components
from tablerecon.llm.count_models import (
    _count_events_per_text,
    _compute_score_terms,
    score_texts,
)
from tablerecon.llm.embedding_dedup import cluster_by_cosine_similarity
from tablerecon.llm.jaccard import cluster_by_jaccard_similarity
from tablerecon.llm.language import identify_languages
from tablerecon.llm.language_model import LanguageModel
from tablerecon.llm.sharding import assign_balanced_shards, link_exact_duplicates
from tablerecon.llm.unigram import UnigramModel
from tests.support import to_multiset, make_df

pytestmark = pytest.mark.usefixtures("split_early", "no_broadcasts", "fixed_plans")

# All texts and hosts in this module are synthetic.
PASSAGE = " ".join(f"word{i}" for i in range(60))


@pytest.fixture
def fixed_plans(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.enabled")


def largest_task_share(df):
    partition_sizes = df.groupBy(F.spark_partition_id()).count().collect()
    return max(size for _, size in partition_sizes) / sum(
        size for _, size in partition_sizes
    )


def test_exact_and_near_duplicate_texts_avoid_skew(spark):
    texts = (
        [PASSAGE] * 300 + [f"{PASSAGE} end{n}" for n in range(100)] + ["alone", None]
    )
    clusters_df = cluster_by_jaccard_similarity(
        make_df(spark, "doc_id long, text string", list(enumerate(texts)))
    )
    expected = [(n, 0, 399) for n in range(400)] + [(400, 400, 0), (401, 401, 0)]
    assert to_multiset(
        clusters_df.select("doc_id", "component_id", "n_links")
    ) == to_multiset(expected)
    assert largest_task_share(clusters_df) < 0.35


def test_exact_and_near_duplicate_vectors_avoid_skew(spark):
    angles = [0.0] * 300 + [n / 1000 for n in range(1, 101)] + [2.0]
    rows = [
        (n, 1, [math.cos(angle), math.sin(angle)]) for n, angle in enumerate(angles)
    ]
    schema = "vec_id long, label int, embedding array<double>"
    clusters_df = cluster_by_cosine_similarity(make_df(spark, schema, rows), recall=1.0)
    expected = [(n, 0, 399) for n in range(400)] + [(400, 400, 0)]
    assert to_multiset(
        clusters_df.select("vec_id", "component_id", "n_links")
    ) == to_multiset(expected)
    assert largest_task_share(clusters_df) < 0.35


@pytest.mark.parametrize("hub", [0, 400])
def test_hub_node_in_either_edge_column_avoids_skew(spark, hub):
    star_edges = [(max(n, hub), min(n, hub)) for n in range(401) if n != hub]
    edges_df = make_df(spark, "node long, root long", star_edges)
    assert (
        largest_task_share(
            _with_parents(edges_df).filter("parent != beyond IS NOT FALSE")
        )
        < 0.35
    )
    assert to_multiset(connected_components(edges_df)) == to_multiset(
        [(n, 0) for n in range(1, 401)]
    )


@pytest.mark.parametrize("address", ["big.example", None])
def test_hot_or_null_host_avoids_skew(spark, address):
    train_df = make_df(
        spark, "text string, lang string", [(PASSAGE, "en"), ("zzz qqq", "xx")]
    )
    rows = [
        (n, PASSAGE, address if n < 360 else f"h{n}.shop.example") for n in range(400)
    ]
    docs_df = make_df(spark, "doc_id long, text string, source string", rows)
    result_df = identify_languages(
        docs_df, LanguageModel.fit(train_df), address_column="source"
    )
    assert to_multiset(result_df.select("doc_id", "language")) == to_multiset(
        [(n, "en") for n in range(400)]
    )
    assert largest_task_share(result_df.filter("keep")) < 0.35


def test_sharding_with_hot_text_avoids_skew(spark):
    rows = [(n, PASSAGE if n < 300 else str(n)) for n in range(400)]
    docs_df = make_df(spark, "doc_id long, text string", rows)
    links_df = link_exact_duplicates(docs_df)
    assert to_multiset(links_df) == to_multiset([(n, 0) for n in range(1, 300)])
    assert largest_task_share(links_df) < 0.35
    assignments_df = assign_balanced_shards(docs_df, links_df, 4).select(
        "shard", "slot"
    )
    assert to_multiset(assignments_df) == to_multiset(
        [(shard, slot) for shard in range(4) for slot in range(100)]
    )


def test_duplicate_documents_with_same_id_avoid_skew(spark):
    rows = [(0, PASSAGE, "en", "big.example")] + [
        (7, PASSAGE, "en", "big.example")
    ] * 400
    docs_df = make_df(
        spark, "doc_id long, text string, lang string, source string", rows
    )
    clusters_df = cluster_by_jaccard_similarity(docs_df)
    links_df = link_exact_duplicates(docs_df)
    languages_df = identify_languages(
        docs_df, LanguageModel.fit(docs_df), address_column="source"
    )
    assert to_multiset(clusters_df.select("component_id", "n_links")) == {(0, 400): 401}
    assert to_multiset(links_df) == {(7, 0): 400}
    assert to_multiset(languages_df.select("language")) == {("en",): 401}
    for result_df in (clusters_df, links_df, languages_df.filter("keep")):
        assert largest_task_share(result_df) < 0.35


def test_duplicate_vectors_with_same_id_avoid_skew(spark):
    schema = "vec_id long, label int, embedding array<double>"
    clusters_df = cluster_by_cosine_similarity(
        make_df(spark, schema, [(7, 1, [0.6, 0.8])] * 400)
    )
    assert to_multiset(clusters_df) == {(7, 399, 7, True): 400}
    assert largest_task_share(clusters_df) < 0.35


def test_hot_out_of_vocabulary_word_avoids_skew(spark):
    schema = "doc_id long, text string"
    model = UnigramModel.fit(make_df(spark, schema, [(0, "seen")]))
    scores_df = score_texts(
        make_df(spark, schema, [(n, "new " * n) for n in range(400)]), [model]
    )
    for n, row in zip(range(400), sorted(scores_df.collect()), strict=True):
        expected = n * math.log10(0.5 / 3.5) + math.log10(1.5 / 3.5)
        assert row == pytest.approx((n, n + 1, 1, expected))
    event_counts_df = make_df(
        spark, "serial long, event long, times long", [(n, 5, 2) for n in range(400)]
    )
    assert largest_task_share(_compute_score_terms(event_counts_df, model)) < 0.35


def test_rare_events_are_pre_aggregated_per_text():
    counts_per_text = _count_events_per_text(
        np.array([5, -9, 5, 5, -9]), np.array([4, 0, 1, 0])
    ).to_pylist()
    pairs = [
        [(entry["event"], entry["times"]) for entry in counts]
        for counts in counts_per_text
    ]
    assert pairs == [[(5, 3), (-9, 1)], [], [(-9, 1)], []]
