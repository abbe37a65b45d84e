"""Tests that each stage drops its target rows, leaves the rest unchanged, and handles edge cases."""

import random

import pytest

import corpus_pipeline
from tablerecon.listings.tables import read_table
from tablerecon.sources.scratch import materialize
from tests.llm.made_up_corpus import (
    EDGE_CASE_DOCUMENTS,
    mutate_words,
    read_table_rows,
    with_colliding_columns,
)
from tests.support import to_multiset, make_df

SCHEMA = "doc_id long, text string, lang string, source string"
FILTER_STAGES = [stage for _, stage in corpus_pipeline.STAGES[:-1]]


@pytest.fixture(scope="module")
def clean_texts():
    """Return the texts of 20 distinct, long documents labelled as high quality."""
    high_quality_ids = {
        doc_id
        for doc_id, quality in read_table_rows("labels", "doc_id", "quality")
        if quality
    }
    rows = read_table_rows("documents", "doc_id", "text")
    text_by_prefix = {
        text[:12]: text
        for doc_id, text in rows
        if doc_id in high_quality_ids and len(text) > 3000
    }
    return list(text_by_prefix.values())[:20]


def make_corpus_df(spark, rows: list[tuple]):
    return with_colliding_columns(
        make_df(spark, SCHEMA, [(*row, None, None) for row in rows]).coalesce(3)
    )


@pytest.mark.parametrize("stage", FILTER_STAGES)
def test_stage_drops_target_rows_and_handles_edge_cases(
    spark, corpus, clean_texts, stage
):
    words = clean_texts[0].split()
    # Synthetic corrupted, unknown-language and duplicate texts.
    texts_to_drop = {
        corpus_pipeline.drop_low_quality: ["### ".join(words), "spam " * 400],
        corpus_pipeline.drop_unknown_languages: [
            "Съешь ещё этих булок. " * 9,
            "1 2 3",
            "",
            None,
        ],
        corpus_pipeline.drop_near_duplicates: [
            clean_texts[1],
            " ".join(mutate_words(random.Random(0), words, 4)),
        ],
    }[stage]
    rows = [
        *enumerate(clean_texts),
        *enumerate(texts_to_drop, start=100),
        *EDGE_CASE_DOCUMENTS,
    ]
    docs_df = make_corpus_df(spark, rows)
    filtered = stage(spark, docs_df, corpus)
    assert filtered.dtypes == docs_df.dtypes
    filtered = filtered.collect()
    assert to_multiset(filtered) <= to_multiset(docs_df)
    assert sorted(row.doc_id for row in filtered if row.doc_id in range(1000)) == list(
        range(20)
    )


def test_dedup_keeps_one_row_per_cluster_with_duplicate_or_null_ids(spark, corpus):
    rows = [(5, "a b"), (5, "a b"), (5, "A B"), (None, "a b"), (7, "a b"), (5, "other")]
    rows += [(None, "no id"), (None, "no id"), (8, None), (9, "")]
    deduped_df = corpus_pipeline.drop_near_duplicates(
        spark, make_corpus_df(spark, rows), corpus
    )
    expected = [(5, "a b"), (5, "other"), (None, "no id"), (8, None), (9, "")]
    assert to_multiset(deduped_df.selectExpr("doc_id", "lower(text)")) == to_multiset(
        expected
    )


@pytest.mark.usefixtures("split_early", "no_broadcasts")
def test_heavily_duplicated_rows_are_filtered_consistently(spark, corpus, clean_texts):
    docs_df = make_corpus_df(
        spark, [(1, clean_texts[0]), (1, "1 2 3")] * 30 + [(2, clean_texts[1])]
    )
    known_language_df = materialize(
        corpus_pipeline.drop_unknown_languages(spark, docs_df, corpus), "stage"
    )
    assert known_language_df.dtypes == docs_df.dtypes
    assert to_multiset(known_language_df.select("doc_id", "text")) == {
        (1, clean_texts[0]): 30,
        (2, clean_texts[1]): 1,
    }
    deduped_df = corpus_pipeline.drop_near_duplicates(spark, known_language_df, corpus)
    assert to_multiset(deduped_df.select("doc_id")) == {(1,): 1, (2,): 1}


def test_packs_all_edge_case_rows(spark, corpus):
    pieces_df = corpus_pipeline.pack_sequences(
        spark, make_corpus_df(spark, EDGE_CASE_DOCUMENTS), corpus
    )
    assert to_multiset(pieces_df.filter("start = 0").select("doc_id")) == to_multiset(
        [r[:1] for r in EDGE_CASE_DOCUMENTS]
    )


def test_empty_tables_return_no_pieces(spark, corpus, tmp_path):
    for table_name in ("documents", "labels"):
        read_table(spark, corpus, table_name).limit(0).write.parquet(
            f"{tmp_path}/{table_name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_end_to_end_run_packs_documents_that_pass_all_filters(spark, corpus):
    docs_df, ids_by_stage = read_table(spark, corpus, "documents"), []
    for stage in FILTER_STAGES:
        docs_df = materialize(stage(spark, docs_df, corpus), "stage")
        ids_by_stage.append({row.doc_id for row in docs_df.select("doc_id").collect()})
    labels = read_table_rows("labels", "doc_id", "quality")
    assert sum(
        (doc_id in ids_by_stage[1]) == quality for doc_id, quality in labels
    ) > 0.96 * len(labels)
    assert (
        docs_df.select("text").distinct().count()
        == len(ids_by_stage[2])
        < len(ids_by_stage[1])
    )
    assert {
        row.doc_id for row in corpus_pipeline.run(spark, corpus).collect()
    } == ids_by_stage[2]
