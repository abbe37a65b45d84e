"""Tests for the quality rule ensemble: sparsity, optimality and accuracy on held-out documents."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablerecon.llm import queries
from tablerecon.llm.frames import utf8_bytes_or_empty
from tablerecon.llm.quality import (
    STATISTICS,
    fit_quality_rules,
    score_quality,
    text_statistics,
)
from tablerecon.llm.rule_ensemble import RuleEnsemble, fit_lasso_logistic
from tests.llm.made_up_corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    read_table_rows,
    with_colliding_columns,
)
from tests.support import to_multiset, make_df, get_physical_plan

LABEL_SCHEMA = "doc_id long, quality int"


def test_text_statistics_match_hand_computed_values(spark):
    docs = make_documents_df(
        spark, [(1, "Go go é\n\n12345 #.\n12345 #."), (2, None)]
    ).sort("doc_id")
    text_stats, null_stats = (
        row[0]
        for row in docs.select(text_statistics(utf8_bytes_or_empty("text"))).collect()
    )
    byte_fractions = [count / 27 for count in (0, 2, 3, 1, 10, 2, 2, 4, 3)]
    per_word_ratios = [count / 7 for count in (20, 5, 4, 1, 1)]
    assert text_stats == pytest.approx(
        (*byte_fractions, 7, *per_word_ratios, 7 / 3, 1 / 3)
    )
    assert null_stats == (0,) * len(STATISTICS)


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(0)
    design_matrix = rng.random((2000, 40)) < 0.3
    labels = (
        rng.random(2000) < 0.1 + 0.5 * design_matrix[:, 0] + 0.3 * design_matrix[:, 1]
    ).astype(float)
    intercept, weights = fit_lasso_logistic(design_matrix, labels, penalty=0.02)
    residuals = 1 / (1 + np.exp(-intercept - design_matrix @ weights)) - labels
    gradient = design_matrix.T @ residuals / len(labels)
    assert np.flatnonzero(weights).tolist() == [0, 1] and abs(residuals.mean()) < 1e-4
    assert (
        gradient[:2] == pytest.approx([-0.02, -0.02], abs=1e-4)
        and max(abs(gradient[2:])) <= 0.02
    )


def test_learns_conjunction_and_compiles_to_native_expression(spark):
    features = np.random.default_rng(1).random((4000, 6))
    labels = ((features[:, 0] > 0.4) & (features[:, 1] <= 0.7)).astype(float)
    model = RuleEnsemble.fit(
        dict(zip("abcdef", features[:3000].T)), labels[:3000], penalty=0.01
    )
    assert len(model.rules) <= 5 and " and " in str(model)
    assert {condition.feature for condition in model.rules[0][0]} == {"a", "b"}
    held_out_df = make_df(
        spark,
        ", ".join(f"{name} double" for name in "abcdef"),
        features[3000:].tolist(),
    )
    scores = held_out_df.select(model.probability(F.struct("*")))
    assert "Python" not in get_physical_plan(scores)
    assert np.mean((np.ravel(scores.collect()) > 0.5) == labels[3000:]) > 0.99


def test_handles_edge_case_documents_and_labels(spark):
    # Synthetic prose and deliberately corrupted text.
    good_docs = [(n, f"A plain sentence about item {'x' * n}.") for n in range(30)]
    bad_docs = [(100 + n, "BUY!!! $$$ " * (n + 1)) for n in range(30)]
    labels = [(doc_id, int(doc_id < 100)) for doc_id, _ in good_docs + bad_docs]
    labels += [
        (0, 1),
        (None, 0),
        (1, None),
        (2, 7),
        (777, 0),
        (9001, 0),
        (9005, 0),
        (9005, 1),
    ]
    docs = make_documents_df(spark, good_docs + bad_docs + EDGE_CASE_DOCUMENTS)
    model = fit_quality_rules(
        docs,
        with_colliding_columns(make_df(spark, LABEL_SCHEMA, labels)),
        max_examples=50,
    )
    scored_df = score_quality(docs, model)
    assert "Exchange" not in get_physical_plan(scored_df)
    assert to_multiset(scored_df.drop("score", "predicted")) == to_multiset(
        docs.drop("score", "predicted")
    )
    rows_by_id = {row.doc_id: row for row in scored_df.collect()}
    assert all(
        0 < row.score < 1 and row.predicted == (row.score >= 0.3)
        for row in rows_by_id.values()
    )
    assert [rows_by_id[doc_id].predicted for doc_id, _ in good_docs + bad_docs] == [
        1
    ] * 30 + [0] * 30
    assert rows_by_id[9001].score == rows_by_id[9002].score


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([1], 0.75), ([0, 1], 0.5)])
def test_scores_fall_back_to_prior_without_training_signal(spark, labels, score):
    docs = make_documents_df(spark, [(1, "text"), (2, None)])
    model = fit_quality_rules(
        docs, make_df(spark, LABEL_SCHEMA, [(1, label) for label in labels])
    )
    assert [row.score for row in score_quality(docs, model).collect()] == pytest.approx(
        [score] * 2
    )
    assert score_quality(make_documents_df(spark, []), model).collect() == []


def test_quality_job_is_accurate_on_held_out_fold(spark, corpus):
    labels_by_id = dict(read_table_rows("labels", "doc_id", "quality"))
    rows = queries.quality_scores(spark, corpus).collect()
    assert to_multiset([row[:1] for row in rows]) == to_multiset(
        read_table_rows("documents", "doc_id")
    )
    eval_rows = [row for row in rows if row.held_out and row.doc_id in labels_by_id]
    n_correct = sum(row.predicted == labels_by_id[row.doc_id] for row in eval_rows)
    assert len(eval_rows) > 50 and n_correct >= 0.95 * len(eval_rows)
