"""Tests that the distributed language models match sequential reference implementations."""

import math
from collections import Counter

import pytest

from tablerecon.llm import count_models, queries
from tablerecon.llm.count_models import score_texts
from tablerecon.llm.ppm import BOUNDARY_SYMBOL, N_SYMBOLS, PpmModel
from tablerecon.llm.unigram import UnigramModel
from tests.llm.brute_force import ReferencePPM, split_words
from tests.llm.made_up_corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    read_table_rows,
)
from tests.support import make_df


def expected_unigram_stats(
    counts: Counter, n_train_tokens: int, text: str | None
) -> tuple:
    token_counts = [counts[token] for token in [*split_words(text), None]]
    total = n_train_tokens + 0.5 * (len(counts) + 1)
    return (
        len(token_counts),
        sum(map(bool, token_counts)),
        sum(math.log10((n + 0.5) / total) for n in token_counts),
    )


def sort_rows(rows: list) -> list:
    return sorted(rows, key=lambda row: (str(row[0]), row[-1]))


@pytest.mark.parametrize(("order", "head_events"), [(4, 2**20), (4, 50), (1, 0)])
def test_scores_match_reference_models(
    spark, monkeypatch, no_broadcasts, order, head_events
):
    monkeypatch.setattr(count_models, "HEAD_EVENTS", head_events)
    rows = (
        read_table_rows("documents", "doc_id", "text", scale="sf0.001")[:30]
        + EDGE_CASE_DOCUMENTS
    )
    train_df = make_documents_df(spark, rows[::2])
    models = [UnigramModel.fit(train_df), PpmModel.fit(train_df, order)]
    actual = score_texts(make_documents_df(spark, rows), models).collect()

    reference_ppm = ReferencePPM([text for _, text in rows[::2]], order)
    counts = Counter(
        token for _, text in rows[::2] for token in [*split_words(text), None]
    )
    expected = [
        (
            doc_id,
            *expected_unigram_stats(counts, counts.total(), text),
            reference_ppm.score(text),
        )
        for doc_id, text in rows
    ]
    for actual_row, expected_row in zip(
        sort_rows(actual), sort_rows(expected), strict=True
    ):
        assert actual_row[:3] == expected_row[:3] and actual_row[3:] == pytest.approx(
            expected_row[3:], rel=1e-9
        )


def test_ppm_escape_and_exclusion_match_hand_computed_score(spark):
    model = PpmModel.fit(make_documents_df(spark, [(1, "aab")]), order=1)
    # "b" escapes the start context, which only saw "a" (1/2). With "a" excluded, order 0 counts "b",
    # the end symbol and two escapes (1/4). Context "b" counts one end symbol and one escape (1/2).
    (row,) = score_texts(make_documents_df(spark, [(2, "b")]), [model]).collect()
    assert row.score == pytest.approx(math.log10(1 / 2 * 1 / 4 * 1 / 2))


def test_ppm_probabilities_sum_to_one_per_context(spark):
    model = PpmModel.fit(
        make_documents_df(spark, [(1, "abracadabra"), (2, "abrupt"), (3, "")])
    )
    contexts = [b"abra", b"xbra", b"xxxa", b"xxxx", [BOUNDARY_SYMBOL] * 4]
    packed_contexts = [
        sum(byte << 9 * (4 - i) for i, byte in enumerate(context))
        for context in contexts
    ]
    events = [
        (packed + symbol,) for packed in packed_contexts for symbol in range(N_SYMBOLS)
    ]
    totals = Counter()
    for event, score in model.values_of(make_df(spark, "event long", events)).collect():
        totals[event >> 9] += 10**score
    assert list(totals.values()) == pytest.approx([1] * len(contexts))


def test_untrained_models_are_uniform_and_empty_input_returns_no_rows(spark):
    empty_df = make_documents_df(spark, [])
    models = [UnigramModel.fit(empty_df), PpmModel.fit(empty_df)]
    (row,) = score_texts(make_documents_df(spark, [(1, "ab")]), models).collect()
    assert row == pytest.approx((1, 2, 0, 0, -3 * math.log10(N_SYMBOLS)))
    assert score_texts(empty_df, models).collect() == []


def test_scoring_job_trains_on_four_folds(spark, corpus):
    texts = dict(read_table_rows("documents", "doc_id", "text"))
    rows = queries.language_model_scores(spark, corpus).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    train_texts = [texts[row.doc_id] for row in rows if not row.held_out]
    counts = Counter(
        token for text in train_texts for token in [*split_words(text), None]
    )
    n_train_tokens = counts.total()
    assert 0.7 < len(train_texts) / len(rows) < 0.9
    for row in rows:
        actual = (row.train_tokens, row.n_tokens, row.n_known, row.base_score)
        expected = (
            n_train_tokens,
            *expected_unigram_stats(counts, n_train_tokens, texts[row.doc_id]),
        )
        assert actual == pytest.approx(expected, rel=1e-9)
    held_out = [row for row in rows if row.held_out]
    n_bytes = sum(len(texts[row.doc_id].encode()) for row in held_out)
    assert sum(row.code_bits for row in held_out) < 3 * n_bytes
