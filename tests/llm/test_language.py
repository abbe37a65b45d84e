"""Tests language identification from text, with markup and URL hints resolving ambiguous cases."""

import pytest
from pyspark.sql import functions as F

from tablerecon.listings.tables import read_table
from tablerecon.llm import queries
from tablerecon.llm.language import (
    extract_declared_language,
    identify_languages,
    extract_page_text,
)
from tablerecon.llm.language_model import LanguageModel
from tests.llm.made_up_corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    read_table_rows,
    with_colliding_columns,
)
from tests.support import to_multiset, make_df

# Two synthetic languages that share one word. All URLs below are synthetic too.
GERMAN = "schung keit pfalz " * 4
FRENCH = "eaux ment quoil " * 4
EITHER = "taxi"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (GERMAN + EITHER, "de"),
        (FRENCH + EITHER, "fr"),
        (GERMAN, None),
        (None, "fr"),
    ]
    return LanguageModel.fit(
        with_colliding_columns(make_df(spark, "text string, lang string", rows))
    )


def test_each_hint_type_resolves_ambiguous_text(spark, model, no_broadcasts):
    context_rows = [("", GERMAN, "http://a.north.example/", "de")] * 30
    context_rows += [("", FRENCH, "http://a.south.example/", "fr")] * 30
    context_rows += [("", GERMAN, f"http://site{i}.test", None) for i in range(30)]
    context_rows += [("", FRENCH, "feed", None)] * 30
    cases = [
        ("de: host", EITHER, "HTTPS://user@A.North.example.:8080/x?y", None),
        ("fr: host", EITHER, "a.south.example/page", None),
        ("de: domain", EITHER, "http://new.north.example", None),
        ("fr: domain", EITHER, "http://new.south.example", None),
        ("de: learned suffix", EITHER, "http://new.test", None),
        ("de: country", EITHER, "http://example.at", None),
        ("fr: country", EITHER, "http://example.fr", None),
        ("fr: source", EITHER, "feed", None),
        ("de: declared", EITHER, None, "DE-at"),
        ("fr: declared", EITHER, None, "fr"),
        ("fr: text against all hints", FRENCH, "http://a.north.example/", "de"),
        ("und: other script", "Съешь ещё этих мягких булок", "feed", "fr"),
    ]
    docs_df = make_df(
        spark,
        "doc_id string, text string, url string, tag string",
        context_rows + cases,
    )
    result_df = identify_languages(
        docs_df, model, address_column="url", declared_column="tag"
    )
    rows = result_df.filter("doc_id != ''").collect()
    assert len(rows) == len(cases)
    for row in rows:
        assert row.doc_id.startswith(f"{row.language}:") and row.confidence > 0.7, row
        assert row.keep == (row.language != "und")


def test_handles_edge_case_rows(spark, model):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (1, GERMAN * 10_000),
        (2, FRENCH),
        (2, FRENCH),
        (3, "12 + 34"),
    ]
    result_rows = identify_languages(make_documents_df(spark, rows), model).collect()
    assert to_multiset([row[:1] for row in result_rows]) == to_multiset(
        [row[:1] for row in rows]
    )
    assert all(0 < row.confidence <= 1 for row in result_rows)
    predictions = {(row.doc_id, row.text_language, row.keep) for row in result_rows}
    assert predictions >= {(doc_id, "und", False) for doc_id in (3, 9001, 9002, 9003)}
    assert predictions >= {(1, "de", True), (2, "fr", True)}


def test_empty_model_rejects_only_texts_without_letters(spark, model):
    empty_model = LanguageModel.fit(make_df(spark, "text string, lang string", []))
    result_df = identify_languages(
        make_documents_df(spark, [(1, "word"), (2, None)]), empty_model
    )
    assert to_multiset(result_df) == to_multiset(
        [(1, "und", 1.0, "und", True), (2, "und", 1.0, "und", False)]
    )
    assert identify_languages(make_documents_df(spark, []), model).collect() == []


def test_extracts_text_and_declared_language_from_html(spark):
    expected_by_page = {
        "<HTML class=x LANG='de-AT'><script>a='</p>'</script>Hallo<!-- ad -->": (
            "Hallo",
            "de",
        ),
        '<meta content="fr" http-equiv="Content-Language"><nav>Home</nav>Oui&nbsp;': (
            "Oui",
            "fr",
        ),
        '<html><p lang="es">1 < 2</p><style>never closed': ("1 < 2", None),
        None: (None, None),
    }
    html = F.col("html")
    pages_df = make_df(spark, "html string", [(page,) for page in expected_by_page])
    result_df = pages_df.select(
        F.trim(extract_page_text(html)), extract_declared_language(html)
    )
    assert to_multiset(result_df) == to_multiset(list(expected_by_page.values()))


def test_accuracy_on_held_out_documents(spark, corpus):
    docs_df = read_table(spark, corpus, "documents")
    model = LanguageModel.fit(
        docs_df.filter(~queries.in_fold(0)), examples_per_language=60
    )
    result_df = identify_languages(
        docs_df.filter(queries.in_fold(0)), model, address_column="source"
    )
    labels = dict(read_table_rows("documents", "doc_id", "lang"))
    is_correct = [
        row.language == labels[row.doc_id] and row.keep for row in result_df.collect()
    ]
    assert len(is_correct) > 150 and sum(is_correct) >= 0.98 * len(is_correct)


def test_job_covers_all_pages_and_documents(spark, corpus):
    labels = {
        (doc_id, None): lang
        for doc_id, lang in read_table_rows("documents", "doc_id", "lang")
    }
    for page_id, url in read_table_rows("pages", "page_id", "url"):
        labels[None, page_id] = url.split("/")[3]
    rows = queries.corpus_languages(spark, corpus).collect()
    assert to_multiset([row[:2] for row in rows]) == to_multiset(list(labels))
    assert sum(row.language == labels[row[:2]] for row in rows) >= 0.98 * len(rows)
