"""Language identification that combines evidence from a document's text, markup and URL.

    P(language | all)  ~  P(text | language) * P(declared | language) * P(language | host)

Priors are smoothed hierarchically: host towards domain, domain towards top-level domain (TLD), and
TLD towards the corpus. The priors and the reliability of language declarations are estimated from
grouped sums of the documents' text-only posteriors.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablerecon.functions.columns import column_at, constant_array
from tablerecon.llm.frames import (
    utf8_bytes_or_empty,
    evaluate_once,
    stored,
    materialize_with_row_id,
    text_or_empty,
)
from tablerecon.llm.language_model import LanguageModel
from tablerecon.operators.skew import (
    find_hot_groups,
    exceeds_skew_threshold,
    salted_join,
    salted_left_join,
)

UNDETERMINED = "und"

# Pseudo-count, in documents, that each level of the hierarchy gives to its parent's prior.
PRIOR_STRENGTH = 8.0

# Uniform mass added to each prior, so that even a huge host cannot override an unambiguous text.
PRIOR_FLOOR = 0.01

# Prior probability that a hint (TLD or declaration) is correct, before corpus counts update it.
TLD_HINT_WEIGHT = 0.8

# Country-code TLDs with one dominant language.
TLDS_BY_LANGUAGE = {
    "de": ("at", "de", "li"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr", "mc"),
    "it": ("it",),
    "ja": ("jp",),
    "ko": ("kr",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "zh": ("cn", "tw"),
}

_HOST_PATTERN = (
    r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*[^/?#:\s.])"
)
_DOMAIN_PATTERN = r"(?:^|\.)([^.]*\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]*))$"
_TLD_PATTERN = r"\.([^.]*)$"
_BOILERPLATE_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)|<(script|style|nav|aside|footer)\b.*?(?:</\1\s*>|\z)"
)
_LANGUAGE_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]+)""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([a-z]+)""",
)


def extract_page_text(html: Column) -> Column:
    """Extract a page's text, stripping tags, character references, scripts and navigation."""
    return F.regexp_replace(
        F.regexp_replace(html, _BOILERPLATE_PATTERN, " "), r"<[^<>]*>|&#?\w+;", " "
    )


def extract_declared_language(html: Column) -> Column:
    """Return the language declared in a page's root element or meta tag, or null if absent."""
    matches = (
        F.nullif(F.regexp_extract(html, pattern, 1), F.lit(""))
        for pattern in _LANGUAGE_DECLARATION_PATTERNS
    )
    return F.coalesce(*matches)


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    min_confidence: float = 0.5,
    id_column: str = "doc_id",
    text_column: str = "text",
    address_column: str | None = None,
    declared_column: str | None = None,
) -> DataFrame:
    """Return the id, ``language``, ``confidence``, ``text_language`` and ``keep`` for each row.

    ``language`` is the class with the highest posterior, or ``und`` if the text fits none of the
    model's languages, and ``confidence`` is that posterior. ``text_language`` is the prediction
    from the text alone. ``keep`` is true if the document contains letters and has a known language
    with at least ``min_confidence``. A model with no languages keeps every document with letters.

    The address is a URL or any source name, and the declaration is a language tag such as
    ``de-AT``. Null, empty or unknown values contribute no evidence, and neither does a null or
    empty text. Ties go to the language that sorts first. Duplicate rows and null ids are treated
    like any other row, other columns are ignored, and empty input yields empty output.
    """
    class_names = constant_array([*model.languages, UNDETERMINED], "string")
    language_tags = constant_array((name.lower() for name in model.languages), "string")
    address, declared = (
        F.lower(text_or_empty(name)) if name else F.lit("")
        for name in (address_column, declared_column)
    )
    evidence = docs.select(
        column_at(id_column).alias("id"),
        F.regexp_extract(address, _HOST_PATTERN, 1).alias("host"),
        F.array_position(language_tags, F.regexp_extract(declared, "[a-z]+", 0)).alias(
            "declared"
        ),
        model.evidence(docs.sparkSession, utf8_bytes_or_empty(text_column)).alias(
            "text"
        ),
    )
    log_likelihoods = F.col("text.log_likelihoods")
    likelihoods = evaluate_once(
        F.array_max(log_likelihoods),
        lambda max_log: F.transform(log_likelihoods, lambda x: F.exp(x - max_log)),
    )
    evidence = evidence.select(
        "id",
        "host",
        "declared",
        "text.n_trigrams",
        _shares(likelihoods).alias("by_text"),
    )
    has_letters = F.col("n_trigrams") > 0
    votes = F.transform(
        F.array_append("by_text", 1.0), lambda n: n * has_letters.cast("int")
    )
    evidence = materialize_with_row_id(evidence, "language-evidence").withColumn(
        "votes", votes
    )

    n_classes = len(model.languages) + 1
    votes_by_declaration = np.zeros((n_classes, n_classes))
    for declaration, totals in _sum_votes(evidence, "declared", n_classes).collect():
        votes_by_declaration[declaration] = totals[:n_classes]
    declared_likelihoods = constant_array(
        _declaration_likelihoods(votes_by_declaration).tolist(), "array<double>"
    )
    scored_df = _with_priors(
        evidence, model.languages, votes_by_declaration.sum(axis=0)
    )
    joint = _multiply_elementwise(
        _multiply_elementwise(F.col("by_text"), F.col("prior")),
        declared_likelihoods[F.col("declared")],
    )
    scored_df = scored_df.withColumn("posterior", _shares(joint))

    def predict_language(probs_column: str) -> Column:
        return F.element_at(
            class_names,
            F.array_position(probs_column, F.array_max(probs_column)).cast("int"),
        )

    confidence = F.array_max("posterior")
    is_known = (predict_language("posterior") != UNDETERMINED) & (
        confidence >= min_confidence
    )
    return scored_df.select(
        F.col("id").alias(id_column),
        predict_language("posterior").alias("language"),
        confidence.alias("confidence"),
        F.when(has_letters, predict_language("by_text"))
        .otherwise(UNDETERMINED)
        .alias("text_language"),
        (has_letters & (is_known | F.lit(not model.languages))).alias("keep"),
    )


def _declaration_likelihoods(votes: np.ndarray) -> np.ndarray:
    """Estimate P(declaration | language) from votes. Row 0 (no declaration) is uninformative."""
    n_languages = len(votes) - 1
    prior = TLD_HINT_WEIGHT * np.eye(n_languages, len(votes)) + (
        1 - TLD_HINT_WEIGHT
    ) / len(votes)
    smoothed = votes[1:] + PRIOR_STRENGTH * prior
    likelihoods = smoothed / smoothed.sum(axis=0)
    return np.vstack([np.ones(len(votes)), likelihoods + PRIOR_FLOOR / len(votes)])


def _with_priors(
    evidence: DataFrame, languages: Sequence[str], totals: np.ndarray
) -> DataFrame:
    """Add a leave-one-out ``prior`` column, so that a row's own text is not counted twice."""
    n_classes = len(totals)
    hosts = (
        _sum_votes(evidence.filter("host != ''"), "host", n_classes)
        .withColumn("domain", F.regexp_extract("host", _DOMAIN_PATTERN, 1))
        .withColumn("suffix", F.regexp_extract("host", _TLD_PATTERN, 1))
    )
    hierarchy = hosts = stored(hosts, "hosts")
    n_hosts = hosts.count()
    for level in ("domain", "suffix"):
        level_totals = stored(
            _sum_votes(hosts.filter(F.col(level) != ""), level, n_classes), level
        )
        hot_groups = (
            find_hot_groups(hosts, [level]) if exceeds_skew_threshold(n_hosts) else None
        )
        votes = level_totals.toDF(level, f"{level}_votes")
        hierarchy = salted_join(hierarchy, votes, [level], "host", hot_groups, "left")
    hierarchy = stored(
        hierarchy.withColumnRenamed("votes", "host_votes"), "host-levels"
    )

    tlds_by_class = [
        TLDS_BY_LANGUAGE.get(name.lower(), ()) for name in [*languages, UNDETERMINED]
    ]
    own_votes, tld = F.col("votes"), F.col("suffix")
    has_tld_hint = tld.isin(
        [country for countries in tlds_by_class for country in countries]
    )
    corpus_votes = constant_array([*totals.tolist(), totals.sum()], "double")

    def compute_prior(class_index: Column) -> Column:
        def update_prior(parent_prior: Column, votes: Column) -> Column:
            n_class, n_total = (
                F.zeroifnull(votes[i] - own_votes[i]) for i in (class_index, n_classes)
            )
            return (PRIOR_STRENGTH * parent_prior + n_class) / (
                PRIOR_STRENGTH + n_total
            )

        matches_tld = F.array_contains(
            constant_array(tlds_by_class, "array<string>")[class_index], tld
        )
        hint_weight = F.when(has_tld_hint, TLD_HINT_WEIGHT).otherwise(0.0)
        prior = (1 - hint_weight) * update_prior(F.lit(1 / n_classes), corpus_votes)
        prior += F.when(matches_tld, hint_weight).otherwise(0.0)
        for level in ("suffix", "domain", "host"):
            prior = update_prior(prior, F.col(f"{level}_votes"))
        return prior + PRIOR_FLOOR / n_classes

    priors = F.transform(constant_array(range(n_classes), "int"), compute_prior)
    return salted_left_join(evidence, hierarchy, ["host"], "serial").withColumn(
        "prior", priors
    )


def _sum_votes(df: DataFrame, group_column: str, n_classes: int) -> DataFrame:
    """Sum ``votes`` per group: one element per class, followed by the document count."""
    sums = [F.sum(F.col("votes")[i]) for i in range(n_classes + 1)]
    return df.groupBy(group_column).agg(F.array(*sums).alias("votes"))


def _shares(weights: Column) -> Column:
    """Normalize an array of weights to sum to 1."""

    def normalize(values: Column) -> Column:
        total = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
        return evaluate_once(
            total, lambda denominator: F.transform(values, lambda x: x / denominator)
        )

    return evaluate_once(weights, normalize)


def _multiply_elementwise(left: Column, right: Column) -> Column:
    return F.zip_with(left, right, lambda x, y: x * y)
