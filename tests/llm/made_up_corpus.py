"""Small synthetic test corpora, and edge-case rows that every operator must handle."""

from __future__ import annotations

import random
from collections.abc import Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import EDGE_CASE_TEXTS, get_data_dir, make_df

# Intermediate and output column names. Extra input columns with these names must not break anything.
COLLIDING_COLUMN_NAMES = (
    "id row key node root content count rank slice serial order width group block part event of "
    "tokens score predicted shard slot offset sequence sequence_id kept keep language host votes "
    "section component_id n_links fingerprint decoded a.b"
).split()

LONG_TEXT = " ".join(f"w{i * i % 9973}" for i in range(60_000))

# Null, empty, blank and very long texts; a duplicate row; a duplicate ID; null and min/max IDs.
EDGE_CASE_DOCUMENTS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r"),
    (9004, LONG_TEXT),
    (9005, "One row that comes twice, word for word."),
    (9005, "One row that comes twice, word for word."),
    (9005, "Another text under the same id."),
    (None, "ONE row that comes twice,\nword for word."),
    (None, "A text without an id."),
    (-(2**63), "ÉCOLE école no\xa0break wide\x1cseparator"),
    (2**63 - 1, "x" * 3000),
    *((9100 + i, text) for i, text in enumerate(EDGE_CASE_TEXTS)),
]


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Add extra columns whose names collide with those the operators use."""
    extra_cols = [
        F.lit("extra").alias(name)
        for name in COLLIDING_COLUMN_NAMES
        if name not in df.columns
    ]
    return df.select("*", *extra_cols)


def make_documents_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text`` and the colliding columns."""
    return with_colliding_columns(
        make_df(spark, "doc_id long, text string", list(rows)).coalesce(3)
    )


def read_table_rows(
    table_name: str, *columns: str, scale: str = "sf0.01"
) -> list[tuple]:
    """Read the selected columns of a sample corpus table as row tuples."""
    table = pq.read_table(
        get_data_dir(scale) / f"{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*(column.to_pylist() for column in table.columns)))


def random_words(
    rng: random.Random, n_words: int, vocabulary: int = 5_000
) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n_words)]


def mutate_words(rng: random.Random, words: Sequence[str], n_edits: int) -> list[str]:
    """Return a copy of ``words`` with random substitutions, insertions and deletions."""
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = random_words(rng, rng.randrange(2))
    return words
