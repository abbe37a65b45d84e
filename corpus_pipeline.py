"""Pipeline from raw documents to packed training sequences: filter, deduplicate and pack.

Each stage takes ``(spark, docs, sf_dir)``, processes all of ``docs``, and reads its model's
training data from the directory ``sf_dir``. All but the last return the retained rows, with every
column unchanged regardless of its name. Texts are never truncated; empty input gives empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablerecon.listings.tables import read_table
from tablerecon.llm.frames import unpack_row, stored, materialize_with_row_id, pack_row
from tablerecon.llm.jaccard import cluster_by_jaccard_similarity
from tablerecon.llm.language import identify_languages
from tablerecon.llm.language_model import LanguageModel
from tablerecon.llm.quality import score_quality
from tablerecon.llm.queries import build_packing_manifest, train_quality_rules
from tablerecon.operators.skew import find_hot_groups


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules.

    Only the text is scored. Null text is treated as empty, and duplicate rows get the same result.
    """
    scored_df = score_quality(
        docs.select(pack_row(docs), "text"), train_quality_rules(spark, sf_dir)
    )
    return unpack_row(scored_df.filter("predicted = 1"))


def drop_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the documents written in one of the corpus's languages, using their source as a prior.

    Texts without letters, including null and empty ones, are dropped. A null source is ignored,
    null ids are allowed, and duplicate rows get the same result.
    """
    model = LanguageModel.fit(read_table(spark, sf_dir, "documents"))
    keyed_df = _with_row_key(docs, "text", "source")
    # Avoid skew: only a materialized row id can spread fully duplicated rows across tasks.
    if find_hot_groups(docs, ["doc_id"]):
        keyed_df = materialize_with_row_id(keyed_df, "repeated-rows").withColumn(
            "key", F.col("serial")
        )
    predictions_df = identify_languages(
        keyed_df, model, id_column="key", address_column="source"
    )
    rejected_keys_df = stored(
        predictions_df.filter(~F.col("keep")).select("key"), "unknown-languages"
    )
    return unpack_row(
        keyed_df.select("key", "row").join(rejected_keys_df, "key", "left_anti")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document of each cluster, at 80% Jaccard similarity of 5-word shingles.

    Duplicate rows are reduced to one, and null ids sort last. Null, empty and blank texts match
    no other document, so each of them is retained.
    """
    keyed_df = _with_row_key(docs, "text")
    retained_df = cluster_by_jaccard_similarity(
        keyed_df, n_words=5, threshold=0.8, id_column="key"
    ).filter("kept")
    retained_keys_df = stored(retained_df.select("key"), "kept-documents")
    deduplicated_df = keyed_df.select("key", "row").dropDuplicates(["key"])
    return unpack_row(deduplicated_df.join(retained_keys_df, "key", "left_semi"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into 2048-token sequences and return a manifest of segment positions.

    Null or empty text produces only the end token. Every row is packed, regardless of its id.
    """
    return build_packing_manifest(docs)


STAGES = [
    ("quality", drop_low_quality),
    ("language", drop_unknown_languages),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def _with_row_key(docs: DataFrame, *content_columns: str) -> DataFrame:
    """Select the packed ``row``, content columns and a ``key`` safe for null or duplicate ids."""
    content_hash = F.xxhash64(*content_columns).alias("content")
    key = F.struct(F.isnull("doc_id").alias("has_no_id"), "doc_id", content_hash)
    return docs.select(pack_row(docs), *content_columns, key.alias("key"))
