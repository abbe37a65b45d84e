"""Predefined jobs that run the corpus operators over the full tables in a data directory.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality),
``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding, label), each stored as
``<name>.parquet``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablerecon.listings.tables import read_table
from tablerecon.llm.count_models import score_texts
from tablerecon.llm.embedding_dedup import cluster_by_cosine_similarity
from tablerecon.llm.frames import utf8_bytes_or_empty
from tablerecon.llm.jaccard import cluster_by_jaccard_similarity
from tablerecon.llm.language import (
    extract_declared_language,
    identify_languages,
    extract_page_text,
)
from tablerecon.llm.language_model import LanguageModel
from tablerecon.llm.packing import pack_pieces, tokenize_into_pieces
from tablerecon.llm.pieces import encode_pieces
from tablerecon.llm.ppm import PpmModel
from tablerecon.llm.quality import fit_quality_rules, score_quality
from tablerecon.llm.rule_ensemble import RuleEnsemble
from tablerecon.llm.sharding import assign_balanced_shards, link_exact_duplicates
from tablerecon.llm.tokenizing import read_tokenizer_file
from tablerecon.llm.unigram import UnigramModel

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1

N_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16

N_FOLDS = 5
QUALITY_TEST_FOLD = 0
SCORING_TEST_FOLD = 1


def in_fold(fold: int) -> Column:
    """Return whether a document is in ``fold``, one of five hash-based folds; null for null ids."""
    return F.crc32(F.col("doc_id").cast("string")) % N_FOLDS == fold


def train_quality_rules(spark: SparkSession, data_dir: str) -> RuleEnsemble:
    """Train the quality rules on the labeled documents outside the test fold."""
    labels_df = read_table(spark, data_dir, "labels").filter(
        ~in_fold(QUALITY_TEST_FOLD)
    )
    return fit_quality_rules(read_table(spark, data_dir, "documents"), labels_df)


def build_packing_manifest(
    docs_df: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents and return each piece's position, with its token ids replaced by a CRC-32."""
    tokenizer = read_tokenizer_file("byte_bpe_50k.json", tokenizer_dir)
    pieces_df = tokenize_into_pieces(
        docs_df, tokenizer, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    manifest_columns = [
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
    ]
    return pack_pieces(
        pieces_df, SEQUENCE_TOKENS, describe=lambda df: df.select(*manifest_columns)
    )


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2048-token sequences and return the position of each piece."""
    return build_packing_manifest(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings, linking pairs with the same label and cosine similarity >= 0.93."""
    return cluster_by_cosine_similarity(
        read_table(spark, data_dir, "embeddings"), threshold=0.93
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split documents into 40 shards of equal row count and similar size, co-locating duplicates."""
    docs_df = read_table(spark, data_dir, "documents")
    records_df = docs_df.select(
        "doc_id",
        (
            F.length(utf8_bytes_or_empty("text")).cast("long") + RECORD_OVERHEAD_BYTES
        ).alias("size"),
        F.crc32(utf8_bytes_or_empty("text")).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    shards_df = assign_balanced_shards(
        records_df, link_exact_duplicates(docs_df), N_SHARDS, size_column="size"
    )
    return shards_df.withColumn("grown_shard", F.lit(None).cast("int"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a PPM model and a unigram baseline, both trained on four folds."""
    docs_df = read_table(spark, data_dir, "documents")
    train_df = docs_df.filter(~in_fold(SCORING_TEST_FOLD))
    baseline = UnigramModel.fit(train_df)
    return score_texts(docs_df, [baseline, PpmModel.fit(train_df)]).select(
        "doc_id",
        in_fold(SCORING_TEST_FOLD).alias("held_out"),
        F.col("n_tokens").cast("long"),
        F.col("n_known").cast("long"),
        F.lit(baseline.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        (F.col("score") / -math.log10(2)).alias("code_bits"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents, linking pairs whose four-word shingles have Jaccard similarity >= 0.85."""
    return cluster_by_jaccard_similarity(
        read_table(spark, data_dir, "documents"), n_words=4, threshold=0.85
    )


def corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every document and web page, keyed by ``doc_id`` or ``page_id``."""
    docs_df, pages_df = (
        read_table(spark, data_dir, name) for name in ("documents", "pages")
    )
    null_id = F.lit(None).cast("long")
    html = F.col("html")
    doc_texts_df = docs_df.select(
        F.struct("doc_id", null_id.alias("page_id")).alias("ids"),
        "text",
        F.col("source").alias("address"),
        F.lit(None).cast("string").alias("declared"),
    )
    page_texts_df = pages_df.select(
        F.struct(null_id.alias("doc_id"), "page_id"),
        extract_page_text(html),
        "url",
        extract_declared_language(html),
    )
    languages_df = identify_languages(
        doc_texts_df.union(page_texts_df),
        LanguageModel.fit(docs_df),
        id_column="ids",
        address_column="address",
        declared_column="declared",
    )
    return languages_df.select("ids.*", *languages_df.columns[1:])


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train quality rules on four folds of the labels and score every document."""
    scored_df = score_quality(
        read_table(spark, data_dir, "documents"), train_quality_rules(spark, data_dir)
    )
    held_out = in_fold(QUALITY_TEST_FOLD).alias("held_out")
    return scored_df.select("doc_id", held_out, "score", "predicted")


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document with SentencePiece and return SHA-256 digests of both."""
    model_proto = read_tokenizer_file("piece_bpe_32k.model", tokenizer_dir)
    encoded_df = encode_pieces(
        read_table(spark, data_dir, "documents"), model_proto, decoded=True
    )
    return encoded_df.select(
        "doc_id",
        (F.size("offsets") - 1).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        (F.element_at("offsets", -1) - F.element_at("offsets", 1)).alias(
            "spanned_bytes"
        ),
    )
