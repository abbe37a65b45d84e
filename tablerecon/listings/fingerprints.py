"""Jobs that compute key and row hashes and use them to compare and sort tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablerecon.frames import prepend_labels, union_all
from tablerecon.functions.text import (
    null_bitmap_encoding,
    null_marker_encoding,
    plain_encoding,
)
from tablerecon.listings.tables import (
    CHANNEL,
    CREDIT,
    KEYWORD,
    PERSON,
    SCHEDULE,
    resolve_output_location,
    read_pair,
    read_pairs,
    read_table,
)
from tablerecon.operators import fingerprints, ordering
from tablerecon.operators.diff import diff_pair
from tablerecon.sources.scratch import store
from tablerecon.sources.versions import PendingVersion, VersionedDirectory


def row_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each person's key hash and plain, null-marker and null-bitmap row hashes."""
    people_df = read_table(spark, data_dir, "src_person")
    hash_specs = {
        "plain_hash": (plain_encoding(), "sha1"),
        "marked_hash": (null_marker_encoding(), "sha1"),
        "nullmap_hash": (null_bitmap_encoding(required=["nid", "strname"]), "md5"),
    }
    hashed_df = fingerprints.with_key_hash(people_df, PERSON.keys)
    for name, (encoding, algorithm) in hash_specs.items():
        hashed_df = fingerprints.with_row_hash(
            hashed_df, people_df.columns, encoding, algorithm, name
        )
    return hashed_df.select("nid", "key_hash", *hash_specs)


def key_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MD5 of each composite key in the keyword table."""
    return fingerprints.with_key_hash(
        read_table(spark, data_dir, "src_keyword"), KEYWORD.keys
    )


def row_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the SHA-1 of each channel's non-null values, matching a database's CONCAT_WS."""
    channels_df = read_table(spark, data_dir, "src_channel")
    return fingerprints.with_row_hash(channels_df).select(*CHANNEL.keys, "row_hash")


def row_hash_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the SHA-1 of each schedule slot, replacing nulls with a sentinel value."""
    slots_df = read_table(spark, data_dir, "src_schedule")
    hashed_df = fingerprints.with_row_hash(slots_df, encoding=null_marker_encoding())
    return hashed_df.select(*SCHEDULE.keys, "row_hash")


def row_hash_nullmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MD5 of each credit's values with a null bitmap appended."""
    credits_df = read_table(spark, data_dir, "src_credit")
    hashed_df = fingerprints.with_row_hash(
        credits_df, None, null_bitmap_encoding(required=CREDIT.keys), "md5"
    )
    return hashed_df.select(*CREDIT.keys, "row_hash")


def hash_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the plain row hashes of the people present in both source and target."""
    person_pair = read_pair(spark, data_dir, PERSON)
    return fingerprints.compare_row_hashes(
        person_pair.source, person_pair.target, person_pair.keys, plain_encoding()
    )


def inspect_row_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return source and target rows with their hash inputs where the date of death differs."""
    changes_df = diff_pair(read_pair(spark, data_dir, PERSON), shared_only=True)
    side_structs = F.array(
        F.struct(F.lit("source").alias("side"), "new.*"),
        F.struct(F.lit("target").alias("side"), "old.*"),
    )
    versions_df = changes_df.filter(F.array_contains("changed", "dtdeath")).select(
        F.inline(side_structs)
    )
    text_specs = {
        "marked_text": (["nid", "dtdeath"], null_marker_encoding()),
        "plain_text": (["nid", "dtdeath", "strname"], plain_encoding()),
    }
    return fingerprints.inspect_rows(versions_df, text_specs)


def fingerprint_blind_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changed rows that a comparison of plain or null-marker hashes would miss."""
    encodings = {"plain": plain_encoding(), "marked": null_marker_encoding()}
    pairs = read_pairs(spark, data_dir, CHANNEL, CREDIT, PERSON, SCHEDULE)
    updates_by_table = {pair.name: diff_pair(pair, shared_only=True) for pair in pairs}
    return union_all(
        prepend_labels(
            fingerprints.find_encoding_collisions(changes_df, encodings),
            table_name=name,
        )
        for name, changes_df in updates_by_table.items()
    )


def diff_against_manifest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    synced_to: str | None = None,
) -> DataFrame:
    """Find changed people by diffing against a stored manifest instead of the target table.

    Also publishes the source manifest. Once the target is synced, pass that run's ``output``
    as ``synced_to`` so the next run skips reading the target.
    """
    pending_version = PendingVersion(
        spark, resolve_output_location(spark, output, "manifests")
    )

    def write_manifest(table: str, part: str) -> DataFrame:
        people_df = read_table(spark, data_dir, table)
        return pending_version.store(
            fingerprints.build_manifest(people_df, PERSON.keys), part
        )

    if synced_to:
        target_manifest_df = spark.read.parquet(
            VersionedDirectory(spark, synced_to).current("source").path
        )
    else:
        target_manifest_df = write_manifest("tgt_person", "target")
    source_manifest_df = write_manifest("src_person", "source")
    pending_version.publish()
    return fingerprints.diff_manifests(
        source_manifest_df, target_manifest_df, PERSON.keys
    )


def order_by_key_hash(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export all credits with sequence numbers, sorted by key hash across files in name order."""
    ordered_df = ordering.order_by_key_hash(
        read_table(spark, data_dir, "src_credit"), CREDIT.keys
    )
    return store(ordered_df, resolve_output_location(spark, output, "ordered-credits"))
