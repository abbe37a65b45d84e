"""Sketches and Bloom filters that each side builds independently and sends instead of its rows."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablerecon.functions.columns import all_of, get_typed_columns, quote_columns
from tablerecon.functions.hashing import fingerprint_as_longs, fast_hash
from tablerecon.sources.versions import VersionedDirectory

# 1.6 MB at 16 bytes per entry. The actual sample size varies by a few hundred, and estimated
# counts have a standard error below 0.16% of the combined source and target row count.
SKETCH_ENTRIES = 100_000

# Sixteen keys share a block of four 64-bit words, and each key sets two bits per word. Including
# the block index, that is 2.5 bytes per key, with a false positive rate of about 1 in 700.
_KEYS_PER_BLOCK = 16
_BLOCK_COL = "filter_block"
_WORD_COLUMNS = ("filter_word0", "filter_word1", "filter_word2", "filter_word3")


@dataclass(frozen=True)
class DiffSketch:
    """A table's row count, plus key and row hashes for the lowest ``share`` of the key hash range."""

    n_rows: int
    share: float
    entries: DataFrame


def build_diff_sketch(
    df: DataFrame, keys: Sequence[str], size: int = SKETCH_ENTRIES
) -> DiffSketch:
    """Build a sketch of about ``size`` entries by sampling on the key hash, without a shuffle."""
    n_rows = df.count()
    fraction = min(1.0, size / max(n_rows, 1))
    sorted_columns = sorted(
        get_typed_columns(df), key=lambda column: column.name.lower()
    )
    hashes_df = df.select(
        fast_hash(get_typed_columns(df, keys)).alias("key_hash"),
        fast_hash(sorted_columns).alias("row_hash"),
    )
    return DiffSketch(n_rows, fraction, _sample_by_key_hash(hashes_df, fraction))


def estimate_changes(source: DiffSketch, target: DiffSketch) -> DataFrame:
    """Return exact row counts and the estimates ``est_insert``, ``est_update`` and ``est_delete``.

    Both sketches contain every key within the smaller sampling fraction, so that range is compared
    exactly and the counts are scaled up. Counts are exact if both tables fit in their sketches.
    """
    fraction = min(source.share, target.share)
    source_df = _sample_by_key_hash(source.entries, fraction).toDF("key_hash", "new")
    target_df = _sample_by_key_hash(target.entries, fraction).toDF("key_hash", "old")
    new, old = F.col("new"), F.col("old")
    merged_df = (
        source_df.unionByName(target_df, allowMissingColumns=True)
        .groupBy("key_hash")
        .agg(F.max(new).alias("new"), F.max(old).alias("old"))
    )
    n_source, n_target = (
        F.lit(sketch.n_rows).cast("long") for sketch in (source, target)
    )

    def estimate_count(condition: Column, *upper_bounds: Column) -> Column:
        return F.least(
            F.round(F.count_if(condition) / fraction).cast("long"), *upper_bounds
        )

    return merged_df.agg(
        n_source.alias("n_source"),
        n_target.alias("n_target"),
        estimate_count(old.isNull(), n_source).alias("est_insert"),
        estimate_count(new != old, n_source, n_target).alias("est_update"),
        estimate_count(new.isNull(), n_target).alias("est_delete"),
    )


@dataclass(frozen=True)
class KeyFilter:
    """A blocked Bloom filter of a table's keys (Putze, Sanders and Singler, 2007).

    The filter grows with the table, so it is stored as a DataFrame with one row per block and
    queried with a join.
    """

    n_blocks: int
    blocks: DataFrame

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> KeyFilter:
        """Build a Bloom filter from a table's keys."""
        n_blocks = max(1, math.ceil(df.count() / _KEYS_PER_BLOCK))
        # A task rarely sees a block twice, so shuffle the compact hashes instead of the bitmasks.
        hashes_df = df.select(*_bloom_filter_hashes(df, keys, n_blocks)).repartition(
            _BLOCK_COL
        )
        word_aggs = (
            F.bit_or(_word_bitmask(index)).alias(word)
            for index, word in enumerate(_WORD_COLUMNS)
        )
        return cls(n_blocks, hashes_df.groupBy(_BLOCK_COL).agg(*word_aggs))

    @classmethod
    def read(cls, spark: SparkSession, location: str) -> KeyFilter:
        """Load the latest version of the filter from ``location``."""
        directory = VersionedDirectory(spark, location)
        schema = ", ".join(
            f"{column} bigint" for column in (_BLOCK_COL, *_WORD_COLUMNS)
        )
        blocks_df = spark.read.schema(schema).parquet(directory.current("blocks").path)
        return cls(directory.require_latest()["n_blocks"], blocks_df)

    def write(self, location: str) -> None:
        """Publish the filter to ``location``, replacing any previous version."""
        directory = VersionedDirectory(self.blocks.sparkSession, location)
        subfolder = directory.new_subfolder()
        writer = self.blocks.write.option("parquet.enable.dictionary", False)
        writer.parquet(directory.path_of(subfolder))
        directory.publish({"n_blocks": self.n_blocks, "blocks": subfolder})

    def certainly_absent(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return rows whose key is definitely not in the filter. False positives are missed."""
        bitmasks = {
            word: _word_bitmask(index) for index, word in enumerate(_WORD_COLUMNS)
        }
        might_contain = all_of(
            F.col(word).bitwiseAND(mask).eqNullSafe(mask)
            for word, mask in bitmasks.items()
        )
        return (
            df.select("*", *_bloom_filter_hashes(df, keys, self.n_blocks))
            .join(self.blocks, _BLOCK_COL, "left")
            .filter(~might_contain)
            .select(*quote_columns(df.columns))
        )


def _sample_by_key_hash(df: DataFrame, fraction: float) -> DataFrame:
    return (
        df
        if fraction >= 1
        else df.filter(F.col("key_hash") < int(fraction * 2**64) - 2**63)
    )


def _bloom_filter_hashes(
    df: DataFrame, keys: Sequence[str], n_blocks: int
) -> list[Column]:
    block_hash, bits_hash = fingerprint_as_longs(get_typed_columns(df, keys))
    return [
        F.pmod(block_hash, F.lit(n_blocks)).alias(_BLOCK_COL),
        bits_hash.alias("__bits"),
    ]


def _word_bitmask(word_index: int) -> Column:
    """Return the mask of the two bits a key sets in a word, each selected by six bits of its hash."""

    def single_bit_mask(offset: int) -> Column:
        bit_position = F.shiftright("__bits", offset).bitwiseAND(63).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("long"), bit_position)

    return single_bit_mask(12 * word_index).bitwiseOR(
        single_bit_mask(12 * word_index + 6)
    )
