"""Order-independent checksums of whole tables and key ranges.

A SQL server can compute the same checksums from MD5 or SHA-1, so two copies can be compared
without transferring rows. Each takes a single scan, with partial aggregation before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablerecon.functions.columns import get_typed_columns, quote_column
from tablerecon.functions.hashing import digest, digest_to_longs
from tablerecon.functions.ranges import key_bucket
from tablerecon.functions.text import (
    CHECKSUM_NULL_MARKER,
    RowEncoding,
    null_bitmap_encoding,
    null_marker_encoding,
    plain_encoding,
)

# How each checksum type concatenates a row's values before hashing.
SUM_ENCODING = plain_encoding("/##/")
NULL_MARKED_SUM_ENCODING = null_marker_encoding("/##/", CHECKSUM_NULL_MARKER)
BUCKET_ENCODING = plain_encoding(",")
XOR_SEPARATOR = "#"

# The columns that hold a row's 128-bit hash as two 64-bit integers.
DIGEST_HALF_COLUMNS = ("__high", "__low")


def checksum_sum(
    rows: DataFrame,
    columns: Sequence[str] | None = None,
    encoding: RowEncoding = SUM_ENCODING,
    algorithm: str = "sha1",
) -> DataFrame:
    """Return ``cnt`` and ``sig``, the exact sums of the row digests' first four 32-bit words."""
    hashed = with_digest_halves(rows, columns, encoding, algorithm)
    return hashed.agg(F.count("*").alias("cnt"), F.concat(*word_sums()).alias("sig"))


def checksum_sum_nullsafe(
    rows: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Like :func:`checksum_sum`, but mark nulls to detect values that move between columns."""
    return checksum_sum(rows, columns, NULL_MARKED_SUM_ENCODING, "md5")


def checksum_buckets(
    rows: DataFrame,
    key: str,
    columns: Sequence[str] | None = None,
    bucket: Column | None = None,
    encoding: RowEncoding = BUCKET_ENCODING,
    algorithm: str = "md5",
) -> DataFrame:
    """Return ``bucket``, ``sig``, ``cnt`` and ``min_key`` per key range (default: 1M keys)."""
    bucket = key_bucket(key) if bucket is None else bucket
    return (
        with_digest_halves(rows, columns, encoding, algorithm)
        .groupBy(bucket.alias("bucket"))
        .agg(
            F.concat(*word_sums()).alias("sig"),
            F.count("*").alias("cnt"),
            F.min(quote_column(key)).alias("min_key"),
        )
    )


def checksum_xor(
    rows: DataFrame,
    columns: Sequence[str] | None = None,
    required: Sequence[str] = (),
    chunk: Column | None = None,
) -> DataFrame:
    """Return ``chunk_num``, ``cnt`` and ``crc``, the XOR of the rows' MD5 digests.

    The hashed string ends with a null bitmap of the columns that are not ``required``.
    Without ``chunk``, the whole table is chunk 0. Pairs of duplicate rows cancel out.
    """
    hashed = with_digest_halves(
        rows, columns, null_bitmap_encoding(XOR_SEPARATOR, required), "md5"
    )
    hex_halves = (
        F.lpad(F.hex(F.zeroifnull(F.bit_xor(half))), 16, "0")
        for half in DIGEST_HALF_COLUMNS
    )
    crc = F.translate(F.concat(*hex_halves), "ABCDEF", "abcdef")
    aggregates = [F.count("*").alias("cnt"), crc.alias("crc")]
    if chunk is None:
        return hashed.agg(F.lit(0).alias("chunk_num"), *aggregates)
    return hashed.groupBy(chunk.alias("chunk_num")).agg(*aggregates)


def with_digest_halves(
    rows: DataFrame,
    columns: Sequence[str] | None,
    encoding: RowEncoding,
    algorithm: str,
) -> DataFrame:
    """Hash each row once and add the digest as ``DIGEST_HALF_COLUMNS``."""
    hashed = rows.withColumn(
        "__digest", digest(encoding(get_typed_columns(rows, columns)), algorithm)
    )
    return hashed.withColumns(
        dict(zip(DIGEST_HALF_COLUMNS, digest_to_longs(F.col("__digest"))))
    )


def digest_words() -> list[Column]:
    """Split ``DIGEST_HALF_COLUMNS`` into four unsigned 32-bit words."""
    return [
        word
        for half in DIGEST_HALF_COLUMNS
        for word in (F.shiftrightunsigned(half, 32), F.col(half).bitwiseAND(2**32 - 1))
    ]


def word_sums() -> list[Column]:
    """Return the :func:`exact_sum` of each of the :func:`digest_words`."""
    return [exact_sum(word) for word in digest_words()]


def exact_sum(word: Column) -> Column:
    """Return the sum of a 32-bit word as a decimal string, or 0 for empty input.

    A bigint sum would overflow after two billion rows and a decimal sum is slow, so the two
    16-bit halves are summed separately, which is safe for up to 10^14 rows.
    """
    high_sum, low_sum = (
        F.zeroifnull(F.sum(part)).cast("decimal(20, 0)")
        for part in (F.shiftright(word, 16), word.bitwiseAND(2**16 - 1))
    )
    return (high_sum * 2**16 + low_sum).cast("string")
