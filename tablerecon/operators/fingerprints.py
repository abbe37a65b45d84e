"""Row serialization and hashing, with checks for encoding and key hash collisions."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablerecon.functions.columns import (
    TypedColumn,
    any_of,
    column_at,
    get_typed_columns,
    quote_columns,
)
from tablerecon.functions.hashing import digest, key_digest, key_text
from tablerecon.functions.literals import escaped_text, to_sql_literal
from tablerecon.functions.text import (
    RowEncoding,
    canonical,
    plain_encoding,
    unambiguous,
)
from tablerecon.model import UPDATE
from tablerecon.operators.diff import diff_table
from tablerecon.operators.keys import drop_null_keys
from tablerecon.operators.schema import align_columns


def to_canonical_text(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Convert the given columns (default: all) to the canonical text used in hashes and scripts."""
    return _transform_columns(df, columns, canonical)


def escape_strings(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Convert columns to text escaped for a SQL string literal, without the enclosing quotes."""
    return _transform_columns(df, columns, escaped_text)


def to_sql_literals(
    df: DataFrame, columns: Sequence[str] | None = None, quote_all: bool = False
) -> DataFrame:
    """Convert column values to SQL literals."""
    return _transform_columns(
        df, columns, lambda column: to_sql_literal(column, quote_all)
    )


def with_key_hash(
    df: DataFrame, keys: Sequence[str], algorithm: str = "md5"
) -> DataFrame:
    """Add ``key_hash``, the digest of the key values concatenated with ``-``."""
    return df.withColumn("key_hash", key_digest(get_typed_columns(df, keys), algorithm))


def with_row_hash(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    encoding: RowEncoding = plain_encoding(),
    algorithm: str = "sha1",
    output_col: str = "row_hash",
) -> DataFrame:
    """Add a hash of each serialized row. See :mod:`tablerecon.functions.text` for encodings."""
    return df.withColumn(
        output_col, digest(encoding(get_typed_columns(df, columns)), algorithm)
    )


def inspect_rows(
    df: DataFrame,
    encoding_specs: Mapping[str, tuple[Sequence[str], RowEncoding]],
    where: Column | str = "true",
) -> DataFrame:
    """Return the rows matching ``where`` along with their serialized hash inputs.

    ``encoding_specs`` maps each output column name to its input columns and encoding.
    """
    return df.filter(where).withColumns(
        {
            name: encoding(get_typed_columns(df, columns))
            for name, (columns, encoding) in encoding_specs.items()
        }
    )


def compare_row_hashes(
    source: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    encoding: RowEncoding = unambiguous,
    algorithm: str = "sha1",
) -> DataFrame:
    """Return ``source_hash``, ``target_hash`` and ``same_hash`` for each key present on both sides.

    Rows are hashed before the join, so only keys and hashes are shuffled.
    """
    source_hashes, target_hashes = (
        with_row_hash(df, None, encoding, algorithm, hash_col).select(
            *quote_columns(keys), hash_col
        )
        for df, hash_col in zip(
            align_columns(source, target), ("source_hash", "target_hash")
        )
    )
    same_hash = F.col("source_hash") == F.col("target_hash")
    return source_hashes.join(target_hashes, list(keys)).withColumn(
        "same_hash", same_hash
    )


def find_encoding_collisions(
    changes: DataFrame, encodings: Mapping[str, RowEncoding]
) -> DataFrame:
    """Find updates whose old and new values serialize identically under at least one encoding.

    Returns ``key_text`` and a ``<name>_blind`` collision flag for each encoding.
    """
    new = get_typed_columns(changes, within="new")
    old = get_typed_columns(changes, [column.name for column in new], within="old")
    flags = {
        f"{name}_blind": encode(new) == encode(old)
        for name, encode in encodings.items()
    }
    return (
        changes.filter(F.col("op") == UPDATE)
        .withColumns(
            {"key_text": key_text(get_typed_columns(changes, within="key")), **flags}
        )
        .filter(any_of(map(column_at, flags)))
        .select("key_text", *quote_columns(flags))
    )


def find_key_hash_collisions(
    df: DataFrame, keys: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Find distinct keys that collide when concatenated, e.g. ``('a-b', 'c')`` and ``('a', 'b-c')``.

    Returns the ``within`` columns, ``key_text``, ``key_hash``, ``n_keys`` and ``n_lines``.
    """
    group_cols = quote_columns(within)
    return (
        drop_null_keys(df, keys)
        .groupBy(*group_cols, *quote_columns(keys))
        .agg(F.count("*").alias("__lines"))
        .groupBy(*group_cols, key_text(get_typed_columns(df, keys)).alias("key_text"))
        .agg(F.count("*").alias("n_keys"), F.sum("__lines").alias("n_lines"))
        .filter(F.col("n_keys") > 1)
        .select(
            *group_cols,
            "key_text",
            F.md5("key_text").alias("key_hash"),
            "n_keys",
            "n_lines",
        )
    )


def build_manifest(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return only the key columns and a SHA-256 ``fingerprint`` of the non-key columns.

    Columns are sorted by name before hashing, so the manifest is independent of column order.
    """
    value_cols = sorted(
        get_typed_columns(df, without=keys), key=lambda column: column.name.lower()
    )
    fingerprint = digest(unambiguous(value_cols), "sha256")
    return df.select(*quote_columns(keys), fingerprint.alias("fingerprint"))


def diff_manifests(
    source: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the changed keys with ``op``, ``old_fingerprint`` and ``new_fingerprint``."""
    return diff_table(source, target, keys).select(
        "key.*",
        "op",
        F.col("old.fingerprint").alias("old_fingerprint"),
        F.col("new.fingerprint").alias("new_fingerprint"),
    )


def _transform_columns(
    df: DataFrame,
    columns: Sequence[str] | None,
    transform: Callable[[TypedColumn], Column],
) -> DataFrame:
    return df.withColumns(
        {column.name: transform(column) for column in get_typed_columns(df, columns)}
    )
