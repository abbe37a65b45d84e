"""Hash expressions for keys and rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegralType,
    TimestampNTZType,
    TimestampType,
)

from tablerecon.functions.columns import TypedColumn
from tablerecon.functions.text import canonical, plain_encoding, unambiguous

_HASH_FUNCTIONS = {"md5": F.md5, "sha1": F.sha1, "sha256": partial(F.sha2, numBits=256)}
_FIXED_WIDTH_TYPES = (
    IntegralType,
    BooleanType,
    DateType,
    TimestampType,
    TimestampNTZType,
)


def digest(text: Column, algorithm: str) -> Column:
    """Return the lowercase hex digest of a string, using ``md5``, ``sha1`` or ``sha256``."""
    if algorithm not in _HASH_FUNCTIONS:
        raise ValueError(
            f"unknown hash {algorithm!r}; choose from {', '.join(_HASH_FUNCTIONS)}"
        )
    return _HASH_FUNCTIONS[algorithm](text)


def key_text(keys: Sequence[TypedColumn]) -> Column:
    """Concatenate key values with ``-``. Use for display and sorting, never as a join key."""
    return plain_encoding("-")(keys)


def key_digest(keys: Sequence[TypedColumn], algorithm: str = "md5") -> Column:
    """Hash the key to give rows a sort order that is independent of their physical layout."""
    return digest(key_text(keys), algorithm)


def digest_to_longs(hex_digest: Column) -> list[Column]:
    """Return the first 128 bits of a digest as two signed 64-bit integers."""
    return [
        F.conv(F.substring(hex_digest, start, 16), 16, -10).cast("long")
        for start in (1, 17)
    ]


def digest_rank(hex_digest: Column) -> Column:
    """Return the first 32 bits of a digest as an integer that is monotonic in digest order."""
    return F.conv(F.substring(hex_digest, 1, 8), 16, 10).cast("long")


def digest_fraction(hex_digest: Column) -> Column:
    """Return :func:`digest_rank` scaled to the interval [0, 1)."""
    return digest_rank(hex_digest) / float(2**32)


def fast_hash(columns: Sequence[TypedColumn]) -> Column:
    """Compute a fast 64-bit hash of typed values, for partitioning, sampling and prefiltering."""
    return F.xxhash64(*_null_safe_hash_inputs(columns))


def fingerprint_as_longs(columns: Sequence[TypedColumn]) -> list[Column]:
    """Compute a 128-bit fingerprint, as two 64-bit integers, to use in place of typed values.

    Embedded separators and null positions cannot cause collisions, and integers hash by value
    regardless of width. Fixed-width values are hashed directly, one by one. All other values
    are hashed with SHA-256 first, because xxHash collisions are easy to construct for strings.
    """
    inputs = _null_safe_hash_inputs(
        [column for column in columns if isinstance(column.type, _FIXED_WIDTH_TYPES)]
    )
    if other_columns := [
        column for column in columns if not isinstance(column.type, _FIXED_WIDTH_TYPES)
    ]:
        inputs.append(digest(unambiguous(other_columns), "sha256"))
    return [F.xxhash64(F.lit(seed), *inputs) for seed in (1, 2)]


def _null_safe_hash_inputs(columns: Sequence[TypedColumn]) -> list[Column]:
    """Pair each value with a null flag, because ``xxhash64`` skips nulls."""
    inputs = []
    for column in columns:
        if isinstance(column.type, IntegralType):
            value = column.value.cast("long")
        else:
            value = (
                column.value
                if isinstance(column.type, _FIXED_WIDTH_TYPES)
                else canonical(column)
            )
        inputs += [F.isnull(column.value), value]
    return inputs
