"""Key auditing and deduplication for files, where no database constraint enforces the key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablerecon.functions.columns import (
    alias_columns,
    any_null,
    get_typed_columns,
    quote_column,
    quote_columns,
)
from tablerecon.functions.equality import comparable


def audit_keys(
    df: DataFrame, keys: Sequence[str], line_col: str | None = None
) -> DataFrame:
    """Return null or duplicate keys with ``n_rows``, ``n_versions`` and ``problem``.

    ``problem`` is ``null_key``, ``conflict`` (same key, different values) or ``repeat`` (exact
    duplicates). ``line_col`` names a row identifier column that is excluded from the comparison;
    its maximum per key is returned as ``last_line``.
    """
    value_cols = get_typed_columns(df, without=[*keys, line_col] if line_col else keys)
    n_rows = F.sum("__copies")
    n_versions = F.count("*")
    problem = (
        F.when(any_null(keys), "null_key")
        .when(n_versions > 1, "conflict")
        .when(n_rows > 1, "repeat")
    )
    version_aggs = [F.count("*").alias("__copies")]
    key_aggs = [
        n_rows.alias("n_rows"),
        n_versions.alias("n_versions"),
        problem.alias("problem"),
    ]
    if line_col:
        version_aggs.append(F.max(quote_column(line_col)).alias("__line"))
        key_aggs.append(F.max("__line").alias("last_line"))
    return (
        df.groupBy(*quote_columns(keys), *alias_columns(map(comparable, value_cols)))
        .agg(*version_aggs)
        .groupBy(*quote_columns(keys))
        .agg(*key_aggs)
        .filter(F.col("problem").isNotNull())
    )


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any key column."""
    return df.filter(~any_null(keys))


def get_latest_rows(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order`` value.

    Rows with a null in any key column are dropped, and tied rows must be identical. Partial
    aggregation keeps one row per key in each task, so a hot key does not skew the shuffle.
    """
    latest_values = [
        F.max_by(column.value, quote_column(order)).alias(column.name)
        for column in get_typed_columns(df, without=keys)
    ]
    return (
        drop_null_keys(df, keys)
        .groupBy(*quote_columns(keys))
        .agg(*latest_values)
        .select(*quote_columns(df.columns))
    )
