"""Helpers for building report DataFrames."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablerecon.functions.columns import constant_array, reduce_balanced


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce_balanced(lambda left, right: left.unionByName(right), list(dfs))


def prepend_labels(df: DataFrame, **labels: str) -> DataFrame:
    """Prepend literal string columns that identify each row's origin after a union."""
    return df.select(*(F.lit(value).alias(name) for name, value in labels.items()), "*")


def sums(*names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return [F.sum(name).alias(name) for name in names]


def aggregate_to_rows(df: DataFrame, agg_structs: Iterable[Column]) -> DataFrame:
    """Compute several structs of aggregates in a single pass and return one row per struct."""
    return df.agg(F.array(*agg_structs).alias("entries")).select(F.inline("entries"))


def create_small_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame without the Python workers that ``createDataFrame`` requires."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    single_row_df = spark.range(1, numPartitions=1)
    return single_row_df.select(
        F.inline(constant_array(records, struct_type.simpleString()))
    )
