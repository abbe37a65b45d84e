"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablerecon.frames import create_small_df
from tablerecon.functions.columns import column_at
from tablerecon.operators.ordering import choose_partition_count
from tablerecon.session import get_parallelism
from tablerecon.sources.scratch import materialize

# Groups are hash-partitioned, so each task needs several of them to balance the load.
GROUPS_PER_TASK = 4

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(column_at(name).cast("string"), F.lit(""))


def utf8_bytes_or_empty(name: str) -> Column:
    """Return :func:`text_or_empty` as UTF-8 bytes."""
    return text_or_empty(name).cast("binary")


def hash_fraction(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudo-random number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / 2**53


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once instead of once per array element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame to shared storage and return a DataFrame that reads from it.

    The result survives executor loss, so the upstream shuffle files are cleaned up immediately.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, label)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def materialize_with_row_id(df: DataFrame, label: str) -> DataFrame:
    """Add a unique ``serial`` row id and materialize the result with :func:`stored`.

    The id distinguishes duplicate rows and stays stable across retries.
    """
    return stored(df.withColumn("serial", F.monotonically_increasing_id()), label)


def pack_row(df: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with internal columns."""
    return F.struct(*map(column_at, df.columns)).alias("row")


def unpack_row(df: DataFrame, **new_columns: Column) -> DataFrame:
    """Reverse :func:`pack_row` and add ``new_columns``, replacing any columns of the same name."""
    names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in new_columns
    ]
    aliased_columns = [column.alias(name) for name, column in new_columns.items()]
    return df.select(*(column_at("row", name) for name in names), *aliased_columns)


def rank_within_groups(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add a gapless, zero-based ``rank`` within each of a bounded number of groups of any size.

    Each group is split into a number of slices proportional to its size by hashing the first
    ``order`` column. Only row counts are collected to the driver. ``df`` is scanned three times,
    ``keys`` must not contain nulls, and ``order`` must have no ties.
    """
    spark = df.sparkSession
    key_ddl = df.select(*keys).schema.toNullable().toDDL()
    group_sizes = df.groupBy(*keys).count().collect()
    n_rows = sum(size for *_, size in group_sizes)
    n_slices = GROUPS_PER_TASK * max(
        get_parallelism(spark), choose_partition_count(spark, n_rows)
    )
    slice_counts = [
        (*group, 1 + size * n_slices // n_rows) for *group, size in group_sizes
    ]
    sliced_df = df.join(
        F.broadcast(create_small_df(spark, slice_counts, f"{key_ddl}, n_slices long")),
        list(keys),
    )
    sliced_df = sliced_df.withColumn(
        "slice", F.pmod(F.xxhash64(order[0], *keys), "n_slices")
    )

    offsets, running_counts = [], Counter()
    for *group, slice_id, size in sorted(
        sliced_df.groupBy(*keys, "slice").count().collect()
    ):
        offsets.append((*group, slice_id, running_counts[*group]))
        running_counts[*group] += size
    offsets = F.broadcast(
        create_small_df(spark, offsets, f"{key_ddl}, slice long, first_rank long")
    )
    local_rank = (
        F.row_number().over(Window.partitionBy(*keys, "slice").orderBy(*order)) - 1
    )
    ranked_df = sliced_df.join(offsets, [*keys, "slice"]).withColumn(
        "rank", F.col("first_rank") + local_rank
    )
    return ranked_df.drop("n_slices", "slice", "first_rank")
