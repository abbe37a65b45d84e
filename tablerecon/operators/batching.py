"""Batch rows into multi-row INSERT statements."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablerecon.functions.columns import get_typed_columns, quote_columns, to_struct
from tablerecon.functions.hashing import digest_fraction, key_digest, fast_hash
from tablerecon.functions.ranges import integer_div
from tablerecon.model import TableSpec
from tablerecon.operators.ordering import add_row_numbers, choose_partition_count
from tablerecon.operators.statements import (
    DEFAULT_BATCH_SIZE,
    ScriptStyle,
    render_insert_header,
    render_value_list,
)
from tablerecon.sources.scratch import materialize


def assign_insert_batches(
    df: DataFrame, keys: Sequence[str], batch_size: int = DEFAULT_BATCH_SIZE
) -> DataFrame:
    """Add zero-based ``batch_id`` and ``batch_pos`` columns in key-hash order.

    Every batch but the last is full, and none is empty. The input, usually the result of a
    join, is materialized first because both the count and the sort read it.
    """
    hashed = materialize(
        df.withColumn("__hash", key_digest(get_typed_columns(df, keys))), "new-rows"
    )
    hash_fraction = digest_fraction(F.col("__hash"))
    sort_columns = ["__hash", *quote_columns(keys)]
    row_index = F.col("__row_no") - 1
    return add_row_numbers(
        hashed, "__row_no", hash_fraction, sort_columns, hashed.count()
    ).select(
        *quote_columns(df.columns),
        integer_div(row_index, batch_size).alias("batch_id"),
        (row_index % batch_size).cast("int").alias("batch_pos"),
    )


def build_bulk_insert_statements(
    df: DataFrame, spec: TableSpec, style: ScriptStyle = ScriptStyle()
) -> DataFrame:
    """Return ``batch_id``, ``n_rows`` and ``statement`` for fixed-size batches of the input rows."""
    header = F.lit(render_insert_header(spec.name, df.columns, style))
    value_list = render_value_list(get_typed_columns(df), style.quote_all).alias("text")
    return (
        assign_insert_batches(df, spec.keys, style.batch_size)
        .select("batch_id", "batch_pos", value_list)
        .groupBy("batch_id")
        .agg(*bulk_statement_aggregates(header, order="batch_pos"))
    )


def assign_size_limited_batches(
    df: DataFrame,
    keys: Sequence[str],
    max_bytes: int,
    style: ScriptStyle = ScriptStyle(),
) -> DataFrame:
    """Assign rows to batches whose value lists stay within ``max_bytes`` and the row limit.

    Greedy bin packing is sequential, so rows are instead hash-partitioned by key into slices.
    Within a slice, the running total of row sizes is divided into buckets of two thirds of the
    limit, and each row is batched by the bucket that contains its start offset. Rows larger than a
    third of the limit get their own batch, so no batch overflows and no row is split. This uses at
    most three times as many batches as an optimal packing.

    Returns ``key``, ``text``, ``n_bytes``, ``oversized``, ``slice`` and a unique ``batch_id``.
    """
    n_rows, row_limit = df.count(), style.batch_size
    n_slices = min(
        choose_partition_count(df.sparkSession, n_rows), 1 + n_rows // row_limit
    )
    key_columns = get_typed_columns(df, keys)
    sized = df.select(
        to_struct(key_columns).alias("key"),
        F.pmod(fast_hash(key_columns), F.lit(n_slices)).cast("int").alias("slice"),
        render_value_list(get_typed_columns(df), style.quote_all).alias("text"),
    ).withColumn("n_bytes", F.octet_length("text").cast("long"))

    # Scale sizes by the row limit, so that even a short row takes up 1 / row_limit of a bucket.
    n_bytes = F.col("n_bytes")
    bucket_bytes = max_bytes - max_bytes // 3
    needs_own_batch = n_bytes > max_bytes // 3
    scaled_size = F.when(
        ~needs_own_batch, F.greatest(n_bytes * row_limit, F.lit(bucket_bytes))
    )
    running_window = (
        Window.partitionBy("slice")
        .orderBy("key")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    shared_batch_no = integer_div(
        F.sum(scaled_size).over(running_window) - scaled_size, bucket_bytes * row_limit
    )
    single_row_batch_no = F.count_if(needs_own_batch).over(running_window)
    batch_in_slice = F.when(needs_own_batch, 2 * single_row_batch_no - 1).otherwise(
        2 * shared_batch_no
    )
    return sized.repartitionById(n_slices, "slice").select(
        "key",
        "text",
        "n_bytes",
        (n_bytes > max_bytes).alias("oversized"),
        "slice",
        (batch_in_slice * n_slices + F.col("slice")).alias("batch_id"),
    )


def build_size_limited_statements(batched: DataFrame, header: str) -> DataFrame:
    """Build one statement per batch from the output of :func:`assign_size_limited_batches`.

    Returns ``batch_id``, ``n_rows``, ``statement`` and ``members``, which lists the ``key``,
    ``n_bytes`` and ``oversized`` of each row in the batch.
    """
    members = F.collect_list(F.struct("key", "n_bytes", "oversized")).alias("members")
    # Grouping by the slice too reuses the existing partitioning and avoids a shuffle.
    batches = batched.groupBy("slice", "batch_id")
    return batches.agg(
        *bulk_statement_aggregates(F.lit(header), order="key"), members
    ).drop("slice")


def bulk_statement_aggregates(header: Column, order: str) -> list[Column]:
    """Return the ``n_rows`` and ``statement`` aggregates over the ``text`` of one small batch."""
    entries = F.collect_list(F.struct(F.col(order).alias("place"), "text"))
    value_lists = F.array_join(F.sort_array(entries)["text"], ",\n")
    return [
        F.count("*").cast("int").alias("n_rows"),
        F.concat(header, value_lists, F.lit(";")).alias("statement"),
    ]
