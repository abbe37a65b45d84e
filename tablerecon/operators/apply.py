"""Apply change sets to DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tablerecon.functions.columns import (
    TypedColumn,
    alias_columns,
    column_at,
    get_typed_column,
    get_typed_columns,
    find_field,
    make_nullable,
    quote_columns,
    to_struct,
)
from tablerecon.functions.equality import exactly_equal
from tablerecon.model import DELETE, INSERT, UPDATE
from tablerecon.operators.diff import diff_table, get_key_names
from tablerecon.operators.rowsets import rows_in_both, rows_to_insert
from tablerecon.operators.schema import align_columns, wider_type
from tablerecon.sources.scratch import materialize


def apply_changes(
    target: DataFrame, changes: DataFrame, op_column: str | None = None
) -> DataFrame:
    """Apply a change set to the target, preserving the target's schema. This is idempotent.

    Target-only columns keep their values and are null in inserted rows. ``op_column`` adds a column
    with the operation applied to each row: ``insert``, ``update`` or ``none``. If the target's type
    would truncate or round a value, the job fails with an error that names the column.

    ``changes`` is read several times, so it should be materialized. That also gives Spark its
    size, so the target need not be shuffled if the changed keys are few enough to broadcast.
    """
    keys = get_key_names(changes)
    source_schema = changes.schema["new"].dataType
    affected_keys = _get_affected_keys(changes)
    unchanged = rows_to_insert(target, affected_keys, keys)

    upserts = changes.filter(F.col("op").isin(INSERT, UPDATE))
    if target_only_columns := get_typed_columns(target, without=source_schema.names):
        preserved = target.select(
            *quote_columns(keys), to_struct(target_only_columns).alias("__own")
        ).join(affected_keys, keys)
        upserts = upserts.join(
            preserved.select(F.col("__key").alias("key"), "__own"), "key", "left"
        )
    columns = [
        (
            _cast_lossless(get_typed_column(changes, field.name, within="new"), field)
            if find_field(source_schema, field.name)
            else column_at("__own", field.name)
        )
        for field in target.schema
    ]
    if op_column:
        unchanged = unchanged.withColumn(op_column, F.lit("none"))
        columns.append(F.col("op"))
    return unchanged.union(upserts.select(*columns))


def upsert(source: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge the source into the target without deleting any rows.

    Adds ``outcome``: ``inserted``, ``updated``, ``unchanged``, or ``retired`` for a row that
    is no longer in the source.
    """
    changes = diff_table(
        source, target, keys, keep_identical=True, keep_target_layout=True
    )
    op = F.col("op")
    merged_columns = [
        (
            old.with_value(
                F.when(op == DELETE, old.value).otherwise(column_at("new", old.name))
            )
            if find_field(source.schema, old.name)
            else old
        )
        for old in get_typed_columns(changes, within="old")
    ]
    outcome = (
        F.when(op == INSERT, "inserted")
        .when(op == UPDATE, "updated")
        .when(op == DELETE, "retired")
        .otherwise("unchanged")
    )
    return changes.select(*alias_columns(merged_columns), outcome.alias("outcome"))


def diff_in_scope(
    source: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    column: str,
    in_scope: Callable[[Column], Column],
) -> DataFrame:
    """Return the changes for keys whose ``column`` satisfies ``in_scope`` on at least one side.

    Filtering each side independently would report a row that moved into or out of scope as an
    insert or a delete. So the predicate, which is pushed down to the scans, only selects keys,
    and their full rows are then compared. Adds ``source_in_scope`` and ``target_in_scope`` to the
    change set.
    """
    source, target = align_columns(source, target)
    source_keys, target_keys = (
        df.filter(in_scope(column_at(column))).select(*quote_columns(keys))
        for df in (source, target)
    )
    scoped_keys = materialize(source_keys.union(target_keys), "keys-in-scope")
    source, target = (rows_in_both(df, scoped_keys, keys) for df in (source, target))

    def is_in_scope(side: str) -> Column:
        return F.isnotnull(side) & in_scope(column_at(side, column)).eqNullSafe(True)

    return diff_table(source, target, keys).withColumns(
        {"source_in_scope": is_in_scope("new"), "target_in_scope": is_in_scope("old")}
    )


def _cast_lossless(column: TypedColumn, field: StructField) -> Column:
    """Cast a column to the target field's type, failing the job if a value does not round-trip."""
    target_type = make_nullable(field.dataType)
    if wider_type(field.dataType, column.type) == field.dataType:
        return column.value.cast(target_type)
    narrowed = column.value.try_cast(target_type)
    is_lossless = exactly_equal(
        column, column.with_value(narrowed.cast(make_nullable(column.type)))
    )
    error_prefix = f"column {field.name} is {target_type.simpleString()} in the target and cannot hold "
    cast_error = F.raise_error(
        F.concat(F.lit(error_prefix), column.value.cast("string"))
    )
    return F.when(is_lossless, narrowed).otherwise(cast_error)


def _get_affected_keys(changes: DataFrame) -> DataFrame:
    """Return every key that a changed row may have in the target, with the change's ``__key``.

    With key normalization (``fold_key``), a row's old and new keys can differ. The target may hold
    either one, depending on whether the change has already been applied.
    """
    op = F.col("op")
    change_key = F.col("key").alias("__key")
    new, old = (
        get_typed_columns(changes, get_key_names(changes), within=side)
        for side in ("new", "old")
    )
    key_changed = (op == UPDATE) & (to_struct(new) != to_struct(old))
    upserted_keys = changes.filter(op.isin(INSERT, UPDATE)).select(
        *alias_columns(new), change_key
    )
    removed_keys = changes.filter((op == DELETE) | key_changed).select(
        *alias_columns(old), change_key
    )
    return upserted_keys.union(removed_keys)
