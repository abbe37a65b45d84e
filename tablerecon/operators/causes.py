"""Classify differences by cause, to separate benign or systematic ones from real edits."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, TimestampNTZType, TimestampType

from tablerecon.functions.columns import TypedColumn, get_typed_columns
from tablerecon.functions.equality import Rule
from tablerecon.functions.text import CHECKSUM_NULL_MARKER, ROW_NULL_MARKER, canonical
from tablerecon.functions.times import epoch_micros
from tablerecon.operators.diff import get_key_names

NULL_LIKE_STRINGS = ("", "NULL", CHECKSUM_NULL_MARKER, ROW_NULL_MARKER)


def classify_text_differences(cells: DataFrame) -> DataFrame:
    """Add a ``cause`` to each differing text cell from :func:`~tablerecon.diff_cells`.

    Causes are checked in this order: ``null_lookalike``, ``one_null``, ``white_space``,
    ``letter_case``, ``unicode_form``, ``encoding`` (UTF-8 read as Latin-1), ``truncated``,
    and otherwise ``edited``.
    """
    new = F.col("source_value")
    old = F.col("target_value")
    either_null = new.isNull() | old.isNull()
    cause = (
        F.when(
            either_null & F.coalesce(new, old).isin(*NULL_LIKE_STRINGS),
            "null_lookalike",
        )
        .when(either_null, "one_null")
        .when(_remove_whitespace(new) == _remove_whitespace(old), "white_space")
        .when(F.lower(new) == F.lower(old), "letter_case")
        .when(_normalize_nfc(new) == _normalize_nfc(old), "unicode_form")
        .when(F.decode(new.cast("binary"), "ISO-8859-1") == old, "encoding")
        .when(new.startswith(old), "truncated")
        .otherwise("edited")
    )
    return cells.withColumn("cause", cause)


def check_tolerances(changes: DataFrame, tolerances: Mapping[str, Rule]) -> DataFrame:
    """Return the key, ``column_name`` and ``within_tolerance`` per changed cell with a tolerance."""
    new, old = (
        get_typed_columns(changes, tolerances, within=side) for side in ("new", "old")
    )
    column_name = F.col("column_name")
    checks = (
        F.when(column_name == new_column.name, rule(new_column.value, old_column.value))
        for new_column, old_column, rule in zip(new, old, tolerances.values())
    )
    return (
        changes.withColumn("column_name", F.explode("changed"))
        .filter(column_name.isin([column.name for column in new]))
        .select(
            "key.*",
            column_name,
            F.coalesce(*checks, F.lit(False)).alias("within_tolerance"),
        )
    )


def moved_values(changes: DataFrame) -> DataFrame:
    """Count source values that appear in the wrong target column, e.g. after a bad import.

    A value has moved if both columns differ and the target's text in ``found_in`` equals the
    source's in ``column_name``. Returns these two columns, ``n_rows`` and ``first_key``.
    """
    new = get_typed_columns(changes, without=get_key_names(changes), within="new")
    old = get_typed_columns(changes, [column.name for column in new], within="old")
    cells = [
        F.struct(
            F.lit(new_column.name).alias("name"),
            canonical(new_column).alias("new_text"),
            canonical(old_column).alias("old_text"),
        )
        for new_column, old_column in zip(new, old)
    ]
    changed_cells = F.filter(
        F.array(*cells), lambda cell: F.array_contains("changed", cell["name"])
    )
    matching_cells = F.filter(
        "cells", lambda other: other["old_text"] == F.col("cell.new_text")
    )
    return (
        changes.filter(F.size("changed") > 1)
        .select("key", changed_cells.alias("cells"))
        .withColumn("cell", F.explode("cells"))
        .withColumn("found_in", F.explode(matching_cells["name"]))
        .groupBy(F.col("cell.name").alias("column_name"), "found_in")
        .agg(F.count("*").alias("n_rows"), F.min("key").alias("first_key"))
    )


def systematic_shifts(changes: DataFrame, min_rows: int = 2) -> DataFrame:
    """Find recurring offsets between source and target in integer, date and timestamp columns.

    The same offset in many rows suggests a systematic cause, such as a wrong time zone, rather
    than edits. Returns ``column_name``, ``shift`` (source minus target) in ``unit``,
    ``n_rows``, and the ``first_key`` and ``last_key`` with that offset.
    """
    new = get_typed_columns(changes, within="new")
    old = get_typed_columns(changes, [column.name for column in new], within="old")
    column_name = F.col("column_name")
    shifts = [
        F.when(column_name == new_column.name, _value_delta(new_column, old_column))
        for new_column, old_column in zip(new, old)
    ]
    return (
        changes.withColumn("column_name", F.explode("changed"))
        .withColumn("amount", F.coalesce(*shifts))
        .filter(F.isnotnull("amount.shift"))
        .groupBy(column_name, "amount.shift", "amount.unit")
        .agg(
            F.count("*").alias("n_rows"),
            F.min("key").alias("first_key"),
            F.max("key").alias("last_key"),
        )
        .filter(F.col("n_rows") >= min_rows)
    )


def _value_delta(new: TypedColumn, old: TypedColumn) -> Column:
    """Return ``new - old`` as a ``shift``/``unit`` struct; ``shift`` is null for unsupported types."""
    match new.type:
        case IntegralType():
            shift = F.try_subtract(new.value.cast("long"), old.value.cast("long"))
            unit = "one"
        case DateType():
            shift = F.date_diff(new.value, old.value)
            unit = "day"
        case TimestampType() | TimestampNTZType():
            shift = F.try_subtract(epoch_micros(new), epoch_micros(old))
            unit = "microsecond"
        case _:
            shift, unit = F.lit(None), ""
    return F.struct(shift.cast("long").alias("shift"), F.lit(unit).alias("unit"))


def _remove_whitespace(text: Column) -> Column:
    return F.regexp_replace(text, "[ \t\r\n]+", "")


def _normalize_nfc(text: Column) -> Column:
    """Normalize text to Unicode NFC using the ICU library that Spark bundles for collations."""
    normalizer_class = F.lit("com.ibm.icu.text.Normalizer")
    return F.java_method(normalizer_class, F.lit("compose"), text, F.lit(False))
