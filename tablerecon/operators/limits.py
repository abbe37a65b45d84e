"""Detect changes that a target with narrower column types would truncate, round or reject."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablerecon.functions.columns import get_typed_columns, failed_check_names
from tablerecon.operators.diff import written_value

ValueConstraint = Callable[[Column], Column]
"""A predicate that checks whether the target can store a value. Nulls always pass."""


def text_constraint(
    max_characters: int, only_basic_plane: bool = False
) -> ValueConstraint:
    """Build a constraint that limits text to ``max_characters`` code points.

    ``only_basic_plane`` also rejects code points above U+FFFF, which a three-byte character set
    cannot store.
    """

    def is_valid(text: Column) -> Column:
        length_ok = F.length(text) <= max_characters
        return (
            length_ok & ~text.rlike(r"[\x{10000}-\x{10FFFF}]")
            if only_basic_plane
            else length_ok
        )

    return is_valid


def range_constraint(min_value: int, max_value: int) -> ValueConstraint:
    """Build a constraint that limits numbers to an inclusive range."""
    return lambda value: value.between(min_value, max_value)


def whole_seconds(moment: Column) -> Column:
    """Check that a timestamp has no fractional seconds."""
    return F.extract(F.lit("SECOND"), moment) % 1 == 0


def with_constraint_violations(
    changes: DataFrame, constraints: Mapping[str, ValueConstraint]
) -> DataFrame:
    """Add ``unfit``: the columns, in schema order, whose value to be written violates a constraint."""
    constrained_cols = get_typed_columns(changes, list(constraints), within="new")
    checks = {}
    for column, constraint in zip(constrained_cols, constraints.values()):
        checks[column.name] = F.isnull(written_value(column.name)) | constraint(
            column.value
        )
    ordered_checks = {
        name: checks[name]
        for name in changes.schema["new"].dataType.names
        if name in checks
    }
    return changes.withColumn("unfit", failed_check_names(ordered_checks))
