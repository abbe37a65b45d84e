"""Value comparison: exact equality by default, or a caller-supplied comparison rule."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, MapType, StringType, VariantType

from tablerecon.functions.columns import TypedColumn, contains_type
from tablerecon.functions.text import canonical

Rule = Callable[[Column, Column], Column]
"""A predicate that decides whether a source value and a target value match.

Exactly equal values always match, and a null result counts as a mismatch, so a rule
only needs to describe the differences that it tolerates.
"""


def comparable(column: TypedColumn) -> TypedColumn:
    """Return a form that Spark can compare, join and group exactly; usually the column itself."""
    if contains_type(column.type, _lacks_exact_equality):
        return TypedColumn(column.name, canonical(column), StringType())
    return column


def exactly_equal(left: TypedColumn, right: TypedColumn) -> Column:
    """Test null-safe deep equality: null equals only null, NaN equals NaN, -0.0 equals 0.0."""
    return F.equal_null(comparable(left).value, comparable(right).value)


def fold_case(text: Column) -> Column:
    """Lowercase a string and trim trailing spaces, to mimic a case-insensitive collation."""
    return F.rtrim(F.lower(text))


def equal_after(normalise: Callable[[Column], Column]) -> Rule:
    """Match values that are equal after applying ``normalise``."""
    return lambda source, target: normalise(source).eqNullSafe(normalise(target))


def within(tolerance: int | float | Decimal | timedelta) -> Rule:
    """Match numbers, dates or timestamps whose absolute difference is at most ``tolerance``."""
    return lambda source, target: F.try_subtract(source, target).between(
        F.lit(-tolerance), F.lit(tolerance)
    )


def differs_by_exactly(offset: int | Decimal | timedelta) -> Rule:
    """Match values that differ by exactly ``offset`` in either direction, but not by less."""
    return lambda source, target: F.abs(F.try_subtract(source, target)) == F.lit(offset)


def instants_within(tolerance: timedelta) -> Rule:
    """Match instants at most ``tolerance`` apart, even across DST changes in the session zone."""
    within_tolerance = within(tolerance // timedelta(microseconds=1))
    return lambda source, target: within_tolerance(
        F.unix_micros(source), F.unix_micros(target)
    )


def within_share(share: float) -> Rule:
    """Match finite numbers within a relative tolerance: ``share`` of the larger absolute value."""

    def rule(source: Column, target: Column) -> Column:
        # NaN sorts above infinity, so a single upper bound excludes both.
        max_abs = F.greatest(F.abs(source), F.abs(target))
        return (max_abs < float("inf")) & (F.abs(source - target) <= max_abs * share)

    return rule


def _lacks_exact_equality(data_type: DataType) -> bool:
    if isinstance(data_type, StringType):
        return not data_type.isUTF8BinaryCollation()
    return isinstance(data_type, (MapType, VariantType))
