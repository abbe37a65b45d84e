"""Helpers for building column expressions from a table's schema."""

from __future__ import annotations

import json
import operator
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType

from tablerecon.errors import SchemaMismatch

Term = TypeVar("Term")


@dataclass(frozen=True, eq=False)
class TypedColumn:
    """A column expression with its name and data type, which a plain ``Column`` does not expose."""

    name: str
    value: Column
    type: DataType

    def with_value(self, value: Column) -> TypedColumn:
        return replace(self, value=value)


def quote_column(*path: str) -> str:
    """Quote a column name or nested field path, handling embedded dots and backticks."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in path)


def quote_columns(names: Iterable[str]) -> list[str]:
    """Apply :func:`quote_column` to each top-level column name."""
    return [quote_column(name) for name in names]


def column_at(*path: str) -> Column:
    """Like ``F.col``, but safe for arbitrary column names from a user's table."""
    return F.col(quote_column(*path))


def find_field(schema: StructType, name: str) -> StructField | None:
    """Look up a field by name, case-insensitively as in SQL."""
    return next((field for field in schema if field.name.lower() == name.lower()), None)


def require_fields(schema: StructType, names: Collection[str]) -> list[StructField]:
    """Return the named fields in the given order, or raise one error listing all missing names."""
    fields = [find_field(schema, name) for name in names]
    if missing := [name for name, field in zip(names, fields) if field is None]:
        raise SchemaMismatch(f"no such column: {', '.join(missing)}")
    return fields


def get_typed_columns(
    df: DataFrame,
    names: Collection[str] | None = None,
    *,
    without: Iterable[str] = (),
    within: str | None = None,
    alias: str | None = None,
) -> list[TypedColumn]:
    """Return the named columns of a DataFrame, defaulting to all columns in schema order.

    :param without: columns to exclude.
    :param within: a struct column whose fields are used instead of the top-level columns.
    :param alias: the DataFrame's alias in the join where the columns are used.
    """
    schema = df.schema[within].dataType if within else df.schema
    qualifiers = [qualifier for qualifier in (alias, within) if qualifier]
    excluded = {name.lower() for name in without}
    return [
        TypedColumn(field.name, column_at(*qualifiers, field.name), field.dataType)
        for field in (schema if names is None else require_fields(schema, names))
        if field.name.lower() not in excluded
    ]


def get_typed_column(
    df: DataFrame, name: str, *, within: str | None = None
) -> TypedColumn:
    """Single-column version of :func:`get_typed_columns`."""
    return get_typed_columns(df, [name], within=within)[0]


def alias_columns(columns: Iterable[TypedColumn], prefix: str = "") -> list[Column]:
    """Alias each expression to its name, with an optional prefix, for use in ``select``."""
    return [column.value.alias(prefix + column.name) for column in columns]


def to_struct(columns: Iterable[TypedColumn]) -> Column:
    """Pack the columns into a single struct."""
    return F.struct(*alias_columns(columns))


def constant_array(items: Iterable, element_type: str) -> Column:
    """Build a constant array. Unlike ``F.lit``, this takes one JVM call regardless of length."""
    return F.from_json(F.lit(json.dumps(list(items))), f"array<{element_type}>")


def count_boundaries_below(value: Column, boundaries: Sequence[int]) -> Column:
    """Count the sorted boundaries that are less than ``value``, using binary search."""
    steps = [2**power for power in range(len(boundaries).bit_length(), -1, -1)]
    boundary_array = constant_array(boundaries, "bigint")

    def advance(count: Column, step: Column) -> Column:
        is_below = F.get(boundary_array, count + step - 1) < value
        return F.when(is_below, count + step).otherwise(count)

    return F.aggregate(constant_array(steps, "int"), F.lit(0), advance)


def reduce_balanced(
    combine: Callable[[Term, Term], Term], terms: Sequence[Term]
) -> Term:
    """Reduce terms as a balanced tree; a chain of a thousand terms overflows Spark's stack."""
    if len(terms) <= 1:
        return terms[0]
    middle = len(terms) // 2
    return combine(
        reduce_balanced(combine, terms[:middle]),
        reduce_balanced(combine, terms[middle:]),
    )


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND; true if there are none."""
    return reduce_balanced(operator.and_, list(conditions) or [F.lit(True)])


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR; false if there are none."""
    return reduce_balanced(operator.or_, list(conditions) or [F.lit(False)])


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns."""
    return reduce_balanced(operator.add, list(columns) or [F.lit(0)])


def any_null(names: Iterable[str]) -> Column:
    """Return true where at least one of the named columns is null."""
    return any_of(F.isnull(quote_column(name)) for name in names)


def failed_check_names(checks: Mapping[str, Column]) -> Column:
    """Return an array of the names of checks that are false or null, in the given order."""
    # Unlike array_compact, array_remove keeps the projection in whole-stage codegen.
    names = [
        F.when(condition, "").otherwise(name) for name, condition in checks.items()
    ]
    return F.array_remove(F.array(*names or [F.lit("")]), "")


def make_nullable(data_type: DataType) -> DataType:
    """Make a type nullable at every nesting level, as required for a cast target."""
    is_nested = isinstance(data_type, (ArrayType, MapType, StructType))
    return data_type.toNullable() if is_nested else data_type


def contains_type(data_type: DataType, predicate: Callable[[DataType], bool]) -> bool:
    """Return whether a type, or any type nested in it, matches the predicate."""
    match data_type:
        case StructType():
            child_types = [field.dataType for field in data_type]
        case ArrayType():
            child_types = [data_type.elementType]
        case MapType():
            child_types = [data_type.keyType, data_type.valueType]
        case _:
            child_types = []
    return predicate(data_type) or any(
        contains_type(child_type, predicate) for child_type in child_types
    )
