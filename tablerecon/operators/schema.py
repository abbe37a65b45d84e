"""Match tables and align schemas between two databases.

The source determines what is compared. Names are matched case-insensitively and regardless of
position, and target-only tables and columns are left untouched.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    LongType,
    MapType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tablerecon.errors import InvalidKey, SchemaMismatch
from tablerecon.frames import prepend_labels, union_all
from tablerecon.functions.columns import (
    column_at,
    constant_array,
    find_field,
    make_nullable,
    quote_column,
)
from tablerecon.model import Database, TablePair, TableSpec

SIDES = ("source", "target")

_INTEGER_DIGITS = {ByteType(): 3, ShortType(): 5, IntegerType(): 10, LongType(): 19}
_EXACT_FLOAT_DIGITS = {FloatType(): 7, DoubleType(): 15}


@dataclass(frozen=True)
class ColumnMatch:
    """A column's field in the source and target schemas, or ``None`` where it is missing."""

    source: StructField | None
    target: StructField | None

    @property
    def name(self) -> str:
        return (self.source or self.target).name

    @property
    def status(self) -> str:
        """One of ``same``, ``widened``, ``incompatible``, ``missing`` or ``target_only``."""
        if self.source is None:
            return "target_only"
        if self.target is None:
            return "missing"
        if self.source.dataType.simpleString() == self.target.dataType.simpleString():
            return "same"
        common_type = wider_type(self.source.dataType, self.target.dataType)
        return "incompatible" if common_type is None else "widened"


def wider_type(left: DataType, right: DataType) -> DataType | None:
    """Return whichever type can losslessly represent the other, or ``None`` if neither can."""
    if _can_widen_from(left, right):
        return left
    return right if _can_widen_from(right, left) else None


def match_columns(source: StructType, target: StructType) -> list[ColumnMatch]:
    """Match columns by name, returning source columns in order, then target-only columns."""
    source_matches = [
        ColumnMatch(field, find_field(target, field.name)) for field in source
    ]
    target_only = [
        ColumnMatch(None, field)
        for field in target
        if not find_field(source, field.name)
    ]
    return source_matches + target_only


def align_columns(
    source: DataFrame, target: DataFrame, keep_target_layout: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Align both sides to the source's column names and order, casting to the wider type.

    With ``keep_target_layout``, the target retains its column order and target-only columns.
    """
    if errors := _find_column_errors(source.schema, target.schema):
        raise SchemaMismatch("; ".join(errors))
    source_fields, target_fields = {}, {}
    if keep_target_layout:
        target_fields = {field.name: field for field in target.schema}
    for field in source.schema:
        target_field = find_field(target.schema, field.name)
        common_field = StructField(
            field.name, wider_type(field.dataType, target_field.dataType)
        )
        source_fields[field.name] = target_fields[target_field.name] = common_field
    return _cast_to_schema(source, source_fields), _cast_to_schema(
        target, target_fields
    )


def align_pair(pair: TablePair) -> TablePair:
    """Apply :func:`align_columns` to a table pair."""
    return TablePair(pair.spec, *align_columns(pair.source, pair.target))


def pair_tables(
    source: Database, target: Database, check: bool = True
) -> list[TablePair]:
    """Pair every source table with its target table, sorted by name.

    All missing tables and invalid columns are reported in one error before any data is read. With
    ``check=False`` only missing tables raise, so that reports can describe the other mismatches.
    """
    pairs, errors = [], []
    for name, table in sorted(source.tables.items()):
        target_table = target.find(name)
        if target_table is None:
            errors.append(f"table {name} is missing from the target")
            continue
        spec, schema = table.spec, table.rows.schema
        if check:
            table_errors = _find_column_errors(
                schema, target_table.rows.schema
            ) + _find_spec_errors(spec, schema)
            errors += [f"table {name}: {error}" for error in table_errors]
        keys = _sort_by_schema_order(schema, spec.keys)
        unique = _sort_by_schema_order(schema, spec.unique)
        spec = replace(spec, name=name, keys=keys, unique=unique)
        pairs.append(TablePair(spec, table.rows, target_table.rows))
    if errors:
        raise SchemaMismatch("; ".join(errors))
    if check and (keyless_tables := [pair.name for pair in pairs if not pair.keys]):
        raise InvalidKey(f"no primary key is declared for: {', '.join(keyless_tables)}")
    return pairs


def compare_schemas(pairs: Sequence[TablePair]) -> DataFrame:
    """Return one row per table column with its status and per-side position, type and null count."""
    schema_dfs = [_describe_side_schema(pair, side) for pair in pairs for side in SIDES]
    pivot_aggs = [
        F.max(F.when(F.col("side") == side, F.col(attribute))).alias(
            f"{side}_{attribute}"
        )
        for attribute in ("position", "type", "nulls")
        for side in SIDES
    ]
    return (
        union_all(schema_dfs)
        .groupBy("table_name", "column_name")
        .agg(
            *pivot_aggs,
            F.max("is_key").alias("is_key"),
            F.max("status").alias("status"),
        )
    )


def _describe_side_schema(pair: TablePair, side: str) -> DataFrame:
    df = getattr(pair, side)
    keys = {key.lower() for key in pair.keys}
    matches = match_columns(pair.source.schema, pair.target.schema)
    statuses = {match.name.lower(): match.status for match in matches}
    column_metadata = (
        {
            "column_name": name.lower(),
            "position": position,
            "type": type_name,
            "is_key": name.lower() in keys,
            "status": statuses[name.lower()],
        }
        for position, (name, type_name) in enumerate(df.dtypes, start=1)
    )
    metadata_schema = "column_name: string, position: int, type: string, is_key: boolean, status: string"
    metadata_array = constant_array(column_metadata, f"struct<{metadata_schema}>")
    null_counts = F.array(
        *(F.count_if(F.isnull(quote_column(name))) for name in df.columns)
    )
    metadata_df = (
        df.agg(metadata_array.alias("declared"), null_counts.alias("nulls"))
        .select(F.inline(F.arrays_zip("declared", "nulls")))
        .select("declared.*", "nulls")
    )
    return prepend_labels(metadata_df, table_name=pair.name, side=side)


def _find_column_errors(source: StructType, target: StructType) -> list[str]:
    errors = []
    for match in match_columns(source, target):
        if match.status == "missing":
            errors.append(f"column {match.name} is missing from the target")
        elif match.status == "incompatible":
            errors.append(
                f"column {match.name} is {match.source.dataType.simpleString()} in the source "
                f"but {match.target.dataType.simpleString()} in the target"
            )
    return errors


def _find_spec_errors(spec: TableSpec, schema: StructType) -> list[str]:
    errors = [
        f"declared column {column} is missing from the source"
        for column in (*spec.keys, *spec.unique, *spec.rules, *spec.ignore)
        if not find_field(schema, column)
    ]
    if spec.as_set and len(_sort_by_schema_order(schema, spec.keys)) < len(schema):
        errors.append("it is declared a set but has columns outside its key")
    return errors


def _sort_by_schema_order(
    schema: StructType, columns: Sequence[str]
) -> tuple[str, ...]:
    lowercase_names = {name.lower() for name in columns}
    return tuple(
        field.name for field in schema if field.name.lower() in lowercase_names
    )


def _cast_to_schema(df: DataFrame, fields: dict[str, StructField]) -> DataFrame:
    """Select each column keyed in ``fields``, renaming and casting it to match its field."""
    expected_dtypes = [
        (field.name, field.dataType.simpleString()) for field in fields.values()
    ]
    if expected_dtypes == df.dtypes:
        return df
    current_dtypes = dict(df.dtypes)
    columns = []
    for name, field in fields.items():
        column = column_at(name)
        if current_dtypes[name] != field.dataType.simpleString():
            column = column.cast(make_nullable(field.dataType))
        columns.append(column.alias(field.name))
    return df.select(*columns)


def _can_widen_from(wide: DataType, narrow: DataType) -> bool:
    match wide, narrow:
        case StringType(), StringType():
            return True
        case IntegralType(), IntegralType():
            return _INTEGER_DIGITS[wide] >= _INTEGER_DIGITS[narrow]
        case IntegralType(), DecimalType():
            return narrow.scale == 0 and narrow.precision < _INTEGER_DIGITS[wide]
        case DecimalType(), IntegralType():
            return wide.precision - wide.scale >= _INTEGER_DIGITS[narrow]
        case DecimalType(), DecimalType():
            integer_digits_fit = (
                wide.precision - wide.scale >= narrow.precision - narrow.scale
            )
            return integer_digits_fit and wide.scale >= narrow.scale
        case FloatType() | DoubleType(), IntegralType():
            return _EXACT_FLOAT_DIGITS[wide] >= _INTEGER_DIGITS[narrow]
        case (DoubleType(), FloatType()) | (TimestampNTZType(), DateType()):
            return True
        case ArrayType(), ArrayType():
            return _can_widen_from(wide.elementType, narrow.elementType)
        case MapType(), MapType():
            return _can_widen_from(wide.keyType, narrow.keyType) and _can_widen_from(
                wide.valueType, narrow.valueType
            )
        case StructType(), StructType():
            return len(wide) == len(narrow) and all(
                left.name.lower() == right.name.lower()
                and _can_widen_from(left.dataType, right.dataType)
                for left, right in zip(wide, narrow)
            )
    return wide == narrow
