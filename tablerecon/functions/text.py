"""Canonical string representation of values, and encodings that serialise a row to one string.

Hashes, checksums, scripts and exports all use this representation, so it does not depend on the
session time zone or ANSI mode. Within a column, two strings are equal if and only if the
values are.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    MapType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from tablerecon.functions.columns import TypedColumn, contains_type
from tablerecon.functions.times import to_timestamp_ntz

# Sentinels that represent null in row fingerprints and table checksums.
ROW_NULL_MARKER = "#~NULL~#"
CHECKSUM_NULL_MARKER = "#NULL#"

_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
_DATE_PATTERN = r"[+-]?\d{4,}-\d\d-\d\d"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r" \d\d:\d\d:\d\d(?:\.\d{1,6})?"
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "mode": "FAILFAST",
    "timeZone": "UTC",
    "timestampFormat": _TIMESTAMP_FORMAT,
    "timestampNTZFormat": _TIMESTAMP_FORMAT,
}

RowEncoding = Callable[[Sequence[TypedColumn]], Column]
"""Serialises the values of a row to a single string."""


def canonical(column: TypedColumn) -> Column:
    """Return the canonical string of a value, preserving nulls.

    Booleans are 1 or 0, binary is uppercase hex, timestamps have microsecond precision, instants
    are in UTC, -0.0 is normalised to 0.0, and arrays, structs and maps are JSON.
    """
    value = column.value
    match column.type:
        case StringType():
            return (
                value
                if column.type.isUTF8BinaryCollation()
                else F.collate(value, "UTF8_BINARY")
            )
        case BooleanType():
            return value.cast("int").cast("string")
        case BinaryType():
            return F.hex(value)
        case DecimalType():
            # With ANSI mode off, a plain cast formats small decimals in scientific notation.
            return value.try_cast("string")
        case TimestampNTZType() | TimestampType():
            return _format_timestamp(to_timestamp_ntz(column))
        case ArrayType() | StructType() | MapType() | VariantType():
            return F.to_json(_normalise_value(value, column.type), _JSON_OPTIONS)
    return _normalise_value(value, column.type).cast("string")


def from_canonical(text: Column, data_type: DataType) -> Column:
    """Parse a canonical string as ``data_type``; unparseable scalars become null."""
    match data_type:
        case BinaryType():
            return F.try_to_binary(text, F.lit("hex"))
        case DateType():
            text = _null_unless_matches(text, _DATE_PATTERN)
        case TimestampNTZType():
            text = _null_unless_matches(text, _TIMESTAMP_PATTERN)
        case TimestampType():
            text = F.concat(_null_unless_matches(text, _TIMESTAMP_PATTERN), F.lit("Z"))
        case VariantType():
            return F.try_parse_json(text)
        case ArrayType() | StructType() | MapType():
            return F.from_json(text, data_type, _JSON_OPTIONS)
    return text.try_cast(data_type)


def plain_encoding(separator: str = "-") -> RowEncoding:
    """Concatenate the non-null values. Ambiguous: ``('a', NULL)`` collides with ``(NULL, 'a')``."""
    return lambda columns: F.concat_ws(separator, *map(canonical, columns))


def null_marker_encoding(
    separator: str = "-", marker: str = ROW_NULL_MARKER
) -> RowEncoding:
    """Concatenate all values, using a marker for nulls. A value equal to it collides with null."""

    def encode(columns: Sequence[TypedColumn]) -> Column:
        fields = [F.ifnull(canonical(column), F.lit(marker)) for column in columns]
        return F.concat_ws(separator, *fields)

    return encode


def null_bitmap_encoding(
    separator: str = "#", required: Collection[str] = ()
) -> RowEncoding:
    """Concatenate non-null values and a null bitmap (1 = null) of the columns not ``required``."""
    required_names = {name.lower() for name in required}

    def encode(columns: Sequence[TypedColumn]) -> Column:
        fields = [canonical(column) for column in columns]
        null_flags = [
            F.when(column.value.isNull(), "1").otherwise("0")
            for column in columns
            if column.name.lower() not in required_names
        ]
        if null_flags:
            fields.append(F.concat(*null_flags))
        return F.concat_ws(separator, *fields)

    return encode


def unambiguous(columns: Sequence[TypedColumn]) -> Column:
    """Length-prefix values as ``<bytes>:<text>``, with ``N`` for null, so rows never collide."""
    fields = [
        F.ifnull(
            F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("N")
        )
        for text in map(canonical, columns)
    ]
    return F.concat_ws("", *fields)


def _format_timestamp(timestamp_ntz: Column) -> Column:
    # date_format would shift a time that falls in a DST gap of the session time zone. A cast does
    # not, but it drops trailing zeros, so overlay its result on a zero-filled template.
    padded = F.overlay(
        F.lit("0000-00-00 00:00:00.000000"), timestamp_ntz.cast("string"), 1
    )
    fits_template = F.year(timestamp_ntz).between(0, 9999)
    return F.when(fits_template, padded).otherwise(
        F.date_format(timestamp_ntz, _TIMESTAMP_FORMAT)
    )


def _null_unless_matches(text: Column, pattern: str) -> Column:
    """Require a full match, because a cast ignores trailing characters after a date or time."""
    return F.regexp_extract(text, rf"\A{pattern}\z", 0)


def _normalise_value(value: Column, data_type: DataType) -> Column:
    """Convert -0.0 to 0.0 and sort map entries by key, so equal values serialise identically."""
    if not contains_type(data_type, _needs_normalisation):
        return value
    match data_type:
        case ArrayType():
            return F.transform(
                value, lambda item: _normalise_value(item, data_type.elementType)
            )
        case MapType():
            keys = F.sort_array(F.map_keys(value))
            map_values = F.transform(
                keys, lambda key: _normalise_value(value[key], data_type.valueType)
            )
            return F.map_from_arrays(keys, map_values)
        case StructType():
            fields = [
                _normalise_value(value[field.name], field.dataType).alias(field.name)
                for field in data_type
            ]
            return F.when(value.isNotNull(), F.struct(*fields))
    return value + F.lit(0).cast(data_type)


def _needs_normalisation(data_type: DataType) -> bool:
    return isinstance(data_type, (FloatType, DoubleType, MapType))
