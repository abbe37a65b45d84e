"""Format and parse MySQL literals and identifiers."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from tablerecon.functions.columns import TypedColumn, quote_column
from tablerecon.functions.text import canonical, from_canonical

# Special characters in a MySQL string literal, mapped to their escape sequences.
ESCAPES = {
    "\\": "\\\\",
    "'": "\\'",
    '"': '\\"',
    "\0": "\\0",
    "\n": "\\n",
    "\r": "\\r",
    "\x1a": "\\Z",
}

# Java regexes matching this module's output. Possessive quantifiers prevent backtracking, so
# input of any length is matched in a single pass without overflowing the stack.
ESCAPED_TEXT_PATTERN = r"""(?:[^'\\]++|\\[\\'"0nrZ])*+"""
LITERAL_PATTERN = rf"(?:NULL|X'[0-9A-F]*+'|'{ESCAPED_TEXT_PATTERN}'|-?[0-9][0-9.E-]*+)"
NAME_PATTERN = r"(?:`(?:[^`]++|``)++`|\w++)"

_UNQUOTED_TYPES = (NumericType, BooleanType)
_ESCAPE_FREE_TYPES = (
    *_UNQUOTED_TYPES,
    BinaryType,
    DateType,
    TimestampType,
    TimestampNTZType,
)
_BACKSLASH_PLACEHOLDER = "\\/"


def quote_identifier(name: str, always_quote: bool = True) -> str:
    """Quote a table or column name in backticks, optionally leaving simple names unquoted."""
    if not always_quote and re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
        return name
    return quote_column(name)


def unquote_identifier(token: Column) -> Column:
    """Extract the name from a token produced by :func:`quote_identifier`."""
    unquoted = _apply_replacements(_strip_quotes(token), [("``", "`")])
    return F.when(token.startswith("`"), unquoted).otherwise(token)


def escape_string(text: Column) -> Column:
    """Backslash-escape a string so that it has no raw line breaks or unescaped quotes."""
    return _apply_replacements(text, ESCAPES.items())


def unescape_string(text: Column) -> Column:
    """Reverse :func:`escape_string`."""
    # Swap escaped backslashes for a placeholder first, or the second one could start a new escape.
    other_escapes = [
        (sequence, char) for char, sequence in ESCAPES.items() if char != "\\"
    ]
    replacements = [
        (ESCAPES["\\"], _BACKSLASH_PLACEHOLDER),
        *other_escapes,
        (_BACKSLASH_PLACEHOLDER, "\\"),
    ]
    return F.when(
        text.contains("\\"), _apply_replacements(text, replacements)
    ).otherwise(text)


def escaped_text(column: TypedColumn) -> Column:
    """Return the escaped canonical string of a value, preserving nulls."""
    text = canonical(column)
    return text if isinstance(column.type, _ESCAPE_FREE_TYPES) else escape_string(text)


def to_sql_literal(column: TypedColumn, quote_all: bool = False) -> Column:
    """Format a value as a SQL literal: ``NULL``, an unquoted number, ``X'..'`` or a quoted string.

    ``quote_all`` also quotes numbers and booleans. NaN and infinity have no literal and fail
    the job, because substituting any other value would corrupt the target.
    """
    text, quote = escaped_text(column), F.lit("'")
    if isinstance(column.type, (FloatType, DoubleType)):
        error_message = (
            f"column {column.name} holds NaN or infinity, which SQL cannot write"
        )
        text = F.when(
            F.abs(column.value) >= float("inf"), F.raise_error(error_message)
        ).otherwise(text)
    if isinstance(column.type, BinaryType):
        text = F.concat(F.lit("X'"), text, quote)
    elif quote_all or not isinstance(column.type, _UNQUOTED_TYPES):
        text = F.concat(quote, text, quote)
    return F.ifnull(text, F.lit("NULL"))


def literal_text(token: Column) -> Column:
    """Extract the canonical string from a SQL literal, returning null for ``NULL``."""
    return (
        F.when(token.startswith("'"), unescape_string(_strip_quotes(token)))
        .when(token.startswith("X"), F.btrim(token, F.lit("X'")))
        .when(token != "NULL", token)
    )


def parse_value_strict(text: Column, field: StructField) -> Column:
    """Parse a canonical string as the field's data type, failing the job on invalid input."""
    value = from_canonical(text, field.dataType)
    if isinstance(field.dataType, StringType):
        return value
    error_prefix = F.lit(
        f"unreadable {field.dataType.simpleString()} in column {field.name}: "
    )
    return F.coalesce(
        value, F.when(text.isNotNull(), F.raise_error(F.concat(error_prefix, text)))
    )


def _strip_quotes(token: Column) -> Column:
    return F.substring(token, 2, F.length(token) - 2)


def _apply_replacements(
    text: Column, replacements: Iterable[tuple[str, str]]
) -> Column:
    for old, new in replacements:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text
