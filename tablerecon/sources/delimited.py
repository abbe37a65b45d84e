"""Read and write lossless delimited text exports.

The dialect is CSV with a header line and every field double-quoted. Values use their canonical
string form with SQL backslash escapes, and ``\\N`` represents null. Each record is therefore a
single line and the files are splittable, unlike plain CSV with embedded line breaks.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tablerecon.errors import SchemaMismatch
from tablerecon.functions.columns import (
    all_of,
    column_at,
    get_typed_columns,
    find_field,
)
from tablerecon.functions.literals import (
    ESCAPED_TEXT_PATTERN,
    parse_value_strict,
    escaped_text,
    unescape_string,
)
from tablerecon.sources.filesystem import HadoopPath
from tablerecon.sources.server_types import spark_schema

NULL_FIELD = "\\N"
SERVER_TYPES_FILE = "_server_types.json"

_FIELD_PATTERN = rf"\A(?:\\N|{ESCAPED_TEXT_PATTERN})\z"
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_STRICT_CSV_OPTIONS = {
    "mode": "FAILFAST",
    "enforceSchema": False,
    "unescapedQuoteHandling": "RAISE_ERROR",
}


def write_export(
    df: DataFrame, path: str, server_types: Mapping[str, str] | None = None
) -> None:
    """Write ``df`` as CSV to a new directory, with a sidecar file for ``server_types`` if given."""
    serialized_columns = (
        F.coalesce(escaped_text(column), F.lit(NULL_FIELD)).alias(column.name)
        for column in get_typed_columns(df)
    )
    df.select(*serialized_columns).write.options(quoteAll=True, **_CSV_OPTIONS).csv(
        path
    )
    if server_types:
        (HadoopPath(df.sparkSession, path) / SERVER_TYPES_FILE).write_text(
            json.dumps(server_types)
        )


def read_declared_schema(spark: SparkSession, path: str) -> StructType | None:
    """Return the Spark schema for an export's server types, or None if it declares none."""
    types_file = HadoopPath(spark, path) / SERVER_TYPES_FILE
    return (
        spark_schema(json.loads(types_file.read_text()))
        if types_file.exists()
        else None
    )


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an export with the given schema, matching column names case-insensitively.

    A missing column raises an error immediately. A record with the wrong number of fields, an
    unknown escape sequence or a value of the wrong type fails the Spark job that reads it.
    """
    raw_df = spark.read.options(**_CSV_OPTIONS, **_STRICT_CSV_OPTIONS).csv(path)
    if missing_columns := [
        field.name for field in schema if not find_field(raw_df.schema, field.name)
    ]:
        raise SchemaMismatch(
            f"the export at {path} lacks the columns {', '.join(missing_columns)}"
        )

    # The parser only validates the field count when all columns are read, so this filter
    # references every column to prevent column pruning.
    is_well_formed = all_of(
        _null_to_empty_string(name).rlike(_FIELD_PATTERN) for name in raw_df.columns
    )
    validated_df = raw_df.filter(
        F.assert_true(is_well_formed, f"malformed text in {path}").isNull()
    )

    def parse_field(field: StructField) -> Column:
        raw_value = _null_to_empty_string(find_field(raw_df.schema, field.name).name)
        return parse_value_strict(
            F.when(raw_value != NULL_FIELD, unescape_string(raw_value)), field
        ).alias(field.name)

    return validated_df.select(*map(parse_field, schema))


def _null_to_empty_string(column_name: str) -> Column:
    """Restore empty strings, which the CSV parser reads as null."""
    return F.coalesce(column_at(column_name), F.lit(""))
