"""Parse the statements of a sync script back into a change set.

Only the four statement forms that this package generates are supported, each by one regex.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tablerecon.functions.columns import (
    TypedColumn,
    all_of,
    any_of,
    column_at,
    get_typed_columns,
    constant_array,
    failed_check_names,
    to_struct,
)
from tablerecon.functions.equality import exactly_equal
from tablerecon.functions.literals import (
    LITERAL_PATTERN,
    NAME_PATTERN,
    parse_value_strict,
    unquote_identifier,
    literal_text,
)
from tablerecon.model import DELETE, IDENTICAL, INSERT, UPDATE, Table


def _list_pattern(item: str, separator: str) -> str:
    return f"{item}(?:{separator}{item})*+"


_NAMES_PATTERN = _list_pattern(NAME_PATTERN, ",")
_ASSIGNMENTS_PATTERN = _list_pattern(f"{NAME_PATTERN}={LITERAL_PATTERN}", ",")
_CONDITIONS_PATTERN = _list_pattern(
    f"{NAME_PATTERN}(?: IS NULL|=(?!NULL){LITERAL_PATTERN})", " AND "
)
_VALUE_LISTS_PATTERN = _list_pattern(
    rf"\({_list_pattern(LITERAL_PATTERN, ',')}\)", ",\n"
)
_NAME_AND_LITERAL_PATTERN = f"({NAME_PATTERN})(?:=| IS )({LITERAL_PATTERN})"

_DELETE_PATTERN = rf"\ADELETE FROM {NAME_PATTERN} WHERE ({_CONDITIONS_PATTERN})\z"
_UPDATE_PATTERN = rf"\AUPDATE {NAME_PATTERN} SET ({_ASSIGNMENTS_PATTERN}) WHERE ({_CONDITIONS_PATTERN})\z"
_INSERT_PATTERN = rf"\AINSERT INTO {NAME_PATTERN} SET ({_ASSIGNMENTS_PATTERN})\z"
_BULK_INSERT_PATTERN = rf"\AINSERT INTO {NAME_PATTERN}\(({_NAMES_PATTERN})\) VALUES \n({_VALUE_LISTS_PATTERN})\z"
_TABLE_PATTERN = rf"\A(?:DELETE FROM|UPDATE|INSERT INTO) ({NAME_PATTERN})"


def parse_row_operations(statements_df: DataFrame) -> DataFrame:
    """Parse each ``statement`` into one operation per affected row.

    Returns ``table_name``, ``op``, and the SET and WHERE clauses as ``assigned`` and
    ``required``, which map lowercase column names to canonical text. If a statement cannot be
    parsed, its text is returned in ``unreadable``.
    """
    tokens_df = _tokens(_extract_clauses(statements_df))
    n_set = F.size("set_names")
    n_where = F.size("where_names")
    is_parsable = (
        (n_set + n_where > 0)
        & (n_set == F.size("set_values"))
        & (n_set == F.size(F.array_distinct("set_names")))
        & (n_where == F.size(F.array_distinct("where_names")))
    )
    return tokens_df.select(
        "table_name",
        F.when(n_where == 0, INSERT)
        .when(n_set == 0, DELETE)
        .otherwise(UPDATE)
        .alias("op"),
        F.when(is_parsable, F.map_from_arrays("set_names", "set_values")).alias(
            "assigned"
        ),
        F.when(is_parsable, F.map_from_arrays("where_names", "where_values")).alias(
            "required"
        ),
        F.when(~is_parsable, F.col("text")).alias("unreadable"),
    )


def row_operations_to_changes(operations_df: DataFrame, table: Table) -> DataFrame:
    """Convert a table's row operations to a change set with a ``problem`` column, null if valid.

    As on a database server, an operation whose WHERE clause matches no row is a no-op, and
    inserting an existing key is an error.
    """
    op = F.col("op")
    set_clause = F.col("assigned")
    where_clause = F.col("required")
    keys = get_typed_columns(table.rows, table.spec.keys)
    key_clause = F.when(op == INSERT, set_clause).otherwise(where_clause)
    joined_df = operations_df.withColumn(
        "key", to_struct(_clause_value(key_clause, key) for key in keys)
    ).join(
        table.rows.select(F.struct("*").alias("found")),
        all_of(
            column_at("key", key.name) == column_at("found", key.name) for key in keys
        ),
        "left",
    )

    match_conditions = [F.isnotnull("found")]
    new_columns = []
    is_unchanged = {}
    for column in get_typed_columns(joined_df, within="found"):
        in_where = _clause_has_column(where_clause, column)
        in_set = _clause_has_column(set_clause, column)
        match_conditions.append(
            ~in_where | exactly_equal(_clause_value(where_clause, column), column)
        )
        new_value = F.when(in_set, _clause_value(set_clause, column).value).otherwise(
            column.value
        )
        new_columns.append(column.with_value(new_value))
        is_unchanged[column.name] = (op != UPDATE) | ~in_set
    return joined_df.select(
        F.when((op == INSERT) | all_of(match_conditions), op)
        .otherwise(IDENTICAL)
        .alias("op"),
        "key",
        F.when(op != DELETE, to_struct(new_columns)).alias("new"),
        F.col("found").alias("old"),
        failed_check_names(is_unchanged).alias("changed"),
        _validation_error(table, keys).alias("problem"),
    )


def _clause_has_column(clause: Column, column: TypedColumn) -> Column:
    return F.map_contains_key(clause, column.name.lower())


def _clause_value(clause: Column, column: TypedColumn) -> TypedColumn:
    """Look up a column's value in a clause and parse it as the column's type."""
    text = F.try_element_at(clause, F.lit(column.name.lower()))
    return column.with_value(
        parse_value_strict(text, StructField(column.name, column.type))
    )


def _validation_error(table: Table, keys: Sequence[TypedColumn]) -> Column:
    """Return the first validation error for an operation joined to its table row, or null."""
    op, set_clause = F.col("op"), F.col("assigned")
    table_columns = constant_array(
        (name.lower() for name in table.rows.columns), "string"
    )
    referenced_columns = F.concat(F.map_keys(set_clause), F.map_keys("required"))
    error_conditions = {
        "names a column that the table lacks": F.size(
            F.array_except(referenced_columns, table_columns)
        )
        > 0,
        "does not give a whole key": any_of(
            column_at("key", key.name).isNull() for key in keys
        ),
        "inserts a key that exists": (op == INSERT) & F.isnotnull("found"),
        "changes a key": (op == UPDATE)
        & any_of(_clause_has_column(set_clause, key) for key in keys),
    }
    return F.coalesce(
        *(F.when(condition, message) for message, condition in error_conditions.items())
    )


def _extract_clauses(statements_df: DataFrame) -> DataFrame:
    """Extract each clause's text (empty if absent), with one row per bulk insert ``value_list``."""

    def extract_group(pattern: str, group_index: int) -> Column:
        return F.regexp_extract("statement", pattern, group_index)

    clauses_df = statements_df.select(
        "statement",
        unquote_identifier(extract_group(_TABLE_PATTERN, 1)).alias("table_name"),
        F.concat(
            extract_group(_UPDATE_PATTERN, 1), extract_group(_INSERT_PATTERN, 1)
        ).alias("assignments"),
        F.concat(
            extract_group(_UPDATE_PATTERN, 2), extract_group(_DELETE_PATTERN, 1)
        ).alias("conditions"),
        extract_group(_BULK_INSERT_PATTERN, 1).alias("column_list"),
        F.split(extract_group(_BULK_INSERT_PATTERN, 2), "\n").alias("value_lists"),
    )
    # Null out bulk statements before the explode, or every row would carry the full text.
    single_statement = F.when(F.col("column_list") == "", F.col("statement"))
    return (
        clauses_df.withColumn("statement", single_statement)
        .withColumn("value_list", F.explode("value_lists"))
        .drop("value_lists")
    )


def _tokens(clauses_df: DataFrame) -> DataFrame:
    """Tokenize the clauses into arrays of column names and values."""

    def extract_all(clause: str, pattern: str, group_index: int = 0) -> Column:
        return F.regexp_extract_all(clause, F.lit(pattern), group_index)

    def parse_names(*token_arrays: Column) -> Column:
        return F.transform(
            F.concat(*token_arrays), lambda token: F.lower(unquote_identifier(token))
        )

    def parse_values(*token_arrays: Column) -> Column:
        return F.transform(F.concat(*token_arrays), literal_text)

    bulk_names = extract_all("column_list", NAME_PATTERN)
    bulk_values = extract_all("value_list", LITERAL_PATTERN)
    return clauses_df.select(
        "table_name",
        F.coalesce("statement", "value_list").alias("text"),
        parse_names(
            bulk_names, extract_all("assignments", _NAME_AND_LITERAL_PATTERN, 1)
        ).alias("set_names"),
        parse_values(
            bulk_values, extract_all("assignments", _NAME_AND_LITERAL_PATTERN, 2)
        ).alias("set_values"),
        parse_names(extract_all("conditions", _NAME_AND_LITERAL_PATTERN, 1)).alias(
            "where_names"
        ),
        parse_values(extract_all("conditions", _NAME_AND_LITERAL_PATTERN, 2)).alias(
            "where_values"
        ),
    )
