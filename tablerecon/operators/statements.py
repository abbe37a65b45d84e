"""Render a change set as MySQL statements."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tablerecon.errors import InvalidKey
from tablerecon.functions.columns import TypedColumn, column_at, get_typed_columns
from tablerecon.functions.hashing import key_text
from tablerecon.functions.literals import quote_identifier, to_sql_literal
from tablerecon.model import DELETE, INSERT, UPDATE, TablePair, TableSpec
from tablerecon.operators.diff import filter_changes
from tablerecon.operators.skew import RunningSum, SplitWindow

DEFAULT_BATCH_SIZE = 200


@dataclass(frozen=True)
class ScriptStyle:
    """Options for rendering SQL statements.

    :param bulk: write up to ``batch_size`` rows per INSERT instead of one.
    :param quote_all: also quote numbers, relying on the server's implicit conversion.
    :param bare_names: omit backticks around simple column names; fails for reserved words.
    :param guard_updates: include the unique columns in the WHERE clause of each UPDATE.
    :param guard_deletes: include the unique columns in the WHERE clause of each DELETE.
    """

    bulk: bool = True
    batch_size: int = DEFAULT_BATCH_SIZE
    quote_all: bool = False
    bare_names: bool = False
    guard_updates: bool = True
    guard_deletes: bool = False

    def __post_init__(self) -> None:
        if self.batch_size < 1:
            raise ValueError("a batch must hold at least one row")

    @property
    def guarded_ops(self) -> list[str]:
        return [UPDATE] * self.guard_updates + [DELETE] * self.guard_deletes

    def name(self, name: str) -> str:
        return quote_identifier(name, always_quote=not self.bare_names)


def render_changes(
    changes: DataFrame, spec: TableSpec, style: ScriptStyle = ScriptStyle()
) -> DataFrame:
    """Add ``key_text`` and ``text`` columns to every change in a single pass.

    ``text`` is a complete statement, except for bulk inserts, where it is the row's value list.
    An UPDATE sets only the changed columns and uses the target's values in its WHERE clause.
    """
    op = F.col("op")
    table = quote_identifier(spec.name)
    is_insert = op == INSERT
    include_names = ~is_insert if style.bulk else F.lit(True)
    value_exprs = [
        F.when(
            is_insert | F.array_contains("changed", column.name),
            F.concat_ws(
                "=",
                F.when(include_names, style.name(column.name)),
                to_sql_literal(column, style.quote_all),
            ),
        )
        for column in get_typed_columns(changes, within="new")
    ]
    prefix = (
        F.when(op == DELETE, f"DELETE FROM {table}")
        .when(op == UPDATE, f"UPDATE {table} SET ")
        .otherwise("(" if style.bulk else f"INSERT INTO {table} SET ")
    )
    where_clause = F.concat(
        F.lit(" WHERE "), _build_where_predicate(changes, spec, style), F.lit(";")
    )
    suffix = F.when(is_insert, ")" if style.bulk else ";").otherwise(where_clause)
    return filter_changes(changes).withColumns(
        {
            "key_text": key_text(get_typed_columns(changes, within="key")),
            "text": F.concat(prefix, F.concat_ws(",", *value_exprs), suffix),
        }
    )


def key_predicates(
    changes: DataFrame, spec: TableSpec, style: ScriptStyle = ScriptStyle()
) -> DataFrame:
    """Return the key, ``op`` and the ``predicate`` matching the target row of each update or delete."""
    return changes.filter(F.col("op").isin(UPDATE, DELETE)).select(
        "key.*", "op", _build_where_predicate(changes, spec, style).alias("predicate")
    )


def delete_statements(
    changes: DataFrame, spec: TableSpec, style: ScriptStyle = ScriptStyle()
) -> DataFrame:
    """Return the key and a DELETE ``statement`` for each target-only row."""
    return _render_statements_for_op(DELETE, changes, spec, style)


def update_statements(
    changes: DataFrame, spec: TableSpec, style: ScriptStyle = ScriptStyle()
) -> DataFrame:
    """Return the key and an UPDATE ``statement`` for each changed row."""
    return _render_statements_for_op(UPDATE, changes, spec, style)


def insert_statements(
    changes: DataFrame, spec: TableSpec, style: ScriptStyle = ScriptStyle()
) -> DataFrame:
    """Return the key and an ``INSERT ... SET`` ``statement`` for each source-only row."""
    return _render_statements_for_op(INSERT, changes, spec, replace(style, bulk=False))


def render_insert_header(table: str, columns: Sequence[str], style: ScriptStyle) -> str:
    """Render the ``INSERT INTO ... VALUES`` prefix of a bulk insert."""
    return f"INSERT INTO {quote_identifier(table)}({','.join(map(style.name, columns))}) VALUES \n"


def render_value_list(
    columns: Sequence[TypedColumn], quote_all: bool = False
) -> Column:
    """Render a row as a parenthesized, comma-separated list of SQL literals."""
    literals = F.concat_ws(
        ",", *(to_sql_literal(column, quote_all) for column in columns)
    )
    return F.concat(F.lit("("), literals, F.lit(")"))


def range_delete_statements(
    pair: TablePair, style: ScriptStyle = ScriptStyle()
) -> DataFrame:
    """Build one ``DELETE ... BETWEEN`` per run of consecutive target-only rows, by integer key.

    Uses gaps and islands: rows in a run are preceded by the same number of retained rows. Returns
    ``first_id``, ``last_id``, ``n_rows`` and ``statement``. Only key columns are read.
    """
    key, *extra_keys = get_typed_columns(pair.target, pair.keys)
    if extra_keys or not isinstance(key.type, IntegralType):
        raise InvalidKey(
            f"range deletes need one integer key column, unlike table {pair.name}"
        )
    ids = pair.map(lambda df: df.select(column_at(key.name).alias("id")))
    flagged_df = ids.target.join(
        ids.source.withColumn("survives", F.lit(1)), "id", "left"
    )
    key_window = SplitWindow.of(ids.target, by=[], order=["id"])
    ranges_df = (
        key_window.annotate(flagged_df, run=RunningSum(F.col("survives")))
        .filter(F.isnull("survives"))
        .groupBy("run")
        .agg(
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
            F.count("*").alias("n_rows"),
        )
    )
    prefix = f"DELETE FROM {quote_identifier(pair.name)} WHERE {style.name(key.name)} BETWEEN "
    statement = F.concat(
        F.lit(prefix), "first_id", F.lit(" AND "), "last_id", F.lit(";")
    )
    return ranges_df.drop("run").withColumn("statement", statement)


def _render_statements_for_op(
    op: str, changes: DataFrame, spec: TableSpec, style: ScriptStyle
) -> DataFrame:
    rendered_df = render_changes(changes.filter(F.col("op") == op), spec, style)
    return rendered_df.select("key.*", F.col("text").alias("statement"))


def _build_where_predicate(
    changes: DataFrame, spec: TableSpec, style: ScriptStyle
) -> Column:
    """Build a predicate on the key columns, plus unique columns for guarded ops, in schema order."""
    key_names = {name.lower() for name in spec.keys}
    predicate_names = key_names | {name.lower() for name in spec.unique}
    ordered_names = [
        name
        for name in changes.schema["old"].dataType.names
        if name.lower() in predicate_names
    ]
    is_guarded = F.col("op").isin(style.guarded_ops)
    conditions = []
    for column in get_typed_columns(changes, ordered_names, within="old"):
        name = style.name(column.name)
        equals_value = F.concat(
            F.lit(f"{name}="), to_sql_literal(column, style.quote_all)
        )
        condition = F.when(column.value.isNull(), f"{name} IS NULL").otherwise(
            equals_value
        )
        conditions.append(
            condition
            if column.name.lower() in key_names
            else F.when(is_guarded, condition)
        )
    return F.concat_ws(" AND ", *conditions)
