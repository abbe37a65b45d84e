"""Match two copies of a table by key and classify each key by change type.

See :mod:`tablerecon.model` for the schema of the change sets that these functions use.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tablerecon.errors import InvalidKey, SchemaMismatch
from tablerecon.frames import prepend_labels
from tablerecon.functions.columns import (
    TypedColumn,
    alias_columns,
    all_of,
    any_null,
    column_at,
    get_typed_columns,
    failed_check_names,
    quote_columns,
    require_fields,
    to_struct,
)
from tablerecon.functions.equality import Rule, comparable, exactly_equal
from tablerecon.functions.hashing import key_text
from tablerecon.functions.text import canonical
from tablerecon.model import (
    DELETE,
    IDENTICAL,
    INSERT,
    KEY_PROBLEMS,
    UPDATE,
    TablePair,
    TableSpec,
)
from tablerecon.operators.schema import align_columns


def diff_table(
    source: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    *,
    keep_identical: bool = False,
    shared_only: bool = False,
    keep_target_layout: bool = False,
    rules: Mapping[str, Rule] | None = None,
    ignore: Collection[str] = (),
    fold_key: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Compute the change set that turns ``target`` into ``source``, using one join on the key.

    Keys must be unique and not null, which also means that the join cannot be skewed.
    Tables that are bucketed by the key are compared without a shuffle.

    :param keep_identical: also return the keys whose rows are equal.
    :param shared_only: exclude inserts and deletes, which allows a cheaper inner join.
    :param keep_target_layout: keep all target columns in ``old``, in the target's column order.
    :param rules: tolerance rules by column; see :mod:`tablerecon.functions.equality`.
    :param ignore: columns that are passed through but not compared.
    :param fold_key: normalizes string keys before matching, to emulate a server's collation.
        ``key`` then holds the normalized values, and differing raw keys count as a changed column.
    """
    if not keys:
        raise InvalidKey("rows cannot be matched without a key; see diff_keyless")
    source, target = align_columns(source, target, keep_target_layout)
    new = {column.name: column for column in get_typed_columns(source, alias="new")}
    old = {column.name: column for column in get_typed_columns(target, alias="old")}

    key_pairs = {
        key: (_normalize_key(new[key], fold_key), _normalize_key(old[key], fold_key))
        for key in _resolve_column_names(source, keys)
    }
    joined = _with_presence_marker(source, "new").join(
        _with_presence_marker(target, "old"),
        all_of(
            source_key == target_key for source_key, target_key in key_pairs.values()
        ),
        "inner" if shared_only else "full_outer",
    )

    equality_checks = _build_equality_checks(
        source, new, old, rules or {}, [*ignore, *(() if fold_key else keys)]
    )
    key = F.struct(
        *(F.ifnull(*key_pair).alias(name) for name, key_pair in key_pairs.items())
    )
    has_new = F.isnotnull("new.__present")
    has_old = F.isnotnull("old.__present")
    changes = joined.select(
        _derive_op(equality_checks, has_new, has_old).alias("op"),
        key.alias("key"),
        F.when(has_new, to_struct(new.values())).alias("new"),
        F.when(has_old, to_struct(old.values())).alias("old"),
        _changed_column_names(equality_checks, has_new, has_old).alias("changed"),
    )
    return changes if keep_identical else filter_changes(changes)


def diff_pair(pair: TablePair, **options) -> DataFrame:
    """Run :func:`diff_table` on a table pair, using its primary key and comparison options."""
    spec = pair.spec
    pair = pair.map(pair.spec.each_once)
    spec_options = {
        "rules": spec.rules,
        "ignore": spec.ignore,
        "fold_key": spec.fold_key,
    }
    return diff_table(pair.source, pair.target, pair.keys, **(spec_options | options))


def diff_with_key_validation(
    pair: TablePair, keep_target_layout: bool = False
) -> DataFrame:
    """Like :func:`diff_pair`, but keep identical rows and flag null or duplicate keys.

    An invalid key gets one of ``KEY_PROBLEMS`` as its ``op``. The two sides are unioned and
    aggregated rather than joined, so heavily duplicated keys are counted before the shuffle.
    """
    spec = pair.spec
    source, target = align_columns(pair.source, pair.target, keep_target_layout)
    keys = _resolve_column_names(source, pair.keys)
    keyed_source, keyed_target = (
        df.select(*normalized_key_columns(df, spec), F.struct("*").alias(name))
        for df, name in ((source, "__new"), (target, "__old"))
    )
    problem = detect_key_problem(pair, F.count("__new"), F.count("__old")).alias(
        "__problem"
    )
    grouped = (
        keyed_source.unionByName(keyed_target, allowMissingColumns=True)
        .groupBy(*quote_columns(keys))
        .agg(
            problem,
            *(
                F.first(name, ignorenulls=True).alias(name)
                for name in ("__new", "__old")
            ),
        )
    )
    new, old = (
        {column.name: column for column in get_typed_columns(grouped, within=name)}
        for name in ("__new", "__old")
    )
    excluded = [*spec.ignore, *(() if spec.fold_key else keys)]
    equality_checks = _build_equality_checks(source, new, old, spec.rules, excluded)
    has_new = F.isnotnull("__new")
    has_old = F.isnotnull("__old")
    return grouped.select(
        F.coalesce("__problem", _derive_op(equality_checks, has_new, has_old)).alias(
            "op"
        ),
        F.struct(*quote_columns(keys)).alias("key"),
        F.col("__new").alias("new"),
        F.col("__old").alias("old"),
        _changed_column_names(equality_checks, has_new, has_old).alias("changed"),
    )


def normalized_key_columns(df: DataFrame, spec: TableSpec) -> list[Column]:
    """Return the key columns normalized for matching, keeping their original names."""
    return [
        _normalize_key(key, spec.fold_key).alias(key.name)
        for key in get_typed_columns(df, spec.keys)
    ]


def detect_key_problem(
    pair: TablePair, source_count: Column, target_count: Column
) -> Column:
    """Return the first of ``KEY_PROBLEMS`` that applies to a key with these row counts, or null."""
    conditions = [any_null(pair.keys) & (source_count > 0), any_null(pair.keys)]
    duplicates_can_differ = (
        len(pair.source.columns) > len(pair.keys) or pair.spec.fold_key
    )
    if duplicates_can_differ or not pair.spec.as_set:
        conditions += [source_count > 1, target_count > 1]
    return F.coalesce(
        *(
            F.when(condition, problem)
            for condition, problem in zip(conditions, KEY_PROBLEMS)
        )
    )


def classify_changes(df: DataFrame, ignore: Collection[str] = ()) -> DataFrame:
    """Add ``op`` and ``changed`` to rows that already have ``new`` and ``old`` structs."""
    new = get_typed_columns(df, without=ignore, within="new")
    old = get_typed_columns(df, [column.name for column in new], within="old")
    equality_checks = {
        new_col.name: exactly_equal(new_col, old_col)
        for new_col, old_col in zip(new, old)
    }
    has_new = F.isnotnull("new")
    has_old = F.isnotnull("old")
    return df.withColumns(
        {
            "op": _derive_op(equality_checks, has_new, has_old),
            "changed": _changed_column_names(equality_checks, has_new, has_old),
        }
    )


def filter_changes(changes: DataFrame) -> DataFrame:
    """Drop the identical rows from a change set."""
    return changes.filter(F.col("op") != IDENTICAL)


def as_inserts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a change set that inserts every row, without a join."""
    return df.select(
        F.lit(INSERT).alias("op"),
        to_struct(get_typed_columns(df, keys)).alias("key"),
        F.struct("*").alias("new"),
        F.lit(None).cast(df.schema).alias("old"),
        F.array().cast("array<string>").alias("changed"),
    )


def as_deletes(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a change set that deletes every row, without a join."""
    return invert_changes(as_inserts(df, keys))


def invert_changes(changes: DataFrame) -> DataFrame:
    """Return the change set that reverts ``changes``."""
    op = F.col("op")
    return changes.select(
        F.when(op == INSERT, DELETE)
        .when(op == DELETE, INSERT)
        .otherwise(op)
        .alias("op"),
        "key",
        F.col("old").alias("new"),
        F.col("new").alias("old"),
        "changed",
    )


def drop_identical_values(changes: DataFrame) -> DataFrame:
    """Null out ``new`` and ``old`` for identical rows, usually the vast majority, to save space."""
    differs = F.col("op") != IDENTICAL
    return changes.withColumns(
        {side: F.when(differs, F.col(side)) for side in ("new", "old")}
    )


def get_key_names(changes: DataFrame) -> list[str]:
    """Return the key column names of a change set."""
    return changes.schema["key"].dataType.names


def written_value(column: str) -> Column:
    """Return the value that a change writes to a column, or null if the column is not written."""
    is_written = (F.col("op") == INSERT) | F.array_contains("changed", column)
    return F.when(is_written, column_at("new", column))


def changed_columns() -> Column:
    """Return a change set's ``changed`` array as a comma-separated string."""
    return F.array_join("changed", ",").alias("changed_columns")


def list_changes(changes: DataFrame, *extra: Column | str) -> DataFrame:
    """Flatten a change set to its keys, ``op``, ``changed_columns`` and any ``extra`` columns."""
    return changes.select("key.*", "op", changed_columns(), *extra)


def list_by_key_text(changes: DataFrame, table: str, *extra: Column | str) -> DataFrame:
    """Return a table-agnostic view: ``table_name``, ``key_text``, ``op`` and ``extra`` columns."""
    key = key_text(get_typed_columns(changes, within="key")).alias("key_text")
    return prepend_labels(changes.select(key, "op", *extra), table_name=table)


def list_versions(changes: DataFrame) -> DataFrame:
    """Flatten a change set, with ``new_<c>`` and ``old_<c>`` for every non-key column."""
    keys = get_key_names(changes)
    return changes.select(
        "key.*",
        "op",
        *alias_columns(get_typed_columns(changes, without=keys, within="new"), "new_"),
        *alias_columns(get_typed_columns(changes, without=keys, within="old"), "old_"),
        changed_columns(),
    )


def diff_cells(changes: DataFrame) -> DataFrame:
    """Return one row per changed cell: the key, ``column_name``, and both values as strings."""
    column_name = F.col("column_name")

    def format_value(side: str) -> Column:
        columns = get_typed_columns(changes, within=side)
        return F.coalesce(
            *(
                F.when(column_name == column.name, canonical(column))
                for column in columns
            )
        )

    return changes.withColumn("column_name", F.explode("changed")).select(
        "key.*",
        column_name,
        format_value("new").alias("source_value"),
        format_value("old").alias("target_value"),
    )


def _resolve_column_names(df: DataFrame, names: Collection[str]) -> list[str]:
    return [field.name for field in require_fields(df.schema, names)]


def _normalize_key(
    key: TypedColumn, fold_key: Callable[[Column], Column] | None
) -> Column:
    value = comparable(key).value
    return fold_key(value) if fold_key and isinstance(key.type, StringType) else value


def _build_equality_checks(
    source: DataFrame,
    new: Mapping[str, TypedColumn],
    old: Mapping[str, TypedColumn],
    rules: Mapping[str, Rule],
    excluded: Collection[str],
) -> dict[str, Column]:
    """Build an equality predicate for each compared column, applying any tolerance rules."""
    excluded = _resolve_column_names(source, excluded)
    equality_checks = {
        name: exactly_equal(new[name], old[name])
        for name in new
        if name not in excluded
    }
    for name, rule in zip(_resolve_column_names(source, rules), rules.values()):
        if name not in equality_checks:
            raise SchemaMismatch(f"column {name} has a rule but is not compared")
        equality_checks[name] |= rule(new[name].value, old[name].value)
    return equality_checks


def _with_presence_marker(df: DataFrame, alias: str) -> DataFrame:
    """Alias one side of the join and add a marker column that is null only if it has no match."""
    return df.withColumn("__present", F.lit(True)).alias(alias)


def _derive_op(
    equality_checks: Mapping[str, Column], has_new: Column, has_old: Column
) -> Column:
    return (
        F.when(
            has_new & has_old,
            F.when(all_of(equality_checks.values()), IDENTICAL).otherwise(UPDATE),
        )
        .when(has_new, INSERT)
        .when(has_old, DELETE)
        .otherwise(IDENTICAL)
    )


def _changed_column_names(
    equality_checks: Mapping[str, Column], has_new: Column, has_old: Column
) -> Column:
    return F.when(has_new & has_old, failed_check_names(equality_checks)).otherwise(
        F.array()
    )
