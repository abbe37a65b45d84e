"""Detect and avoid unique constraint violations in updates whose final state is valid.

The server checks uniqueness after every statement, so a row cannot be set to a value that
another row still holds. Nulls never conflict. This module does not assume that the values are
actually unique, and never joins rows that share a value to each other.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DateType,
    DecimalType,
    IntegerType,
    IntegralType,
    LongType,
    ShortType,
    StringType,
)

from tablerecon.errors import SchemaMismatch
from tablerecon.frames import union_all
from tablerecon.functions.columns import (
    TypedColumn,
    column_at,
    get_typed_columns,
    quote_columns,
)
from tablerecon.functions.hashing import digest_rank, key_digest, key_text
from tablerecon.functions.text import unambiguous
from tablerecon.model import TablePair
from tablerecon.operators.diff import diff_pair, normalized_key_columns
from tablerecon.operators.ordering import order_by_key_hash
from tablerecon.operators.skew import (
    RunningMin,
    RunningSum,
    SplitWindow,
    salted_left_join,
)
from tablerecon.sources.scratch import materialize

PLACEHOLDER_PREFIX = "~"

# Fan-out limit for pointer jumping: a value with at most this many unresolved dependencies
# inherits the dependencies of values that are also within the limit.
MAX_SHORTCUT_DEPENDENCIES = 8

_INTEGER_BITS = {ByteType(): 8, ShortType(): 16, IntegerType(): 32, LongType(): 64}

# 1000-01-01 and 9999-12-31, in days since the Unix epoch.
_DAY_RANGE = (-354_285, 2_932_896)


def find_unique_conflicts(pair: TablePair, column: str) -> DataFrame:
    """Find the updates in a script whose new value would still be held by another row.

    Updates run in key-hash order, after the deletes and before the inserts. When a row is updated,
    earlier rows hold their source value and later rows their target value. Returns ``key``,
    the ``wanted`` value, ``n_holders`` and ``holder``, the smallest conflicting key.
    """
    ownership_df = materialize(
        _value_ownership(
            _unique_values_for_matched_keys(pair, column, keep_identical=True)
        ),
        "holdings",
    )
    key = F.col("key")
    held_before = F.col("before_turn")
    held_after = F.col("after_turn")
    holder_counts_df = SplitWindow.of(
        ownership_df, ["value"], ["rank", "turn", "key"]
    ).annotate(
        ownership_df,
        n_earlier=RunningSum(held_after.cast("int")),
        first_earlier=RunningMin(F.when(held_after, key)),
        n_later=RunningSum(held_before.cast("int"), after=True),
        first_later=RunningMin(F.when(held_before, key), after=True),
    )
    n_holders = F.col("n_earlier") + F.col("n_later")
    return holder_counts_df.filter(~held_before & (n_holders > 0)).select(
        key,
        F.col("value").alias("wanted"),
        n_holders.alias("n_holders"),
        F.least("first_earlier", "first_later").alias("holder"),
    )


def schedule_update_waves(pair: TablePair, column: str) -> DataFrame:
    """Topologically sort a unique column's updates into waves, so values are freed before reuse.

    Returns ``key``, a 1-based ``wave`` and ``blocked``. An update that depends on a cycle, even
    transitively, is blocked and has no wave. Use :func:`replace_conflicts_with_placeholders` to
    break cycles.
    """
    updates_df = materialize(_unique_values_for_matched_keys(pair, column), "renames")
    n_updates = updates_df.count()
    resolved_df = _resolve_dependencies(updates_df, n_updates).withColumnRenamed(
        "value", "wanted"
    )
    is_blocked = F.zeroifnull("n_open") > 0
    return salted_left_join(
        updates_df, resolved_df, ["wanted"], "key", n_updates
    ).select(
        "key",
        F.when(~is_blocked, 1 + F.zeroifnull("settled")).cast("int").alias("wave"),
        is_blocked.alias("blocked"),
    )


def replace_conflicts_with_placeholders(
    pair: TablePair, whole: TablePair | None = None
) -> DataFrame:
    """Return the target with a placeholder for every unique value that moves to another row.

    From this state, the sync's updates succeed in any order, even with cycles. Placeholders are
    non-null, distinct and absent from both source and target. String columns use the row's key,
    prefixed with more tildes than any existing value starts with. Integer, decimal and date columns
    use values just outside the range in use. Raises ``SchemaMismatch`` if the type has too few
    such values or is unsupported.

    ``pair`` may contain only the changed rows if the full tables are passed as ``whole``.
    """
    whole = whole or pair
    result_df = pair.target.withColumn(
        "__key", F.struct(*normalized_key_columns(pair.target, pair.spec))
    )
    excluded_columns = [*pair.keys, *pair.spec.ignore]
    for column in get_typed_columns(
        whole.target, pair.spec.unique, without=excluded_columns
    ):
        updates_df = materialize(
            _unique_values_for_matched_keys(pair, column.name), "renames"
        )
        new_values_df = updates_df.select(
            F.col("wanted").alias("held"), F.lit(True).alias("is_wanted")
        )
        flagged_df = salted_left_join(
            updates_df, new_values_df.distinct(), ["held"], salt_by="key"
        )
        conflict_keys_df = materialize(
            flagged_df.filter("is_wanted").select("key"), "contested"
        )
        if n_conflicts := conflict_keys_df.count():
            used_values_df = union_all(
                df.select(column.value.alias("value"))
                for df in (whole.source, whole.target)
            )
            if isinstance(column.type, StringType):
                placeholders_df = _generate_string_placeholders(
                    conflict_keys_df, used_values_df
                )
            else:
                placeholders_df = _generate_numeric_placeholders(
                    conflict_keys_df, n_conflicts, used_values_df, column
                )
            result_df = (
                result_df.join(
                    placeholders_df.toDF("__key", "__placeholder"), "__key", "left"
                )
                .withColumn(column.name, F.coalesce("__placeholder", column.value))
                .drop("__placeholder")
            )
    return result_df.select(*quote_columns(pair.target.columns))


def _generate_string_placeholders(
    keys: DataFrame, used_values_df: DataFrame
) -> DataFrame:
    prefix_length = F.length("value") - F.length(
        F.ltrim("value", F.lit(PLACEHOLDER_PREFIX))
    )
    prefix = PLACEHOLDER_PREFIX * (
        1 + (used_values_df.agg(F.max(prefix_length)).first()[0] or 0)
    )
    key_columns = get_typed_columns(keys, within="key")
    is_unambiguous = all(
        isinstance(column.type, IntegralType) for column in key_columns[:-1]
    )
    encoded_key = key_text(key_columns) if is_unambiguous else unambiguous(key_columns)
    return keys.select("key", F.concat(F.lit(prefix), encoded_key))


def _generate_numeric_placeholders(
    keys: DataFrame, n_keys: int, used_values_df: DataFrame, column: TypedColumn
) -> DataFrame:
    is_date = isinstance(column.type, DateType)
    value = F.col("value")
    if is_date:
        (type_min, type_max), value = _DAY_RANGE, F.unix_date(value.cast("date"))
    elif isinstance(column.type, DecimalType):
        type_max = 10 ** (column.type.precision - column.type.scale) - 1
        type_min = -type_max
    elif bits := _INTEGER_BITS.get(column.type):
        type_min, type_max = -(2 ** (bits - 1)), 2 ** (bits - 1) - 1
    else:
        raise SchemaMismatch(
            f"column {column.name} is of a type whose values cannot be parked"
        )
    min_used, max_used = used_values_df.agg(F.min(value), F.max(value)).first()
    candidate_starts = (math.floor(max_used) + 1, math.ceil(min_used) - n_keys)
    if not (
        valid_starts := [
            start
            for start in candidate_starts
            if type_min <= start <= type_max - n_keys + 1
        ]
    ):
        raise SchemaMismatch(
            f"column {column.name} has no room to park {n_keys} values"
        )
    number = F.lit(Decimal(valid_starts[0] - 1)) + F.col("seq_no")
    placeholder = (
        F.date_from_unix_date(number.cast("int"))
        if is_date
        else number.cast(column.type)
    )
    return order_by_key_hash(keys, ["key"]).select("key", placeholder)


def _unique_values_for_matched_keys(
    pair: TablePair, column: str, keep_identical: bool = False
) -> DataFrame:
    projected_pair = pair.map(
        lambda df: df.select(*quote_columns([*pair.keys, column]))
    )
    matched_df = diff_pair(
        projected_pair,
        keep_identical=keep_identical,
        shared_only=True,
        rules={},
        ignore=(),
    )
    return matched_df.select(
        "key",
        column_at("new", column).alias("wanted"),
        column_at("old", column).alias("held"),
    )


def _value_ownership(matched_df: DataFrame) -> DataFrame:
    """Return each ``value`` a row holds, flagged as held before and/or after the row's update."""
    value = F.col("value")
    update_order = key_digest(get_typed_columns(matched_df, within="key"))
    return (
        matched_df.select("*", update_order.alias("turn"))
        .withColumn("value", F.explode(F.array_distinct(F.array("wanted", "held"))))
        .filter(value.isNotNull())
        .select(
            "key",
            "turn",
            digest_rank(F.col("turn")).alias("rank"),
            value,
            value.eqNullSafe(F.col("held")).alias("before_turn"),
            value.eqNullSafe(F.col("wanted")).alias("after_turn"),
        )
    )


def _resolve_dependencies(updates_df: DataFrame, n_updates: int) -> DataFrame:
    """Return each held ``value``, its waves until free (``settled``) and unresolved edges (``n_open``).

    A dependency edge ``(value, awaits, waves)`` means that ``value`` is freed at least ``waves``
    after ``awaits``, or after the start if ``awaits`` is null. Each iteration finalizes the values
    with no unresolved edges and applies pointer jumping to the rest. This halves the depth of
    chains and ladder graphs, so a chain of n updates takes log n iterations. Once an iteration
    finalizes nothing, every unresolved value depends on a cycle.
    """
    edges_df = updates_df.filter(F.isnotnull("held")).select(
        F.col("held").alias("value"),
        F.col("wanted").alias("awaits"),
        F.lit(1).cast("long").alias("waves"),
    )
    resolved_dfs = []
    while True:
        summary_df = materialize(_summarize_dependencies(edges_df), "values")
        is_resolved = F.col("n_open") == 0
        n_resolved, n_edges = summary_df.agg(
            F.count_if(is_resolved), F.sum("n_open")
        ).first()
        # Only the first iteration can see a dependency on a value that no row holds.
        if not n_edges or (resolved_dfs and not n_resolved):
            return union_all([*resolved_dfs, summary_df])
        resolved_dfs.append(summary_df.filter(is_resolved))
        pending_edges_df = materialize(
            _close_resolved_dependencies(edges_df, summary_df, n_edges), "open-waits"
        )
        edges_df = materialize(
            _shortcut_dependencies(pending_edges_df, n_edges, longest_chain=n_updates),
            "waits",
        )


def _close_resolved_dependencies(
    edges_df: DataFrame, values: DataFrame, n_edges: int
) -> DataFrame:
    """Return unresolved values' edges with their out-degree ``n_own``, closing edges to resolved values."""
    out_degrees_df = values.select("value", F.col("n_open").alias("n_own"))
    pending_edges_df = salted_left_join(
        edges_df, out_degrees_df, ["value"], "awaits", n_edges
    ).filter("n_own > 0")
    dependencies_df = values.withColumnRenamed("value", "awaits")
    is_unresolved = F.col("n_open") > 0
    return salted_left_join(
        pending_edges_df, dependencies_df, ["awaits"], "value", n_edges
    ).select(
        "value",
        F.when(is_unresolved, F.col("awaits")).alias("awaits"),
        (
            F.col("waves") + F.when(is_unresolved, 0).otherwise(F.zeroifnull("settled"))
        ).alias("waves"),
        "n_own",
    )


def _shortcut_dependencies(
    edges_df: DataFrame, n_edges: int, longest_chain: int
) -> DataFrame:
    """Replace each edge with its dependency's edges (pointer jumping), unless fan-out is too high."""

    def make_edge(dependency: Column, n_waves: Column) -> Column:
        return F.struct(dependency.alias("next"), n_waves.alias("to_next"))

    adjacency_df = (
        edges_df.filter(F.col("n_own") <= MAX_SHORTCUT_DEPENDENCIES)
        .groupBy(F.col("value").alias("__awaited"), F.col("n_own").alias("n_onward"))
        .agg(F.collect_set(make_edge(F.col("awaits"), F.col("waves"))).alias("onward"))
        .withColumnRenamed("__awaited", "awaits")
    )
    can_shortcut = (F.col("n_onward") == 1) | (
        F.col("n_own") <= MAX_SHORTCUT_DEPENDENCIES
    )
    unchanged_edge = F.array(make_edge(F.col("awaits"), F.lit(0).cast("long")))
    next_edges = F.coalesce(F.when(can_shortcut, F.col("onward")), unchanged_edge)
    # Cap the sum: in a cycle it would double on every iteration and eventually overflow.
    total_waves = F.least(F.col("waves") + F.col("to_next"), F.lit(longest_chain))
    return (
        salted_left_join(edges_df, adjacency_df, ["awaits"], "value", n_edges)
        .select("value", "waves", F.inline(next_edges))
        .groupBy("value", F.col("next").alias("awaits"))
        .agg(F.max(total_waves).alias("waves"))
    )


def _summarize_dependencies(edges_df: DataFrame) -> DataFrame:
    """Return each value's unresolved edge count and the maximum waves over its resolved edges."""
    resolved_waves = F.max(F.when(F.isnull("awaits"), F.col("waves")))
    return edges_df.groupBy("value").agg(
        F.count("awaits").alias("n_open"), resolved_waves.alias("settled")
    )
