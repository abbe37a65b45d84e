"""Compare and merge multiple replicas of a table stored in a single unvalidated export."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablerecon.functions.columns import (
    TypedColumn,
    all_of,
    column_at,
    get_typed_columns,
    failed_check_names,
    quote_columns,
    to_struct,
)
from tablerecon.functions.equality import exactly_equal
from tablerecon.functions.hashing import fingerprint_as_longs
from tablerecon.functions.ranges import integer_div
from tablerecon.model import DELETE, INSERT, UPDATE
from tablerecon.operators.diff import classify_changes
from tablerecon.operators.keys import get_latest_rows, drop_null_keys
from tablerecon.operators.ordering import order_by_key_hash
from tablerecon.operators.skew import salted_left_join
from tablerecon.sources.scratch import materialize

# The origins that contain a key are collected in chunks of this size to keep row size bounded.
ORIGINS_PER_CHUNK = 1_024


@dataclass(frozen=True)
class ExportLayout:
    """The key and metadata columns of an export.

    ``origin`` identifies the replica a row comes from, and ``line`` is a unique line number. For
    each origin and key, the row with the highest line number is used; null keys are ignored.
    """

    keys: tuple[str, ...]
    origin: str
    line: str

    @property
    def labels(self) -> list[str]:
        return [*self.keys, self.origin, self.line]

    def values(self, export: DataFrame) -> list[TypedColumn]:
        return get_typed_columns(export, without=self.labels)

    def fingerprinted(self, export: DataFrame) -> DataFrame:
        """Replace all value columns with a fixed-size 128-bit fingerprint."""
        high, low = fingerprint_as_longs(self.values(export))
        return export.select(
            *quote_columns(self.labels), high.alias("__high"), low.alias("__low")
        )


def get_latest_states(
    export: DataFrame, layout: ExportLayout, **origins: str
) -> DataFrame:
    """Return one row per ``key`` with each named origin's latest values and ``<name>_line``.

    Both are null if the key is missing from that origin. This is a single aggregation, so
    duplicates are combined before the shuffle, and it also works on streaming DataFrames.
    """
    state = to_struct(layout.values(export))
    origin = column_at(layout.origin)
    aggregates = []
    for name, origin_id in origins.items():
        line = F.when(origin == origin_id, column_at(layout.line))
        aggregates.append(
            F.max_by(F.when(origin == origin_id, state), line).alias(name)
        )
        aggregates.append(F.max(line).alias(f"{name}_line"))
    return (
        drop_null_keys(export, layout.keys)
        .filter(origin.isin(*origins.values()))
        .groupBy(*quote_columns(layout.keys))
        .agg(F.struct(*aggregates).alias("__states"))
        .select(
            to_struct(get_typed_columns(export, layout.keys)).alias("key"), "__states.*"
        )
    )


def diff_origins(
    export: DataFrame, layout: ExportLayout, source: str, target: str
) -> DataFrame:
    """Return the change set between two origins, including identical rows.

    ``new_line`` and ``old_line`` are the line numbers of the compared rows.
    """
    states = get_latest_states(export, layout, new=source, old=target)
    row_structs = (
        F.when(F.isnotnull(side), F.struct("key.*", f"{side}.*")).alias(side)
        for side in ("new", "old")
    )
    return classify_changes(states).select(
        "op", "key", *row_structs, "changed", "new_line", "old_line"
    )


def compare_replicas(export: DataFrame, layout: ExportLayout, source: str) -> DataFrame:
    """Compare a source with all other origins in one pass, instead of once per replica.

    Returns the origin, the key and ``op`` for each mismatch. ``n_agreeing`` counts the replicas
    with the same mismatch, including that one. Any number of origins is supported, and a source
    with no rows is treated as an empty table.
    """
    origin = column_at(layout.origin)
    state_columns = [*layout.keys, "__high", "__low"]
    states = get_latest_rows(
        layout.fingerprinted(export), [*layout.keys, layout.origin], layout.line
    )
    states = materialize(states, "states")
    replicas = materialize(
        export.select(origin).filter(origin != source).distinct(), "copies"
    )
    n_replicas = replicas.count()

    # Group the origins that have the same fingerprint for a key.
    state_groups = states.groupBy(*quote_columns(state_columns)).agg(
        F.count_if(origin != source).alias("n_agreeing"),
        F.bool_or(origin == source).alias("__true"),
    )
    state_groups = materialize(state_groups, "camps")
    key_stats = state_groups.groupBy(*quote_columns(layout.keys)).agg(
        F.bool_or("__true").alias("__in_source"),
        (n_replicas - F.sum("n_agreeing")).alias("__lacking"),
    )
    key_stats = materialize(key_stats, "keys")

    # The number of origins bounds the skew: both the groups per key and the rows per group.
    mismatched_groups = salted_left_join(
        state_groups.filter(~F.col("__true")),
        key_stats,
        layout.keys,
        "__low",
        n_replicas,
    )
    op = F.when(F.col("__in_source"), UPDATE).otherwise(DELETE).alias("op")
    mismatched_rows = (
        salted_left_join(
            states, mismatched_groups, state_columns, layout.line, n_replicas
        )
        .filter(F.isnotnull("n_agreeing"))
        .select(origin, *quote_columns(layout.keys), op, "n_agreeing")
    )
    missing_keys = key_stats.filter(F.col("__in_source") & (F.col("__lacking") > 0))
    return mismatched_rows.union(
        _find_missing_replica_rows(states, missing_keys, replicas, n_replicas, layout)
    )


def three_way_merge(
    export: DataFrame, layout: ExportLayout, base: str, source: str, target: str
) -> DataFrame:
    """Merge the source's changes into an independently modified target, given their common base.

    Returns ``key``, the ``merged`` state (null if absent), the ``conflict_columns`` that hold
    three different values, all three ``versions`` of a conflict, and the ``outcome``:

    ``same``         source and target agree
    ``take_source``  only the source changed
    ``keep_target``  only the target changed
    ``merged``       both changed, in different columns
    ``conflict``     anything else; the target's state is kept
    """
    states = get_latest_states(export, layout, base=base, source=source, target=target)
    sides = ["base", "source", "target"]
    is_mergeable, merged_columns = {}, []
    for base_col, source_col, target_col in zip(
        *(get_typed_columns(states, within=side) for side in sides)
    ):
        source_unchanged = exactly_equal(base_col, source_col)
        is_mergeable[source_col.name] = (
            source_unchanged
            | exactly_equal(base_col, target_col)
            | exactly_equal(source_col, target_col)
        )
        merged_columns.append(
            source_col.with_value(
                F.when(source_unchanged, target_col.value).otherwise(source_col.value)
            )
        )

    all_present = all_of(F.isnotnull(side) for side in sides)
    conflict_columns = F.when(all_present, failed_check_names(is_mergeable)).otherwise(
        F.array()
    )
    base_col, source_col, target_col = get_typed_columns(states, sides)
    outcome = (
        F.when(exactly_equal(source_col, target_col), "same")
        .when(exactly_equal(target_col, base_col), "take_source")
        .when(exactly_equal(source_col, base_col), "keep_target")
        .when(all_present & (F.size("conflict_columns") == 0), "merged")
        .otherwise("conflict")
    )
    with_outcome = states.withColumn("conflict_columns", conflict_columns).withColumn(
        "outcome", outcome
    )
    merged = (
        F.when(F.col("outcome") == "take_source", source_col.value)
        .when(F.col("outcome") == "merged", to_struct(merged_columns))
        .otherwise(target_col.value)
    )
    versions = F.when(F.col("outcome") == "conflict", F.struct(*sides))
    return with_outcome.select(
        "key",
        "outcome",
        merged.alias("merged"),
        "conflict_columns",
        versions.alias("versions"),
    )


def _find_missing_replica_rows(
    states: DataFrame,
    missing_keys: DataFrame,
    replicas: DataFrame,
    n_replicas: int,
    layout: ExportLayout,
) -> DataFrame:
    """Return an insert for each replica missing a key, by finding gaps in the replica IDs."""
    keys = quote_columns(layout.keys)
    origin = column_at(layout.origin)
    chunk = F.col("__chunk")
    ordered_replicas = order_by_key_hash(replicas, [layout.origin])
    replica_ids = materialize(
        ordered_replicas.select(origin, (F.col("seq_no") - 1).alias("__no")), "numbers"
    )
    present_ids = (
        states.join(replica_ids, layout.origin)
        .groupBy(*keys, integer_div(F.col("__no"), ORIGINS_PER_CHUNK).alias("__chunk"))
        .agg(F.collect_list("__no").alias("__holders"))
    )
    chunk_start = chunk * ORIGINS_PER_CHUNK
    expected_ids = F.sequence(
        chunk_start, F.least(chunk_start + ORIGINS_PER_CHUNK, F.lit(n_replicas)) - 1
    )
    all_chunks = F.sequence(
        F.lit(0).cast("long"), F.lit((n_replicas - 1) // ORIGINS_PER_CHUNK)
    )
    return (
        missing_keys.withColumn("__chunk", F.explode(all_chunks))
        .join(present_ids, [*layout.keys, "__chunk"], "left")
        .withColumn(
            "__no",
            F.explode(F.array_except(expected_ids, F.coalesce("__holders", F.array()))),
        )
        .join(replica_ids, "__no")
        .select(origin, *keys, F.lit(INSERT), "__lacking")
    )
