"""Compare the tables of two databases and validate their keys in the same pass."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablerecon.errors import InvalidKey
from tablerecon.functions.columns import (
    all_of,
    any_of,
    get_typed_columns,
    quote_columns,
    to_struct,
)
from tablerecon.functions.hashing import fingerprint_as_longs
from tablerecon.model import (
    DELETE,
    IDENTICAL,
    INSERT,
    KEY_PROBLEMS,
    SCRIPT_ORDER,
    UPDATE,
    ChangeCounts,
    TablePair,
    TableSpec,
)
from tablerecon.operators.diff import (
    diff_with_key_validation,
    detect_key_problem,
    normalized_key_columns,
)
from tablerecon.operators.schema import align_columns, align_pair
from tablerecon.session import concurrent_map
from tablerecon.sources.scratch import materialize

log = logging.getLogger(__name__)

# The number of keys for each op or key problem.
OpCounts = Mapping[str, int]


@dataclass(frozen=True)
class Comparison:
    """A table's change counts and its materialized change set, excluding identical rows."""

    spec: TableSpec
    counts: ChangeCounts
    changes: DataFrame


def compare_pairs(
    pairs: Sequence[TablePair], keep_target_layout: bool = False
) -> dict[str, Comparison]:
    """Compute, count and materialize the changes for each table.

    Raises a single :class:`InvalidKey` listing all tables with invalid keys. Each side is read
    and shuffled once, unless the table sets ``few_changes``. In that case only keys and
    fingerprints are shuffled, and a second scan fetches the rows of the keys that differ.
    """

    def compare(pair: TablePair) -> tuple[DataFrame, OpCounts]:
        if pair.spec.few_changes:
            return _diff_with_fingerprint_filter(pair, keep_target_layout)
        return _materialize_changes(diff_with_key_validation(pair, keep_target_layout))

    change_sets, op_counts = zip(
        *concurrent_map(pairs[0].source.sparkSession, compare, pairs)
    )
    counts = _validate_counts(pairs, op_counts)
    return {
        p.name: Comparison(p.spec, counts[p.name], changes)
        for p, changes in zip(pairs, change_sets)
    }


def count_changes(pairs: Sequence[TablePair]) -> dict[str, ChangeCounts]:
    """Count each table's changes; raise one :class:`InvalidKey` for all tables with invalid keys."""
    spark = pairs[0].source.sparkSession
    return _validate_counts(
        pairs, concurrent_map(spark, lambda p: count_by_op(classify_keys(p)), pairs)
    )


def classify_keys(pair: TablePair) -> DataFrame:
    """Return each ``key`` with its change type, or one of ``KEY_PROBLEMS``, as ``op``.

    Only keys and 128-bit row fingerprints are shuffled, unless rules need the actual values.
    """
    return (
        diff_with_key_validation(pair).select("key", "op")
        if pair.spec.rules
        else _classify_by_fingerprint(pair)
    )


def count_by_op(changes: DataFrame) -> OpCounts:
    """Count the keys of a change set by ``op``."""
    return dict(changes.groupBy("op").count().collect())


def _classify_by_fingerprint(pair: TablePair) -> DataFrame:
    """Like :func:`classify_keys`, but ignore comparison rules."""
    spec, pair = pair.spec, align_pair(pair)
    values = get_typed_columns(
        pair.source, without=[*spec.ignore, *(() if spec.fold_key else spec.keys)]
    )
    hash_halves = (
        dict(zip(("__high", "__low"), fingerprint_as_longs(values))) if values else {}
    )
    projection = normalized_key_columns(pair.source, spec) + [
        half.alias(name) for name, half in hash_halves.items()
    ]
    combined = pair.source.select(*projection, F.lit(True).alias("__is_source")).union(
        pair.target.select(*projection, F.lit(False))
    )
    source_count = F.count_if("__is_source")
    target_count = F.count_if(~F.col("__is_source"))
    # Two equal fingerprints XOR to zero.
    differs = any_of(F.bit_xor(half) != 0 for half in hash_halves)
    change_op = (
        F.when(target_count == 0, INSERT)
        .when(source_count == 0, DELETE)
        .when(differs, UPDATE)
    )
    op = F.coalesce(
        detect_key_problem(pair, source_count, target_count),
        change_op,
        F.lit(IDENTICAL),
    )
    return (
        combined.groupBy(*quote_columns(pair.keys))
        .agg(op.alias("__op"))
        .select(to_struct(get_typed_columns(combined, pair.keys)), "__op")
        .toDF("key", "op")
    )


def _diff_with_fingerprint_filter(
    pair: TablePair, keep_target_layout: bool
) -> tuple[DataFrame, OpCounts]:
    """Compare full rows only for the keys whose fingerprints differ.

    These keys are materialized, so Spark broadcasts them if there are few, and identical rows are
    then filtered out before the shuffle. A table without changes is not scanned again.
    """
    mismatches, fingerprint_counts = _materialize_changes(
        _classify_by_fingerprint(pair)
    )
    if fingerprint_counts.keys() & set(KEY_PROBLEMS):
        return mismatches, fingerprint_counts
    candidate_keys = mismatches.select(F.col("key").alias("__key"))
    candidate_keys = candidate_keys.filter(
        F.lit(bool(fingerprint_counts.keys() - {IDENTICAL}))
    )
    pair = TablePair(
        pair.spec, *align_columns(pair.source, pair.target, keep_target_layout)
    )
    key_pairs = zip(
        normalized_key_columns(pair.source, pair.spec),
        get_typed_columns(candidate_keys, within="__key"),
    )
    join_condition = all_of(key == candidate.value for key, candidate in key_pairs)
    filtered_pair = pair.map(
        lambda df: df.join(candidate_keys, join_condition, "left_semi")
    )
    changes, diff_counts = _materialize_changes(
        diff_with_key_validation(filtered_pair, keep_target_layout)
    )
    n_identical = fingerprint_counts.get(IDENTICAL, 0) + diff_counts.get(IDENTICAL, 0)
    return changes, {**diff_counts, IDENTICAL: n_identical}


def _materialize_changes(classified: DataFrame) -> tuple[DataFrame, OpCounts]:
    """Materialize and count the changes, storing only ``op`` for all other keys to save space."""
    is_change = F.col("op").isin(*SCRIPT_ORDER)
    masked_columns = {
        name: F.when(is_change, F.col(name))
        for name in classified.columns
        if name != "op"
    }
    materialized = materialize(classified.withColumns(masked_columns), "changes")
    return materialized.filter(is_change), count_by_op(materialized)


def _validate_counts(
    pairs: Sequence[TablePair], op_counts: Iterable[OpCounts]
) -> dict[str, ChangeCounts]:
    counts, errors = {}, []
    for pair, table_counts in zip(pairs, op_counts, strict=True):
        if problems := [problem for problem in KEY_PROBLEMS if problem in table_counts]:
            errors.append(f"table {pair.name} has {' and '.join(problems)}")
        else:
            counts[pair.name] = ChangeCounts(**table_counts)
            log.info("compared %s: %s", pair.name, counts[pair.name])
    if errors:
        raise InvalidKey("; ".join(errors))
    return counts
