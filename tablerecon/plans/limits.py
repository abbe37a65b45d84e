"""Sync into a target whose column constraints are stricter than the source's."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablerecon.errors import VerificationFailed
from tablerecon.functions.columns import require_fields
from tablerecon.model import Database, TablePair
from tablerecon.operators.apply import apply_changes
from tablerecon.operators.comparison import compare_pairs
from tablerecon.operators.limits import ValueConstraint, with_constraint_violations
from tablerecon.operators.schema import pair_tables
from tablerecon.session import concurrent_map
from tablerecon.sources.versions import PendingVersion


@dataclass(frozen=True)
class LimitedSyncResult:
    """The synced table as read back, with its applied and quarantined changes.

    Both change sets have an ``unfit`` column listing constraint violations.
    """

    rows: DataFrame
    applied: DataFrame
    quarantine: DataFrame


def sync_within_limits(
    source: Database,
    target: Database,
    constraints: Mapping[str, Mapping[str, ValueConstraint]],
    location: str,
) -> dict[str, LimitedSyncResult]:
    """Publish a synced copy of the target, enforcing constraints keyed by table and column.

    If any value in a change violates a constraint, the entire change is quarantined. Nothing is
    published unless the remaining diff between the source and the copy matches the quarantine.
    """
    pairs = pair_tables(source, target)
    for name, table in source.only(*constraints).tables.items():
        require_fields(table.rows.schema, _get_table_limits(constraints, name))
    pending_version = PendingVersion(source.spark, location)
    comparisons = compare_pairs(pairs)

    def sync_table(pair: TablePair) -> LimitedSyncResult:
        changes_df = with_constraint_violations(
            comparisons[pair.name].changes, _get_table_limits(constraints, pair.name)
        )
        applied_df = pending_version.store(
            changes_df.filter(F.size("unfit") == 0), "changes", pair.name
        )
        quarantine_df = pending_version.store(
            changes_df.filter(F.size("unfit") > 0), "quarantine", pair.name
        )
        synced_df = apply_changes(pair.spec.each_once(pair.target), applied_df)
        written_df = pending_version.store(synced_df, "tables", pair.name)
        remaining_df = compare_pairs([TablePair(pair.spec, pair.source, written_df)])[
            pair.name
        ].changes
        match_counts_df = (
            remaining_df.union(quarantine_df.drop("unfit"))
            .groupBy("key", "op", "changed")
            .count()
        )
        if not match_counts_df.filter(F.col("count") != 2).isEmpty():
            raise VerificationFailed(
                f"nothing was published; {pair.name} has unexpected changes"
            )
        return LimitedSyncResult(written_df, applied_df, quarantine_df)

    results = concurrent_map(source.spark, sync_table, pairs)
    results_by_table = {
        pair.name: result for pair, result in zip(pairs, results, strict=True)
    }
    pending_version.publish()
    return results_by_table


def _get_table_limits(
    constraints: Mapping[str, Mapping[str, ValueConstraint]], table_name: str
) -> Mapping[str, ValueConstraint]:
    return next(
        (
            by_column
            for name, by_column in constraints.items()
            if name.lower() == table_name.lower()
        ),
        {},
    )
