"""Sync a target database with its source directly in Spark, without generating a SQL script."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tablerecon.errors import VerificationFailed
from tablerecon.model import ChangeCounts, Database, TablePair
from tablerecon.operators.apply import apply_changes
from tablerecon.operators.comparison import compare_pairs, count_changes
from tablerecon.operators.schema import pair_tables
from tablerecon.session import concurrent_map
from tablerecon.sources.versions import PendingVersion

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SyncedTable:
    """A synced table as read back, its ``changes``, and counts of applied and remaining changes."""

    rows: DataFrame
    changes: DataFrame
    made: ChangeCounts
    remaining: ChangeCounts


def sync_database(
    source: Database, target: Database, location: str, **attachments: DataFrame
) -> dict[str, SyncedTable]:
    """Write a synced copy and the change set of every target table that exists in the source.

    Each table is read back and verified against the source. The tables and any ``attachments`` are
    published only if all tables are in sync; ``location`` can then be opened as a database. The
    inputs are not modified.
    """
    pairs = pair_tables(source, target)
    pending_version = PendingVersion(source.spark, location)
    comparisons = compare_pairs(pairs)

    def sync_table(pair: TablePair) -> SyncedTable:
        changes = pending_version.store(
            comparisons[pair.name].changes, "changes", pair.name
        )
        synced_df = apply_changes(pair.spec.each_once(pair.target), changes)
        written_df = pending_version.store(synced_df, "tables", pair.name)
        remaining = count_changes([TablePair(pair.spec, pair.source, written_df)])[
            pair.name
        ]
        return SyncedTable(
            written_df, changes, comparisons[pair.name].counts, remaining
        )

    tables = {}
    for pair, table in zip(
        pairs, concurrent_map(source.spark, sync_table, pairs), strict=True
    ):
        log.info("corrected %s: %s", pair.name, table.made)
        tables[pair.name] = table
    if out_of_sync := [
        name for name, table in tables.items() if not table.remaining.in_sync
    ]:
        raise VerificationFailed(
            f"nothing was published; still out of sync: {', '.join(out_of_sync)}"
        )
    for attachment_name, attachment_df in attachments.items():
        pending_version.store(attachment_df, attachment_name)
    pending_version.publish()
    return tables
