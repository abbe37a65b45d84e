"""Sync related tables with foreign key checks enabled or with primary key remapping."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablerecon.model import DELETE, INSERT, UPDATE, ChangeCounts, Database, Table
from tablerecon.operators.comparison import Comparison, compare_pairs, count_by_op
from tablerecon.operators.matching import find_rekeyed_rows
from tablerecon.operators.references import (
    ForeignKey,
    flag_blocked_changes,
    topological_sort_tables,
    remap_keys,
)
from tablerecon.operators.schema import pair_tables
from tablerecon.operators.statements import ScriptStyle
from tablerecon.plans.apply import SyncedTable, sync_database
from tablerecon.plans.script import WrittenScript, write_script
from tablerecon.session import concurrent_map
from tablerecon.sources.scratch import materialize
from tablerecon.sources.script_files import ScriptWriter
from tablerecon.sources.versions import PendingVersion

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ForeignKeySafeScript:
    """The script for the allowed changes, and the blocked changes per table.

    Blocked changes are in ``held`` and have a ``blocked_by`` column.
    """

    written: WrittenScript
    held: Mapping[str, Comparison]


@dataclass(frozen=True)
class RemappedTable:
    """A synced table, with the ``old_key`` and new ``key`` of each rekeyed row."""

    corrected: SyncedTable
    moves: DataFrame


def write_foreign_key_safe_script(
    source: Database,
    target: Database,
    foreign_keys: Sequence[ForeignKey],
    location: str,
    style: ScriptStyle = ScriptStyle(),
) -> ForeignKeySafeScript:
    """Write a sync script that runs with foreign key checks enabled to ``<location>/script``.

    Updates and inserts run parents first, followed by deletes, children first. Unlike in the
    standard script, a row therefore cannot reuse a unique value from a deleted row. Changes that
    would violate referential integrity are published in full to ``<location>/held``.
    """
    pairs = {pair.name: pair for pair in pair_tables(source, target)}
    table_names = topological_sort_tables(pairs, foreign_keys)
    writer = ScriptWriter(
        source.spark,
        f"{location}/script",
        source.name,
        target.name,
        style,
        keeps_checks=True,
    )
    pending_version = PendingVersion(source.spark, f"{location}/held")
    comparisons = compare_pairs(list(pairs.values()))
    flagged_changes = flag_blocked_changes(
        pairs, {name: comparisons[name].changes for name in table_names}, foreign_keys
    )

    def split_changes(name: str) -> tuple[Comparison, Comparison]:
        comparison = comparisons[name]
        allowed_df = flagged_changes[name].filter(F.isnull("blocked_by"))
        blocked = pending_version.store(
            flagged_changes[name].filter(F.isnotnull("blocked_by")), "quarantine", name
        )
        counts = ChangeCounts(comparison.counts.identical, **count_by_op(allowed_df))
        blocked = Comparison(
            comparison.spec, ChangeCounts(**count_by_op(blocked)), blocked
        )
        log.info("%s: %s; held back: %s", name, counts, blocked.counts)
        return Comparison(comparison.spec, counts, allowed_df), blocked

    splits = zip(*concurrent_map(source.spark, split_changes, table_names))
    allowed, blocked = (dict(zip(table_names, split)) for split in splits)
    pending_version.publish(
        counts={name: asdict(comparison.counts) for name, comparison in blocked.items()}
    )
    order = [(name, (UPDATE, INSERT)) for name in table_names] + [
        (name, (DELETE,)) for name in table_names[::-1]
    ]
    return ForeignKeySafeScript(write_script(allowed, writer, order), blocked)


def sync_with_key_remapping(
    source: Database,
    target: Database,
    parent: str,
    children: Mapping[str, str],
    location: str,
) -> dict[str, RemappedTable]:
    """Sync a parent table and its ``children``, a mapping of table name to foreign key column.

    A parent row that appears as a delete plus an insert is treated as rekeyed if no other such row
    has the same content. Its new key is cascaded to the children before the comparison, so their
    target-only values are preserved. The ``key_map`` is published with the synced tables.
    """
    source = source.only(parent, *children)
    pairs = {pair.name: pair for pair in pair_tables(source, target)}
    join_keys = {parent: pairs[parent].keys[0], **children}
    for name, column in join_keys.items():
        ForeignKey(name, column, parent).check(pairs)
    rekeyed_df = find_rekeyed_rows(
        pairs[parent].source, pairs[parent].target, join_keys[parent]
    )
    key_map_df = materialize(
        rekeyed_df.filter(~F.col("ambiguous")).drop("ambiguous"), "key-map"
    )

    tables, key_changes = {}, {}
    for name, pair in pairs.items():
        remapped_df, key_changes[name] = remap_keys(
            pair.target, pair.keys, join_keys[name], key_map_df
        )
        tables[name] = Table(pair.spec, remapped_df)
    synced_tables = sync_database(
        source, replace(target, tables=tables), location, key_map=key_map_df
    )
    return {
        name: RemappedTable(synced_tables[name], key_changes[name]) for name in pairs
    }
