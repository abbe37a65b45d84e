"""Sync a partitioned table by overwriting only the affected partitions."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablerecon.operators.apply import apply_changes
from tablerecon.operators.diff import diff_table
from tablerecon.sources.partitioned import PartitionedTable
from tablerecon.sources.scratch import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PartitionSyncResult:
    """The pre-sync table snapshot, the applied changes and the affected partition values."""

    before: DataFrame
    changes: DataFrame
    touched: frozenset[str]


def sync_partitions(
    source_df: DataFrame, table: PartitionedTable
) -> PartitionSyncResult:
    """Sync a partitioned table to ``source_df``, leaving unaffected partitions' files intact.

    A row whose partition value changes affects both its old and its new partition. If there
    are no differences, nothing is written to the table.
    """
    before_df = table.read()
    changes_df = materialize(
        diff_table(source_df, before_df, table.spec.keys), "changes"
    )
    row_versions_df = changes_df.select(
        F.inline(F.array_compact(F.array("old", "new")))
    )
    affected_partitions = frozenset(
        value for (value,) in row_versions_df.select(table.label).distinct().collect()
    )
    if affected_partitions:
        table.write(
            apply_changes(table.read(affected_partitions), changes_df),
            replacing=affected_partitions,
        )
    log.info(
        "%s: %d partitions replaced or dropped",
        table.spec.name,
        len(affected_partitions),
    )
    return PartitionSyncResult(before_df, changes_df, affected_partitions)
