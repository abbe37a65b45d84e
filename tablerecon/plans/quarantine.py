"""Sync from an unvalidated export, quarantining unusable lines and auditing every line."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablerecon.functions.columns import any_null, column_at, quote_columns
from tablerecon.operators.copies import ExportLayout, diff_origins
from tablerecon.operators.diff import filter_changes, drop_identical_values
from tablerecon.operators.keys import drop_null_keys
from tablerecon.operators.skew import salted_left_join
from tablerecon.sources.scratch import materialize
from tablerecon.sources.versions import PendingVersion

log = logging.getLogger(__name__)

NULL_KEY = "null_key"
SUPERSEDED = "superseded"


@dataclass(frozen=True)
class ExportSyncResult:
    """The persisted outputs of an export sync, with line ``counts`` by origin and outcome."""

    ledger: DataFrame
    quarantine: DataFrame
    changes: DataFrame
    counts: dict[tuple[str, str], int]


def sync_export(
    lines_df: DataFrame,
    layout: ExportLayout,
    source_origin: str,
    target_origin: str,
    location: str,
) -> ExportSyncResult:
    """Compare two origins and atomically publish a change set, quarantine and audit ledger.

    The ledger assigns each line an ``outcome``: ``null_key``, ``superseded``, or the ``op`` of
    its key. ``related_line`` is the line that superseded it or that it was compared with.
    The quarantine contains the full null-key and superseded lines, with a ``reason`` column.
    """
    pending_version = PendingVersion(lines_df.sparkSession, location)
    line = column_at(layout.line)
    origin = column_at(layout.origin)
    outcome = F.col("outcome")

    lines_df = lines_df.filter(origin.isin(source_origin, target_origin))
    full_diff_df = diff_origins(lines_df, layout, source_origin, target_origin)
    diff_df = materialize(drop_identical_values(full_diff_df), "verdicts")
    ledger_df = pending_version.store(
        _build_audit_ledger(lines_df, layout, source_origin, diff_df), "ledger"
    )
    reasons_df = ledger_df.filter(outcome.isin(NULL_KEY, SUPERSEDED)).select(
        line, outcome.alias("reason")
    )
    quarantine_df = pending_version.store(
        lines_df.join(reasons_df, layout.line), "quarantine"
    )
    changes_df = pending_version.store(filter_changes(diff_df), "changes")

    counts = {
        tuple(group): n
        for *group, n in ledger_df.groupBy(origin, outcome).count().collect()
    }
    report = [[*group, n] for group, n in sorted(counts.items())]
    pending_version.publish(lines=report)
    for entry in report:
        log.info("%s, %s: %d lines", *entry)
    return ExportSyncResult(ledger_df, quarantine_df, changes_df, counts)


def _build_audit_ledger(
    lines_df: DataFrame, layout: ExportLayout, source_origin: str, diff_df: DataFrame
) -> DataFrame:
    line = column_at(layout.line)
    origin = column_at(layout.origin)
    line_metadata_df = lines_df.select(*quote_columns(layout.labels))
    key_outcomes_df = diff_df.select(
        "key.*", F.struct("op", "new_line", "old_line").alias("__verdict")
    )
    op, new_line, old_line = (
        F.col("__verdict")[name] for name in ("op", "new_line", "old_line")
    )
    retained_line = F.when(origin == source_origin, new_line).otherwise(old_line)
    matched_line = F.when(origin == source_origin, old_line).otherwise(new_line)
    joined_df = salted_left_join(
        drop_null_keys(line_metadata_df, layout.keys),
        key_outcomes_df,
        layout.keys,
        layout.line,
    )
    valid_key_df = joined_df.select(
        line,
        origin,
        F.when(line == retained_line, op).otherwise(SUPERSEDED).alias("outcome"),
        F.when(line == retained_line, matched_line)
        .otherwise(retained_line)
        .alias("related_line"),
    )
    null_key_df = line_metadata_df.filter(any_null(layout.keys)).select(
        line, origin, F.lit(NULL_KEY), F.lit(None)
    )
    return valid_key_df.union(null_key_df)
