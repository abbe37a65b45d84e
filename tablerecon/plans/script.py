"""The main job: generate the SQL script that syncs a target database to its source."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from tablerecon.errors import InvalidKey
from tablerecon.model import SCRIPT_ORDER, ChangeCounts, Database, TablePair, TableSpec
from tablerecon.operators.comparison import Comparison, compare_pairs
from tablerecon.operators.diff import as_inserts, invert_changes
from tablerecon.operators.schema import pair_tables
from tablerecon.operators.script import Script, order_statements, render_table
from tablerecon.operators.statements import ScriptStyle
from tablerecon.operators.unique import replace_conflicts_with_placeholders
from tablerecon.session import concurrent_map
from tablerecon.sources.scratch import materialize
from tablerecon.sources.script_files import ScriptWriter

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class WrittenScript:
    """A generated script, its output directory and its changes per table."""

    script: Script
    path: str
    tables: Mapping[str, Comparison]

    @property
    def counts(self) -> dict[str, ChangeCounts]:
        return {name: comparison.counts for name, comparison in self.tables.items()}

    @property
    def total(self) -> ChangeCounts:
        return sum(self.counts.values(), ChangeCounts())


def sync_script(
    source: Database,
    target: Database,
    location: str,
    style: ScriptStyle = ScriptStyle(),
) -> WrittenScript:
    """Compare every source table with its target and write the script that syncs the target.

    Missing tables or columns and undeclared, null or duplicate keys raise an error before any of
    the script is written. Neither database is modified.
    """
    pairs = pair_tables(source, target)
    writer = ScriptWriter(source.spark, location, source.name, target.name, style)
    return write_script(compare_pairs(pairs), writer)


def two_step_scripts(
    source: Database,
    target: Database,
    location: str,
    style: ScriptStyle = ScriptStyle(),
) -> dict[str, WrittenScript]:
    """Write a two-phase sync for a target in which rows swap unique values.

    Direct updates would violate unique constraints, so ``<location>/park`` first replaces the
    conflicting values with placeholders, and ``<location>/sync`` completes the sync from there.
    Each runs in its own transaction, so readers of the target see the placeholders in between.
    """
    pairs = pair_tables(source, target)
    if not any(pair.spec.unique for pair in pairs):
        raise InvalidKey("no table declares a unique column, so one script will do")
    writers = {
        phase: ScriptWriter(
            source.spark, f"{location}/{phase}", source.name, target.name, style
        )
        for phase in ("park", "sync")
    }
    # Placeholders must be set and replaced even if a comparison rule treats them as equal
    # to the real value.
    pairs = [
        replace(pair, spec=_with_exact_unique_comparison(pair.spec)) for pair in pairs
    ]
    phases = {"park": {}, "sync": compare_pairs(pairs)}
    for pair in [pair for pair in pairs if pair.spec.unique]:
        phases["park"][pair.name], phases["sync"][pair.name] = (
            _split_into_placeholder_phases(pair, phases["sync"])
        )
    return {phase: write_script(phases[phase], writers[phase]) for phase in phases}


def rollback_script(
    source: Database,
    target: Database,
    location: str,
    style: ScriptStyle = ScriptStyle(),
) -> WrittenScript:
    """Write the script that rolls back a sync. Call this before running the sync.

    Deleted rows are restored in full, including target-only columns.
    """

    def invert_comparison(comparison: Comparison) -> Comparison:
        counts = replace(
            comparison.counts,
            insert=comparison.counts.delete,
            delete=comparison.counts.insert,
        )
        return Comparison(comparison.spec, counts, invert_changes(comparison.changes))

    pairs = pair_tables(source, target)
    snapshot_name = f"{target.name} before its sync with {source.name}"
    writer = ScriptWriter(source.spark, location, snapshot_name, target.name, style)
    comparisons = compare_pairs(pairs, keep_target_layout=True)
    return write_script(
        {
            name: invert_comparison(comparison)
            for name, comparison in comparisons.items()
        },
        writer,
    )


def full_load_script(
    source: Database,
    target_name: str,
    location: str,
    style: ScriptStyle = ScriptStyle(),
) -> WrittenScript:
    """Write the script that loads all source rows into an empty target.

    Keys are not validated, but tables declared ``as_set`` are deduplicated.
    """

    def build_inserts(pair: TablePair) -> Comparison:
        spec, df = pair.spec, pair.source
        if spec.as_set:
            df = materialize(spec.each_once(df), "distinct-rows")
        return Comparison(
            spec, ChangeCounts(insert=df.count()), as_inserts(df, pair.keys)
        )

    pairs = pair_tables(source, source)
    writer = ScriptWriter(source.spark, location, source.name, target_name, style)
    comparisons = concurrent_map(source.spark, build_inserts, pairs)
    return write_script(
        {comparison.spec.name: comparison for comparison in comparisons}, writer
    )


def write_script(
    comparisons: Mapping[str, Comparison],
    writer: ScriptWriter,
    order: Iterable[tuple[str, Sequence[str]]] | None = None,
) -> WrittenScript:
    """Render changes as SQL statements, sort them and publish the script.

    ``order`` lists ``(table name, ops)`` pairs in output order. By default, tables are written
    one after another, each with its deletes, then updates, then inserts.
    """
    sections = (
        (comparisons[name], ops)
        for name, ops in order
        or ((table_name, SCRIPT_ORDER) for table_name in comparisons)
    )
    script = order_statements(
        [
            render_table(
                comparison.changes,
                comparison.counts,
                comparison.spec,
                writer.style,
                ops,
            )
            for comparison, ops in sections
        ]
    )
    counts = {name: comparison.counts for name, comparison in comparisons.items()}
    result = WrittenScript(script, writer.write(script, counts), comparisons)
    log.info("in total %s; script written to %s", result.total, result.path)
    return result


def _split_into_placeholder_phases(
    pair: TablePair, comparisons: Mapping[str, Comparison]
) -> list[Comparison]:
    """Split a table's changes into placeholder and sync phases, re-comparing only changed rows."""

    def compare_phase(
        source_df: DataFrame, target_df: DataFrame, n_shared: int
    ) -> Comparison:
        comparison = compare_pairs([TablePair(pair.spec, source_df, target_df)])[
            pair.name
        ]
        n_identical = n_shared - comparison.counts.update
        return replace(
            comparison, counts=replace(comparison.counts, identical=n_identical)
        )

    changes_df = comparisons[pair.name].changes
    counts = comparisons[pair.name].counts
    new_df, old_df = (
        changes_df.dropna(subset=side).select(f"{side}.*") for side in ("new", "old")
    )
    placeholder_df = replace_conflicts_with_placeholders(
        TablePair(pair.spec, new_df, old_df), whole=pair
    )
    return [
        compare_phase(placeholder_df, old_df, counts.target_rows),
        compare_phase(new_df, placeholder_df, counts.shared_rows),
    ]


def _with_exact_unique_comparison(spec: TableSpec) -> TableSpec:
    unique_columns = {name.lower() for name in spec.unique}
    rules = {
        name: rule
        for name, rule in spec.rules.items()
        if name.lower() not in unique_columns
    }
    return replace(spec, rules=rules)
