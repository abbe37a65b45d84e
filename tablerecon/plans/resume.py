"""Persist a database's change sets, tracking progress so that an interrupted run can resume."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablerecon.errors import LocationError
from tablerecon.model import Database, TablePair
from tablerecon.operators.comparison import compare_pairs
from tablerecon.operators.schema import pair_tables
from tablerecon.session import CONCURRENT_TABLES, concurrent_map
from tablerecon.sources.versions import VersionedDirectory

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StoredChanges:
    """A table's change set and the number of the run that wrote it."""

    changes: DataFrame
    run_no: int


def store_change_sets(
    source: Database,
    target: Database,
    location: str,
    should_stop: Callable[[str], bool] = lambda table_name: False,
    max_workers: int = CONCURRENT_TABLES,
) -> bool:
    """Write each table's change set, resuming any incomplete run. Return True once all are written.

    A table is complete once it is listed in a published manifest. Uncommitted output is never
    read, and a later run recomputes that table. After a complete run, the next call starts a
    new comparison.

    ``should_stop`` is called between writing a table and committing it, so that a timeout or
    shutdown request can end the run at the point where a crash would do the most harm.
    """
    pairs = pair_tables(source, target)
    output_dir = VersionedDirectory(source.spark, location)
    databases = [source.name, target.name]
    run_no, completed_tables = 1, {}
    if (previous_manifest := output_dir.latest) and not previous_manifest["complete"]:
        if previous_manifest["databases"] != databases:
            previous_databases = " with ".join(previous_manifest["databases"])
            raise LocationError(
                f"the unfinished run at {location} compares {previous_databases}"
            )
        run_no, completed_tables = previous_manifest["run_no"] + 1, dict(
            previous_manifest["finished"]
        )

    def commit_progress(complete: bool = False) -> None:
        progress = {
            "run_no": run_no,
            "complete": complete,
            "finished": completed_tables,
        }
        output_dir.publish({"databases": databases, **progress})

    def write_changes(pair: TablePair) -> dict:
        changes_df = compare_pairs([pair])[pair.name].changes
        subdir = output_dir.new_subfolder()
        changes_df.write.parquet(output_dir.path_of(subdir))
        return {
            "folder": subdir,
            "schema": changes_df.schema.jsonValue(),
            "run_no": run_no,
        }

    commit_progress()
    pending_pairs = [pair for pair in pairs if pair.name not in completed_tables]
    entries = concurrent_map(source.spark, write_changes, pending_pairs, max_workers)
    for pair, entry in zip(pending_pairs, entries, strict=True):
        if should_stop(pair.name):
            log.warning(
                "run %d stopped before table %s was recorded", run_no, pair.name
            )
            return False
        completed_tables[pair.name] = entry
        commit_progress()
        log.info("run %d stored the changes of %s", run_no, pair.name)
    commit_progress(complete=True)
    return True


def read_change_sets(spark: SparkSession, location: str) -> dict[str, StoredChanges]:
    """Read the change sets of a completed run, keyed by table name."""
    output_dir = VersionedDirectory(spark, location)
    manifest = output_dir.require_latest()
    if not manifest["complete"]:
        raise LocationError(
            f"the run at {location} is not complete; start it again to resume"
        )

    def read_changes(entry: dict) -> StoredChanges:
        reader = spark.read.schema(StructType.fromJson(entry["schema"]))
        return StoredChanges(
            reader.parquet(output_dir.path_of(entry["folder"])), entry["run_no"]
        )

    return {name: read_changes(entry) for name, entry in manifest["finished"].items()}
