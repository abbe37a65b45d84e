"""Compare, checksum, script and synchronise tables of any size with PySpark.

This module exports the API for common tasks; see the README for an overview of the subpackages.
"""

from tablerecon.errors import ReconError
from tablerecon.model import ChangeCounts, Database, Table, TablePair, TableSpec
from tablerecon.operators.apply import apply_changes
from tablerecon.operators.checksums import checksum_buckets, checksum_sum, checksum_xor
from tablerecon.operators.comparison import compare_pairs, count_changes
from tablerecon.operators.diff import diff_cells, diff_pair, diff_table, list_changes
from tablerecon.operators.keys import audit_keys
from tablerecon.operators.pruning import compare_checksums, diff_table_pruned
from tablerecon.operators.schema import pair_tables
from tablerecon.operators.statements import ScriptStyle
from tablerecon.plans.apply import sync_database
from tablerecon.plans.replay import replay_script
from tablerecon.plans.script import (
    full_load_script,
    rollback_script,
    sync_script,
    two_step_scripts,
)

__all__ = [
    "ChangeCounts",
    "Database",
    "ReconError",
    "ScriptStyle",
    "Table",
    "TablePair",
    "TableSpec",
    "apply_changes",
    "audit_keys",
    "checksum_buckets",
    "checksum_sum",
    "checksum_xor",
    "compare_checksums",
    "compare_pairs",
    "count_changes",
    "diff_cells",
    "diff_pair",
    "diff_table",
    "diff_table_pruned",
    "full_load_script",
    "list_changes",
    "pair_tables",
    "replay_script",
    "rollback_script",
    "sync_database",
    "sync_script",
    "two_step_scripts",
]
