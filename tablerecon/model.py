"""Core data model for tables, databases and comparison results.

Most operators exchange a *change set*: a DataFrame with one row per key and the columns

``op``       ``insert``, ``update``, ``delete`` or ``identical``
``key``      struct of the key columns
``new``      struct of the source row, null for a delete
``old``      struct of the target row, null for an insert
``changed``  names of the differing columns in table order, empty unless ``op`` is ``update``

Nesting prevents a table's own column names from colliding with these five.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession

from tablerecon.errors import SchemaMismatch
from tablerecon.functions.equality import Rule

IDENTICAL = "identical"
UPDATE = "update"
INSERT = "insert"
DELETE = "delete"

OPS = (IDENTICAL, UPDATE, INSERT, DELETE)

# Deletes free unique values that updates may need, and updates free those that inserts need.
SCRIPT_ORDER = (DELETE, UPDATE, INSERT)

# Values that an audited comparison reports in place of an ``op`` for null or duplicate keys.
KEY_PROBLEMS = (
    "null keys in the source",
    "null keys in the target",
    "repeated keys in the source",
    "repeated keys in the target",
)


@dataclass(frozen=True)
class TableSpec:
    """Table metadata that cannot be inferred from files: keys and comparison options.

    Rows are matched on ``keys`` only. ``unique`` columns are added to a script's WHERE clauses,
    so that a statement skips any row modified after the comparison.

    Duplicate keys are rejected. A junction table that has only key columns can be declared
    ``as_set`` instead: its duplicates cannot conflict, so they are deduplicated.

    ``columns`` declares the schema, such as ``id bigint, name string``, for text formats.

    ``rules``, ``ignore`` and ``fold_key`` relax every comparison of the table; see
    :func:`tablerecon.operators.diff.diff_table`.

    ``few_changes`` hints that nearly all rows are expected to be equal, as in a replica that is
    checked nightly. A sync then compares compact fingerprints first, which costs a second
    scan but avoids most of the shuffle. The result is the same either way.
    """

    name: str
    keys: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    as_set: bool = False
    columns: str | None = None
    rules: Mapping[str, Rule] = field(default_factory=dict, hash=False)
    ignore: tuple[str, ...] = ()
    fold_key: Callable[[Column], Column] | None = None
    few_changes: bool = False

    def each_once(self, df: DataFrame) -> DataFrame:
        """Deduplicate by key if ``as_set`` is enabled; otherwise return the rows unchanged."""
        return df.dropDuplicates(list(self.keys)) if self.as_set else df


@dataclass(frozen=True)
class Table:
    """A table's rows together with its spec."""

    spec: TableSpec
    rows: DataFrame


@dataclass(frozen=True)
class Database:
    """A named set of tables."""

    name: str
    tables: Mapping[str, Table]

    @property
    def spark(self) -> SparkSession:
        if not self.tables:
            raise ValueError(f"database {self.name} has no tables")
        return next(iter(self.tables.values())).rows.sparkSession

    def find(self, name: str) -> Table | None:
        """Look up a table by exact name, falling back to a case-insensitive match."""
        matches = (
            table
            for table_name, table in self.tables.items()
            if table_name.lower() == name.lower()
        )
        return self.tables.get(name) or next(matches, None)

    def only(self, *names: str) -> Database:
        """Return a database containing only the named tables."""
        selected = select_tables(self.name, self.tables, names)
        return Database(self.name, {name: self.tables[name] for name in selected})


def select_tables(
    database: str, available: Iterable[str], requested: Collection[str] | None
) -> list[str]:
    """Return the table names that match ``requested`` case-insensitively, or all for ``None``."""
    if requested is None:
        return list(available)
    selected = [
        name
        for name in available
        if name.lower() in {requested_name.lower() for requested_name in requested}
    ]
    if missing := [
        name for name in requested if name.lower() not in map(str.lower, selected)
    ]:
        raise SchemaMismatch(f"database {database} has no table {', '.join(missing)}")
    return selected


@dataclass(frozen=True)
class TablePair:
    """Two copies of a table: the source of truth and the target to be synced with it."""

    spec: TableSpec
    source: DataFrame
    target: DataFrame

    @property
    def name(self) -> str:
        return self.spec.name

    @property
    def keys(self) -> tuple[str, ...]:
        return self.spec.keys

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> TablePair:
        """Return a new pair with ``transform`` applied to both sides."""
        return TablePair(self.spec, transform(self.source), transform(self.target))


@dataclass(frozen=True)
class ChangeCounts:
    """Key counts per change type, for one or more tables."""

    identical: int = 0
    update: int = 0
    insert: int = 0
    delete: int = 0

    @property
    def changes(self) -> int:
        return self.update + self.insert + self.delete

    @property
    def shared_rows(self) -> int:
        return self.identical + self.update

    @property
    def target_rows(self) -> int:
        return self.shared_rows + self.delete

    @property
    def in_sync(self) -> bool:
        return self.changes == 0

    def __add__(self, other: ChangeCounts) -> ChangeCounts:
        return ChangeCounts(*(getattr(self, op) + getattr(other, op) for op in OPS))

    def __str__(self) -> str:
        return (
            f"{self.identical} identical, {self.update} to update, "
            f"{self.insert} to insert, {self.delete} to delete"
        )
