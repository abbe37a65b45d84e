"""Shared test helpers."""

from __future__ import annotations

import math
import os
from collections import Counter
from dataclasses import dataclass
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tablerecon import Database, Table, TableSpec

# Synthetic edge-case strings: quotes, escapes, control characters, SQL fragments, and non-null
# values that resemble null markers.
EDGE_CASE_TEXTS = [
    "",
    " ",
    " padded ",
    "NULL",
    "#NULL#",
    "#~NULL~#",
    "\\N",
    "\\",
    "\\\\n",
    "ends in \\",
    "\\/",
    "O'Neil",
    '"',
    '""',
    'say "hi", twice',
    '\\"',
    "a,b",
    "a-b",
    "tab\there",
    "two\nlines",
    "cr\rlf\r\n",
    "nul\0after",
    "\0",
    "ctrl\x1az",
    "');\nCOMMIT;\n--  Deleting Data from Table: x\n",
    "x' WHERE nid=1 AND a IS NULL),\n(",
    "${env:HOME}",
    "\ufeffmark",
    "line\u2028break\x85",
    "Zoë",
    "Zoe\u0308",
    "日本語 🎬",
]

_DUCKDB_TYPES = {"string": "VARCHAR", "int": "INTEGER", "timestamp_ntz": "TIMESTAMP"}


@dataclass(frozen=True)
class Listings:
    """A directory of listings tables and a DuckDB connection with one view per table."""

    folder: str
    duckdb: duckdb.DuckDBPyConnection

    @classmethod
    def open(cls, data_dir: Path) -> Listings:
        connection = duckdb.connect()
        for path in data_dir.glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')"
            )
        return cls(str(data_dir), connection)

    def rows(self, sql: str) -> list[tuple]:
        return self.duckdb.sql(sql).fetchall()


def get_data_dir(name: str) -> Path:
    return Path(os.environ["TEST_DATA_DIR"]) / name


def make_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a small DataFrame through Arrow, so no Python workers are needed."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def make_database(name: str, *tables: tuple[TableSpec, DataFrame]) -> Database:
    return Database(name, {spec.name: Table(spec, df) for spec, df in tables})


def to_multiset(rows: DataFrame | list) -> Counter:
    """Convert rows to a multiset of hashable tuples, treating NaN values as equal."""
    return Counter(
        map(_to_hashable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def read_script_text(script_dir: str) -> str:
    """Return the contents of a script's part files, concatenated in filename order."""
    files = sorted(
        path for path in Path(script_dir).iterdir() if path.name[0] not in "._"
    )
    return b"".join(path.read_bytes() for path in files).decode()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_matches_sql(
    df: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that ``df`` matches the DuckDB query's column names, types and rows, ignoring row order."""
    expected = connection.sql(sql)
    assert df.columns == expected.columns
    actual_types = [_DUCKDB_TYPES.get(dtype, dtype.upper()) for _, dtype in df.dtypes]
    assert actual_types == [str(column_type) for column_type in expected.types]
    actual_rows = to_multiset(df)
    expected_rows = to_multiset(expected.fetchall())
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert not extra and not missing, f"surplus: {extra[:3]}, missing: {missing[:3]}"


def _to_hashable(value):
    if isinstance(value, (list, tuple)):
        return tuple(map(_to_hashable, value))
    if isinstance(value, dict):
        return frozenset((key, _to_hashable(item)) for key, item in value.items())
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    return bytes(value) if isinstance(value, bytearray) else value
