"""Sort the SQL statements of multiple tables into a single execution order."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from tablerecon.frames import union_all
from tablerecon.functions.columns import constant_array
from tablerecon.functions.hashing import digest_fraction
from tablerecon.functions.ranges import integer_div
from tablerecon.model import (
    DELETE,
    INSERT,
    SCRIPT_ORDER,
    UPDATE,
    ChangeCounts,
    TableSpec,
)
from tablerecon.operators.batching import bulk_statement_aggregates
from tablerecon.operators.ordering import (
    PARTITION_COL,
    add_row_numbers,
    add_row_numbers_keeping_runs,
)
from tablerecon.operators.statements import (
    ScriptStyle,
    render_insert_header,
    render_changes,
)
from tablerecon.sources.scratch import checkpoint

# SQL comment that starts each section, by operation. The table name is appended.
SECTION_HEADERS = {
    DELETE: "--  Deleting Data from Table: ",
    UPDATE: "--  Updating Data on Table: ",
    INSERT: "--  Inserting new Data into Table: ",
}


@dataclass(frozen=True)
class Section:
    """The statements for one operation on one table. ``header`` is set only for bulk inserts."""

    table: str
    op: str
    n_rows: int
    batch_size: int = 1
    header: str = ""

    @property
    def n_statements(self) -> int:
        return (self.n_rows + self.batch_size - 1) // self.batch_size

    @property
    def banner(self) -> str:
        return f"\n--\n{SECTION_HEADERS[self.op]}{sanitize_comment(self.table)}\n--\n"


@dataclass(frozen=True)
class RenderedTable:
    """A table's changes rendered as SQL text, not yet sorted.

    ``rows`` has columns ``phase`` (an index into ``sections``), ``key_text``, ``spread`` and ``text``.
    """

    sections: Sequence[Section]
    rows: DataFrame
    has_instants: bool


@dataclass(frozen=True)
class Script:
    """Checkpointed statements in execution order, available as rows or as script text."""

    sections: Sequence[Section]
    rows: DataFrame
    has_instants: bool

    @property
    def n_statements(self) -> int:
        return sum(section.n_statements for section in self.sections)

    def statements(self) -> DataFrame:
        """Return one row per ``statement``, with its ``table_name``, ``op`` and ``n_rows``.

        ``seq_no`` is the 1-based position in the script and ``no_in_section`` the 0-based
        position in the section. ``key_text`` is null for a bulk insert.
        """
        table_name = _lookup_by_section(
            (section.table for section in self.sections), "string"
        )
        op = _lookup_by_section((section.op for section in self.sections), "string")
        return self.rows.withColumns({"table_name": table_name, "op": op}).drop(
            "section"
        )

    def lines(self) -> DataFrame:
        """Return the globally sorted script text with banners. No statement spans partitions."""
        banner = _lookup_by_section(
            (section.banner for section in self.sections), "string"
        )
        prefix = F.when(F.col("no_in_section") == 0, banner)
        return self.rows.select(F.concat_ws("", prefix, "statement").alias("line"))


def render_table(
    changes: DataFrame,
    counts: ChangeCounts,
    spec: TableSpec,
    style: ScriptStyle = ScriptStyle(),
    ops: Sequence[str] = SCRIPT_ORDER,
) -> RenderedTable:
    """Render a table's changes as SQL, with one section for each operation in ``ops``.

    Sorting makes an extra pass over the keys, so ``changes`` should be materialized or a plain scan.
    """
    phase = F.array_position(constant_array(ops, "string"), F.col("op")) - 1
    rendered_df = render_changes(
        changes.filter(F.col("op").isin(*ops)), spec, style
    ).select(
        phase.cast("int").alias("phase"),
        "key_text",
        digest_fraction(F.md5("key_text")).alias("spread"),
        "text",
    )
    row_schema = changes.schema["new"].dataType
    bulk_args = (
        style.batch_size,
        render_insert_header(spec.name, row_schema.names, style),
    )
    sections = [
        (
            Section(spec.name, op, getattr(counts, op), *bulk_args)
            if op == INSERT and style.bulk
            else Section(spec.name, op, getattr(counts, op))
        )
        for op in ops
    ]
    has_timestamps = any(
        isinstance(field.dataType, TimestampType) for field in row_schema
    )
    return RenderedTable(sections, rendered_df, has_timestamps)


def order_statements(tables: Sequence[RenderedTable]) -> Script:
    """Sort by table and section in input order, then by key MD5, and checkpoint the result."""
    sections = [section for table in tables for section in table.sections]
    has_timestamps = any(table.has_instants for table in tables)
    return Script(sections, checkpoint(sort_statement_rows(tables)), has_timestamps)


def sort_statement_rows(tables: Sequence[RenderedTable]) -> DataFrame:
    """Build the sorted rows of a :class:`Script`, shuffling the text once even for bulk inserts.

    Hashes are uniformly distributed, so a row's hash and the section sizes closely predict its
    position. This keeps the partitions balanced even when table sizes are skewed.
    """
    sections = [section for table in tables for section in table.sections]
    section_offsets = accumulate((len(table.sections) for table in tables), initial=0)
    combined_df = union_all(
        table.rows.withColumn("section", F.col("phase") + offset)
        for table, offset in zip(tables, section_offsets)
    )
    row_counts = [section.n_rows for section in sections]
    row_offset = _lookup_by_section(accumulate(row_counts, initial=0))
    n_rows = sum(row_counts)
    relative_position = (
        row_offset + F.col("spread") * _lookup_by_section(row_counts)
    ) / max(n_rows, 1)
    row_number_args = (
        combined_df,
        "row_no",
        relative_position,
        ["section", F.md5("key_text"), "text"],
        n_rows,
    )
    batch_size = _lookup_by_section(section.batch_size for section in sections)
    no_in_section = integer_div(F.col("row_no") - 1 - row_offset, batch_size).alias(
        "no_in_section"
    )

    if batch_sizes := [
        section.batch_size for section in sections if section.header and section.n_rows
    ]:
        header = _lookup_by_section((section.header for section in sections), "string")
        batch_row_count, bulk_insert = bulk_statement_aggregates(header, order="row_no")
        statements_df = (
            add_row_numbers_keeping_runs(
                *row_number_args,
                _make_statement_boundary_finder(sections),
                max(batch_sizes),
            )
            .groupBy(PARTITION_COL, "section", no_in_section)
            .agg(
                F.when(header == "", F.first("key_text")).alias("key_text"),
                batch_row_count,
                F.when(header == "", F.first("text"))
                .otherwise(bulk_insert)
                .alias("statement"),
            )
            .drop(PARTITION_COL)
            .sortWithinPartitions("section", "no_in_section")
        )
    else:
        single_row_cols = [F.lit(1).alias("n_rows"), F.col("text").alias("statement")]
        statements_df = add_row_numbers(*row_number_args).select(
            "section", no_in_section, "key_text", *single_row_cols
        )
    first_seq_no = _lookup_by_section(
        accumulate((section.n_statements for section in sections), initial=1)
    )
    return statements_df.withColumn("seq_no", first_seq_no + F.col("no_in_section"))


def sanitize_comment(text: str) -> str:
    """Replace characters that could terminate a single-line SQL comment or a statement with ``?``."""
    return "".join(char if char.isprintable() and char != ";" else "?" for char in text)


def _make_statement_boundary_finder(
    sections: Sequence[Section],
) -> Callable[[int], int]:
    """Return a function that finds the first statement start at or after a given row number."""
    section_starts = list(
        accumulate((section.n_rows for section in sections), initial=1)
    )

    def find_next_boundary(row_no: int) -> int:
        section_index = min(bisect_right(section_starts, row_no), len(sections)) - 1
        remaining_in_batch = (section_starts[section_index] - row_no) % sections[
            section_index
        ].batch_size
        return min(row_no + remaining_in_batch, section_starts[section_index + 1])

    return find_next_boundary


def _lookup_by_section(values: Iterable, value_type: str = "bigint") -> Column:
    """Return the element of ``values`` at each row's ``section`` index."""
    return constant_array(values, value_type)[F.col("section")]
