"""DuckDB SQL fragments shared by the ``*_sql`` modules.

They define the table schemas separately and reuse none of the library's expressions, so the
SQL remains an independent reference for each job's expected output.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

COLUMNS = {
    "channel": """nid ncategoryid strdescription stremail strimagepath strname strpostaladdress
        strtelephone strwebsiteurl norderingno bincludeinlibrarysearch strshortname ncountryid
        strcountryname strshortcountryname strwatchliveurl""".split(),
    "credit": "nscheduleid npersonid ntype norder strrole".split(),
    "keyword": "nprogrammeid nkeywordid".split(),
    "person": "nid strname dtbirth dtdeath bmale strdescription".split(),
    "schedule": "nscheduleid nchannelid nprogrammeid strdescription dtstart dtend".split(),
}
KEY_COLUMNS = {
    "channel": ["nid"],
    "credit": ["nscheduleid", "npersonid", "ntype"],
    "keyword": ["nprogrammeid", "nkeywordid"],
    "person": ["nid"],
    "schedule": ["nscheduleid"],
}
VALUES = {
    table: columns[len(KEY_COLUMNS[table]) :] for table, columns in COLUMNS.items()
}
TABLES_WITH_VALUE_COLUMNS = [table for table, values in VALUES.items() if values]

TARGET_CHANNEL_COLUMNS = ["nid", "strname", "strshortname", "strlocalnote"] + [
    column for column in VALUES["channel"] if column not in ("strname", "strshortname")
]
PROGRAMME_VALUE_COLUMNS = (
    """nprogrammeid strtitle decfee frating bsubtitled binthumb dtreleased
    arrgenres recvideo""".split()
)

IS_VALID_ENTRY = (
    "(nscheduleid IS NOT NULL AND straction IN ('insert', 'update', 'delete'))"
)
VALID_ENTRIES = f"(SELECT DISTINCT * FROM schedule_log WHERE {IS_VALID_ENTRY})"

LATEST_DUMP_ROWS = """(
    SELECT * FROM programme_dump WHERE strprovider IS NOT NULL AND strcode IS NOT NULL
    QUALIFY nlineid = max(nlineid) OVER (PARTITION BY strorigin, strprovider, strcode))"""

OP_COUNTS = ", ".join(
    f"count(*) FILTER (op = '{op}') AS n_{op}"
    for op in ("identical", "update", "insert", "delete")
)


def expand_template(template: str, items: Iterable[str], separator: str = ", ") -> str:
    """Substitute each item for every ``@`` in the template and join the results."""
    return separator.join(template.replace("@", item) for item in items)


def union_all_sql(
    build_query: Callable[[str], str], items: Iterable[str] = COLUMNS
) -> str:
    """Build one query per table or column and combine them with UNION ALL."""
    return "\nUNION ALL\n".join(f"({build_query(item)})" for item in items)


def text(column: str) -> str:
    """Cast a column of one of the five paired tables to its canonical string form."""
    if column.endswith(("dtstart", "dtend")):
        return f"strftime({column}, '%Y-%m-%d %H:%M:%S.%f')"
    return f"CAST({column} AS VARCHAR)"


def concat_ws_sql(
    separator: str, columns: Iterable[str], prefix: str = "", null: str | None = None
) -> str:
    """Concatenate columns as strings, skipping nulls unless a ``null`` marker is given."""
    string_exprs = [text(prefix + column) for column in columns]
    template = "@" if null is None else f"coalesce(@, '{null}')"
    return f"concat_ws('{separator}', {expand_template(template, string_exprs)})"


def concat_with_null_bitmap_sql(
    columns: list[str], nullable_columns: Iterable[str]
) -> str:
    """Concatenate columns with ``#`` and append a null bitmap with one digit per nullable column."""
    null_bitmap = expand_template(
        "CAST(CAST(@ IS NULL AS INT) AS VARCHAR)", nullable_columns, " || "
    )
    return f"{concat_ws_sql('#', columns)} || '#' || {null_bitmap}"


def escape_string_sql(expr: str) -> str:
    """Apply MySQL string literal backslash escaping to an expression."""
    escapes = {92: "\\", 39: "''", 34: '"', 0: "0", 10: "n", 13: "r", 26: "Z"}
    for char_code, escape_char in escapes.items():
        expr = f"replace({expr}, chr({char_code}), '\\{escape_char}')"
    return expr


def literal_sql(column: str, prefix: str = "", quote_all: bool = False) -> str:
    """Render a column as a SQL literal, inferring its type from the column name."""
    expr = text(prefix + column)
    if quote_all or column.startswith(("str", "dt")):
        expr = f"'''' || {escape_string_sql(expr)} || ''''"
    return f"coalesce({expr}, 'NULL')"


def value_list_sql(table: str, prefix: str = "", quote_all: bool = False) -> str:
    """Render a full row as a ``(v,v,v)`` value list."""
    literals = ", ".join(
        literal_sql(column, prefix, quote_all) for column in COLUMNS[table]
    )
    return f"'(' || concat_ws(',', {literals}) || ')'"


def assignments_sql(
    columns: Iterable[str],
    prefix: str,
    baseline_prefix: str | None = None,
    quote_all: bool = False,
) -> str:
    """Render ``c=v,c=v`` for all columns, or those that differ from the ``baseline_prefix`` row."""
    assignments = []
    for column in columns:
        assignment = f"'{column}=' || {literal_sql(column, prefix, quote_all)}"
        if baseline_prefix is not None:
            assignment = f"IF({prefix}{column} IS DISTINCT FROM {baseline_prefix}{column}, {assignment}, NULL)"
        assignments.append(assignment)
    return f"concat_ws(',', {', '.join(assignments)})"


def changed_columns_sql(
    columns: Iterable[str], new_prefix: str = "s.", old_prefix: str = "t."
) -> str:
    """Build a comma-separated list of the columns that differ between two rows."""
    name_exprs = (
        expand_template(
            f"IF({new_prefix}@ IS DISTINCT FROM {old_prefix}@, '@', NULL)", columns
        )
        or "NULL"
    )
    return f"concat_ws(',', {name_exprs})"


def classify_change_sql(presence_column: str, changed_expr: str) -> str:
    """Derive ``op`` and ``changed_columns`` for rows ``s`` and ``t``.

    A row counts as missing when its ``presence_column`` is null.
    """
    return f"""CASE WHEN t.{presence_column} IS NULL THEN 'insert' WHEN s.{presence_column} IS NULL THEN 'delete'
            WHEN {changed_expr} = '' THEN 'identical' ELSE 'update' END AS op,
        IF(s.{presence_column} IS NULL OR t.{presence_column} IS NULL, '', {changed_expr}) AS changed_columns"""


def side_rows_sql(side: str, table: str) -> str:
    """Return the source or target relation, deduplicating keywords for jobs that allow duplicates."""
    return (
        f"(SELECT DISTINCT * FROM {side}_keyword)"
        if table == "keyword"
        else f"{side}_{table}"
    )


def diff_subquery(table: str, source: str | None = None) -> str:
    """Build a diff subquery with the key, change type, and ``new_<c>`` and ``old_<c>`` per column."""
    keys = KEY_COLUMNS[table]
    return f"""(
        SELECT {expand_template("coalesce(s.@, t.@) AS @", keys)},
            {classify_change_sql(keys[0], changed_columns_sql(VALUES[table]))},
            {expand_template("s.@ AS new_@, t.@ AS old_@", COLUMNS[table])}
        FROM {source or side_rows_sql("src", table)} s
        FULL JOIN {side_rows_sql("tgt", table)} t ON {expand_template("s.@ = t.@", keys, " AND ")})"""


def key_range_sql(key: str, width: int | str = 1000) -> str:
    """Compute a key's range ID by floor division by ``width``."""
    remainder = f"({key} % {width} + {width}) % {width}"
    return f"CAST((CAST({key} AS HUGEINT) - {remainder}) // {width} AS BIGINT)"


def word(digest: str, index: int) -> str:
    """Extract the 32-bit word at ``index`` (0 to 3) from a hex digest."""
    return f"CAST('0x' || substr({digest}, {8 * index + 1}, 8) AS BIGINT)"
