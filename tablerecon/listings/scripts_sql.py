"""DuckDB reference queries for the jobs in :mod:`tablerecon.listings.scripts`."""

from collections.abc import Iterable

from tablerecon.listings.sql_parts import (
    COLUMNS,
    KEY_COLUMNS,
    TARGET_CHANNEL_COLUMNS,
    assignments_sql,
    diff_subquery,
    expand_template,
    escape_string_sql,
    concat_ws_sql,
    literal_sql,
    side_rows_sql,
    union_all_sql,
    value_list_sql,
)

_UNIQUE_COLUMNS = {"channel": ["strshortname", "strwatchliveurl"]}
_OP_ORDER = "list_position(['delete', 'update', 'insert'], op)"


def _where_clause_sql(table: str, guarded: bool, quote_all: bool = False) -> str:
    predicates = (
        f"IF(old_{c} IS NULL, '{c} IS NULL', '{c}=' || {literal_sql(c, 'old_', quote_all)})"
        for c in KEY_COLUMNS[table]
        + (_UNIQUE_COLUMNS.get(table, []) if guarded else [])
    )
    return f"concat_ws(' AND ', {', '.join(predicates)})"


def _row_statements_sql(table: str, cautious: bool = False) -> str:
    """Select one statement per changed row; ``cautious`` quotes all values and guards deletes."""
    return f"""
        SELECT {", ".join(KEY_COLUMNS[table])}, '{table}' AS table_name, op,
            {concat_ws_sql("-", KEY_COLUMNS[table])} AS key_text,
            CASE op
                WHEN 'delete' THEN 'DELETE FROM `{table}` WHERE '
                    || {_where_clause_sql(table, cautious, cautious)}
                WHEN 'update' THEN 'UPDATE `{table}` SET '
                    || {assignments_sql(COLUMNS[table], "new_", "old_", cautious)}
                    || ' WHERE ' || {_where_clause_sql(table, True, cautious)}
                ELSE 'INSERT INTO `{table}` SET '
                    || {assignments_sql(COLUMNS[table], "new_", None, cautious)}
            END || ';' AS statement
        FROM {diff_subquery(table)} WHERE op != 'identical'"""


def _batched_rows_sql(table: str, only_new: bool) -> str:
    new_rows = f"{side_rows_sql('src', table)} ANTI JOIN tgt_{table} USING ({', '.join(KEY_COLUMNS[table])})"
    return f"""
        SELECT * EXCLUDE (place), place // 200 AS batch_id, CAST(place % 200 AS INT) AS batch_pos
        FROM (SELECT *, row_number() OVER (ORDER BY md5({concat_ws_sql("-", KEY_COLUMNS[table])})) - 1 AS place
              FROM {new_rows if only_new else "src_" + table})"""


def _bulk_inserts_sql(
    table: str, only_new: bool = True, quote_all: bool = False
) -> str:
    return f"""
        SELECT '{table}' AS table_name, batch_id, CAST(count(*) AS INT) AS n_rows,
            'INSERT INTO `{table}`({",".join(COLUMNS[table])}) VALUES '
                || string_agg(chr(10) || {value_list_sql(table, "", quote_all)}, ',' ORDER BY batch_pos)
                || ';' AS statement
        FROM ({_batched_rows_sql(table, only_new)}) GROUP BY batch_id"""


def _bulk_script_sql(cautious: bool, tables: Iterable[str] = COLUMNS) -> str:
    statements = union_all_sql(
        lambda table: f"""
            SELECT table_name, op, md5(key_text) AS key_hash, 0 AS batch_id, 1 AS n_rows, statement
            FROM ({_row_statements_sql(table, cautious)}) WHERE op != 'insert'
            UNION ALL
            SELECT table_name, 'insert', '', batch_id, n_rows, statement
            FROM ({_bulk_inserts_sql(table, quote_all=cautious)})""",
        tables,
    )
    return f"""
        SELECT row_number() OVER (ORDER BY table_name, {_OP_ORDER}, key_hash, batch_id) AS seq_no,
            table_name, op, n_rows, statement
        FROM ({statements})"""


SYNC_SCRIPT = _bulk_script_sql(cautious=False)

ALL_QUOTED_SCRIPT = (
    f"SELECT * EXCLUDE (n_rows) FROM ({_bulk_script_sql(cautious=True)})"
)

_SINGLE_ROW_STATEMENTS = union_all_sql(
    lambda table: f"SELECT table_name, key_text, op, statement FROM ({_row_statements_sql(table)})"
)

SINGLE_ROW_SCRIPT = f"""
    SELECT *, row_number() OVER (ORDER BY table_name, {_OP_ORDER}, md5(key_text)) AS seq_no
    FROM ({_SINGLE_ROW_STATEMENTS})"""


def _lenient_assignment_sql(column: str) -> str:
    is_equal = f"new_{column} IS NOT DISTINCT FROM old_{column}"
    if column in ("strname", "strrole"):
        is_equal += (
            f" OR rtrim(lower(new_{column}), ' ') = rtrim(lower(old_{column}), ' ')"
        )
    elif column in ("dtstart", "dtend"):
        is_equal += (
            f" OR abs(epoch_us(new_{column}) - epoch_us(old_{column})) < 1000000"
        )
    return f"IF({is_equal}, NULL, '{column}=' || {literal_sql(column, 'new_')})"


def _lenient_statements_sql(table: str) -> str:
    assignments = (
        _lenient_assignment_sql(column)
        for column in COLUMNS[table]
        if column != "norderingno"
    )
    return f"""
        SELECT table_name, key_text, op, statement FROM ({_row_statements_sql(table)})
        WHERE op != 'update'
        UNION ALL
        SELECT '{table}', {concat_ws_sql("-", KEY_COLUMNS[table])}, op,
            'UPDATE `{table}` SET ' || assigned || ' WHERE ' || {_where_clause_sql(table, True)} || ';'
        FROM (SELECT *, concat_ws(',', {", ".join(assignments)}) AS assigned FROM {diff_subquery(table)})
        WHERE op = 'update' AND assigned != ''"""


LENIENT_SCRIPT = union_all_sql(_lenient_statements_sql)

_CHANGED_KEYS = union_all_sql(
    lambda table: f"""
        SELECT '{table}' AS table_name, op FROM {diff_subquery(table)} WHERE op != 'identical'"""
)

SCRIPT_OUTLINES = f"""
    WITH envelope(place, line_text) AS (VALUES
        (1, 'SET @OLD_FOREIGN_KEY_CHECKS=@@FOREIGN_KEY_CHECKS, FOREIGN_KEY_CHECKS=0;'),
        (2, 'USE tgt;'),
        (3, 'BEGIN;'),
        (5, 'COMMIT;'),
        (6, 'SET FOREIGN_KEY_CHECKS=@OLD_FOREIGN_KEY_CHECKS;')
    ), lines AS (
        SELECT unnest(['drift', 'clean']) AS script, *, 0 AS n_statements FROM envelope
        UNION ALL BY NAME
        SELECT 'drift' AS script, 4 AS place, table_name, op,
            CASE op
                WHEN 'delete' THEN '--  Deleting Data from Table: '
                WHEN 'update' THEN '--  Updating Data on Table: '
                ELSE '--  Inserting new Data into Table: '
            END || table_name AS line_text,
            IF(op = 'insert', (count(*) + 199) // 200, count(*)) AS n_statements
        FROM ({_CHANGED_KEYS}) GROUP BY table_name, op)
    SELECT script, CAST(row_number() OVER in_file AS INT) AS seq_no, line_text, n_statements
    FROM lines WINDOW in_file AS (PARTITION BY script ORDER BY place, table_name, {_OP_ORDER})"""

_CONFLICT_PLACEHOLDER_TEMPLATE = """IF(
    s.nid IS NOT NULL AND s.@ IS DISTINCT FROM t.@ AND t.@ IN (
        SELECT a.@ FROM src_channel a JOIN tgt_channel b USING (nid)
        WHERE a.@ IS DISTINCT FROM b.@),
    (SELECT '~' || max(regexp_extract(@, '^~*'))
     FROM (SELECT @ FROM src_channel UNION ALL SELECT @ FROM tgt_channel)) || t.nid, t.@) AS @"""

TWO_STEP_SCRIPTS = f"""
    WITH parked AS MATERIALIZED (
        SELECT t.* REPLACE ({expand_template(_CONFLICT_PLACEHOLDER_TEMPLATE, _UNIQUE_COLUMNS["channel"])})
        FROM tgt_channel t LEFT JOIN src_channel s ON s.nid = t.nid)
    SELECT 'park' AS script, seq_no, op, statement
    FROM (WITH src_channel AS (FROM parked) {_bulk_script_sql(False, ["channel"])})
    UNION ALL
    SELECT 'sync', seq_no, op, statement
    FROM (WITH tgt_channel AS (FROM parked) {_bulk_script_sql(False, ["channel"])})"""

REPLAYED_CHANNELS = f"""
    SELECT {", ".join(TARGET_CHANNEL_COLUMNS)}, IF(op = 'identical', 'none', op) AS last_op
    FROM (SELECT * REPLACE (CAST(norderingno AS BIGINT) AS norderingno) FROM src_channel)
    LEFT JOIN (SELECT nid, strlocalnote FROM tgt_channel) USING (nid)
    JOIN {diff_subquery("channel")} USING (nid)"""

_SYNCED_CHANNEL_COLUMNS = [c for c in TARGET_CHANNEL_COLUMNS if c != "strlocalnote"]

CHANNEL_ROLLBACK = f"""
    SELECT *, row_number() OVER (ORDER BY {_OP_ORDER}, md5(CAST(nid AS VARCHAR))) AS seq_no
    FROM (
        SELECT nid, 'delete' AS op, 'DELETE FROM `channel` WHERE nid=' || nid || ';' AS statement
        FROM src_channel ANTI JOIN tgt_channel USING (nid)
        UNION ALL
        SELECT nid, op, 'UPDATE `channel` SET '
            || {assignments_sql(_SYNCED_CHANNEL_COLUMNS, "old_", "new_")} || ' WHERE nid=' || nid || ';'
        FROM {diff_subquery("channel")} WHERE op = 'update'
        UNION ALL
        SELECT nid, 'insert',
            'INSERT INTO `channel` SET ' || {assignments_sql(TARGET_CHANNEL_COLUMNS, "")} || ';'
        FROM tgt_channel ANTI JOIN src_channel USING (nid))"""

FULL_LOAD = union_all_sql(
    lambda table: _bulk_inserts_sql(table, only_new=False), ["keyword", "schedule"]
)

# More than one batch assignment is valid, so this query covers only the other columns.
PERSON_VALUE_LIST_SIZES = f"""
    SELECT nid, strlen({value_list_sql("person")}) AS n_bytes, n_bytes > 32768 AS oversized
    FROM src_person"""

SLOT_RANGE_DELETES = """
    WITH flagged AS (
        SELECT nscheduleid AS id, id IN (SELECT nscheduleid FROM src_schedule) AS survives
        FROM tgt_schedule
    ), runs AS (
        SELECT *, row_number() OVER (ORDER BY id)
            - row_number() OVER (PARTITION BY survives ORDER BY id) AS run
        FROM flagged)
    SELECT min(id) AS first_id, max(id) AS last_id, count(*) AS n_rows,
        'DELETE FROM `schedule` WHERE nscheduleid BETWEEN ' || min(id) || ' AND ' || max(id) || ';'
            AS statement
    FROM runs WHERE NOT survives GROUP BY run"""

_SHORT_NAMES = """
    SELECT nid, md5(CAST(nid AS VARCHAR)) AS turn, s.strshortname AS wanted, t.strshortname AS held
    FROM src_channel s JOIN tgt_channel t USING (nid)"""

SHORT_NAME_CONFLICTS = f"""
    WITH names AS ({_SHORT_NAMES}), holders AS (
        SELECT a.nid, a.wanted, b.nid AS holder
        FROM names a JOIN names b ON b.wanted = a.wanted AND b.turn < a.turn
        WHERE a.wanted != a.held
        UNION ALL
        SELECT a.nid, a.wanted, b.nid
        FROM names a JOIN names b ON b.held = a.wanted AND b.turn > a.turn
        WHERE a.wanted != a.held)
    SELECT nid, wanted AS wanted_name, count(*) AS n_holders, min(holder) AS holder_nid
    FROM holders GROUP BY nid, wanted"""

ESCAPED_PERSON_TEXTS = f"""
    SELECT nid, {escape_string_sql("strname")} AS strname, {escape_string_sql("strdescription")} AS strdescription
    FROM src_person"""

CHANNEL_PREDICATES = f"""
    SELECT nid, op,
        IF(op = 'update', {_where_clause_sql("channel", True)}, {_where_clause_sql("channel", False)}) AS predicate
    FROM {diff_subquery("channel")} WHERE op IN ('update', 'delete')"""


def _statements_for_op_sql(table: str, op: str) -> str:
    keys = ", ".join(KEY_COLUMNS[table])
    return f"SELECT {keys}, statement FROM ({_row_statements_sql(table)}) WHERE op = '{op}'"


CREDIT_DELETES = _statements_for_op_sql("credit", "delete")

SLOT_UPDATES = _statements_for_op_sql("schedule", "update")

PERSON_INSERTS = _statements_for_op_sql("person", "insert")

NEW_KEYWORD_BATCHES = _batched_rows_sql("keyword", only_new=True)

CREDIT_BULK_INSERTS = (
    f"SELECT * EXCLUDE (table_name) FROM ({_bulk_inserts_sql('credit')})"
)
