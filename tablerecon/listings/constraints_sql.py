"""DuckDB reference queries for the jobs in :mod:`tablerecon.listings.constraints`."""

from tablerecon.listings.sql_parts import (
    KEY_COLUMNS,
    VALUES,
    diff_subquery,
    concat_ws_sql,
    union_all_sql,
)


def _is_written_sql(column: str) -> str:
    return f"op != 'delete' AND new_{column} IS DISTINCT FROM old_{column}"


def _limit_violation_sql(column: str) -> str:
    value, violates_limit = f"new_{column}", "false"
    if column.startswith("str"):
        violates_limit = (
            rf"length({value}) > 255 OR regexp_matches({value}, '[^\x00-\x{{FFFF}}]')"
        )
    elif column in ("dtstart", "dtend"):
        violates_limit = f"epoch_us({value}) % 1000000 != 0"
    elif column == "norder":
        violates_limit = f"{value} NOT BETWEEN -128 AND 127"
    return f"IF({_is_written_sql(column)} AND ({violates_limit}), '{column}', NULL)"


CHANGES_WITH_LIMIT_VIOLATIONS = union_all_sql(
    lambda table: f"""
        SELECT '{table}' AS table_name, {concat_ws_sql("-", KEY_COLUMNS[table])} AS key_text, op,
            concat_ws(',', {", ".join(map(_limit_violation_sql, VALUES[table]))}) AS unfit_columns,
            unfit_columns = '' AS applied
        FROM {diff_subquery(table)} WHERE op != 'identical'""",
    ["channel", "credit", "person", "schedule"],
)


def _is_orphan_sql(column: str, parent_keys_sql: str) -> str:
    is_set = f"{_is_written_sql(column)} AND new_{column} IS NOT NULL"
    return f"({is_set} AND new_{column} NOT IN ({parent_keys_sql}))"


def _is_referenced_delete_sql(parent_key: str, column: str, child_table: str) -> str:
    referenced_keys_sql = (
        f"SELECT IF(held, old_{column}, new_{column}) FROM {child_table}"
    )
    return f"(op = 'delete' AND {parent_key} IN ({referenced_keys_sql})) IS TRUE"


_TABLE_DEPENDENCY_ORDER = ["channel", "person", "schedule", "credit"]
_SLOT_IDS_AFTER_SYNC = """SELECT nscheduleid FROM schedule
    WHERE op != 'delete' AND NOT (op = 'insert' AND held)"""
_CHANGES_WITH_HELD_FLAG = union_all_sql(
    lambda table: f"""
        SELECT '{table}' AS table_name, {concat_ws_sql("-", KEY_COLUMNS[table])} AS key_text, op, held,
            {_TABLE_DEPENDENCY_ORDER.index(table)} AS depth
        FROM {table} WHERE op != 'identical'""",
    _TABLE_DEPENDENCY_ORDER,
)

CHANGES_IN_DEPENDENCY_ORDER = f"""
    WITH schedule AS MATERIALIZED (
        SELECT *, {_is_orphan_sql("nchannelid", "SELECT nid FROM src_channel")} AS held
        FROM {diff_subquery("schedule")}
    ), credit AS MATERIALIZED (
        SELECT *, {_is_orphan_sql("npersonid", "SELECT nid FROM src_person")}
            OR {_is_orphan_sql("nscheduleid", _SLOT_IDS_AFTER_SYNC)} AS held
        FROM {diff_subquery("credit")}
    ), slots AS MATERIALIZED (
        SELECT * REPLACE (held OR {_is_referenced_delete_sql("nscheduleid", "nscheduleid", "credit")} AS held)
        FROM schedule
    ), person AS (
        SELECT *, {_is_referenced_delete_sql("nid", "npersonid", "credit")} AS held FROM {diff_subquery("person")}
    ), channel AS (
        SELECT *, {_is_referenced_delete_sql("nid", "nchannelid", "slots")} AS held FROM {diff_subquery("channel")})
    SELECT * EXCLUDE (depth), IF(held, NULL, row_number() OVER (
        PARTITION BY held
        ORDER BY IF(op = 'delete', 9 - depth, depth), op DESC, md5(key_text))) AS seq_no
    FROM (WITH schedule AS (FROM slots) {_CHANGES_WITH_HELD_FLAG})"""

_RENUMBERED_CHANGES = union_all_sql(
    lambda table: f"""
        SELECT '{table}' AS table_name, {concat_ws_sql("-", KEY_COLUMNS[table])} AS key_text, old_key_text,
            IF(op = 'identical', 'rekey', op) AS op, changed_columns
        FROM {diff_subquery(table)} LEFT JOIN tgt_{table} USING ({", ".join(KEY_COLUMNS[table])})
        WHERE op != 'identical' OR old_key_text IS NOT NULL""",
    ["credit", "person"],
)

CHANGES_AFTER_RENUMBERING = f"""
    WITH key_map AS MATERIALIZED (
        SELECT max(nid) FILTER (NOT is_new) AS old_id, max(nid) FILTER (is_new) AS new_id
        FROM (SELECT *, true AS is_new FROM src_person ANTI JOIN tgt_person USING (nid)
              UNION ALL SELECT *, false FROM tgt_person ANTI JOIN src_person USING (nid))
        GROUP BY {", ".join(VALUES["person"])} HAVING count(*) = 2 AND count(*) FILTER (is_new) = 1
    ), people AS MATERIALIZED (
        SELECT p.* REPLACE (coalesce(new_id, nid) AS nid), CAST(old_id AS VARCHAR) AS old_key_text
        FROM tgt_person p LEFT JOIN key_map ON old_id = nid
    ), credits AS MATERIALIZED (
        SELECT * EXCLUDE (moves, new_id) REPLACE (IF(moves, new_id, npersonid) AS npersonid),
            IF(moves, {concat_ws_sql("-", KEY_COLUMNS["credit"])}, NULL) AS old_key_text
        FROM (SELECT c.*, new_id, new_id IS NOT NULL AND taken.ntype IS NULL AS moves
              FROM tgt_credit c LEFT JOIN key_map ON old_id = c.npersonid
              LEFT JOIN tgt_credit taken ON taken.nscheduleid = c.nscheduleid
                  AND taken.npersonid = new_id AND taken.ntype = c.ntype))
    FROM (WITH tgt_person AS (FROM people), tgt_credit AS (FROM credits) {_RENUMBERED_CHANGES})"""
