"""What the jobs of :mod:`tablerecon.listings.reports` return, in DuckDB SQL."""

from tablerecon.listings.sql_parts import (
    COLUMNS,
    KEYS,
    OP_COUNTS,
    TABLES_WITH_VALUES,
    TARGET_CHANNEL_COLUMNS,
    VALUES,
    compared,
    each,
    joined,
    stacked,
    text,
)

ROW_COUNTS = stacked(lambda table: f"""
        SELECT *, n_source - n_target AS difference
        FROM (SELECT '{table}' AS table_name, (SELECT count(*) FROM src_{table}) AS n_source,
                (SELECT count(*) FROM tgt_{table}) AS n_target)""")

_TYPE_NAMES = """MAP {'BIGINT': 'bigint', 'INTEGER': 'int', 'TINYINT': 'tinyint',
    'VARCHAR': 'string', 'DATE': 'date', 'TIMESTAMP': 'timestamp_ntz'}"""


def _described(view: str, columns: list[str]) -> str:
    return stacked(
        lambda column: f"""
            SELECT '{column}' AS column_name, {columns.index(column) + 1} AS place,
                {_TYPE_NAMES}[typeof(any_value({column}))] AS type,
                count(*) - count({column}) AS n_null
            FROM {view}""",
        columns,
    )


def _schemas(table: str) -> str:
    target_columns = TARGET_CHANNEL_COLUMNS if table == "channel" else COLUMNS[table]
    return f"""
        SELECT '{table}' AS table_name, column_name,
            s.place AS source_position, t.place AS target_position,
            s.type AS source_type, t.type AS target_type,
            s.n_null AS source_nulls, t.n_null AS target_nulls,
            column_name IN ({each("'@'", KEYS[table])}) AS is_key,
            CASE WHEN s.type IS NULL THEN 'target_only' WHEN t.type IS NULL THEN 'missing'
                WHEN s.type = t.type THEN 'same'
                WHEN s.type LIKE '%int' AND t.type LIKE '%int' THEN 'widened'
                ELSE 'incompatible' END AS status
        FROM ({_described("src_" + table, COLUMNS[table])}) s
        FULL JOIN ({_described("tgt_" + table, target_columns)}) t USING (column_name)"""


SCHEMA_COMPARISON = stacked(_schemas)

_IN_SYNC = "n_update + n_insert + n_delete = 0 AS in_sync"


def _summary(table: str) -> str:
    return f"SELECT '{table}' AS table_name, {OP_COUNTS}, {_IN_SYNC} FROM {compared(table)}"


CREDIT_SUMMARY = _summary("credit")

DATABASE_SUMMARY = f"""
    {stacked(_summary)}
    UNION ALL
    SELECT NULL, {OP_COUNTS}, {_IN_SYNC}
    FROM ({stacked(lambda table: "SELECT op FROM " + compared(table))})"""


def _column_changes(table: str) -> str:
    per_column = stacked(
        lambda column: f"""
            SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_shared,
                count(*) FILTER (new_{column} IS DISTINCT FROM old_{column}) AS n_changed,
                count(old_{column}) FILTER (new_{column} IS NULL) AS n_to_null,
                count(new_{column}) FILTER (old_{column} IS NULL) AS n_from_null,
                count(*) FILTER (changed_columns = '{column}') AS n_alone,
                n_changed / nullif(n_shared, 0) AS changed_share
            FROM shared""",
        VALUES[table],
    )
    shared = f"FROM {compared(table)} WHERE op IN ('identical', 'update')"
    return f"WITH shared AS MATERIALIZED ({shared}) {per_column}"


COLUMN_CHANGES = stacked(_column_changes, TABLES_WITH_VALUES)


def _column_profile(table: str, column: str) -> str:
    sides = stacked(
        lambda side: f"""
            SELECT '{table}' AS table_name, '{column}' AS column_name, '{side}' AS side,
                count(*) - count({column}) AS n_null, count(DISTINCT {column}) AS n_distinct,
                arg_min({text(column)}, {column}) AS min_text,
                arg_max({text(column)}, {column}) AS max_text,
                CAST(coalesce(sum(strlen({text(column)})), 0) AS BIGINT) AS total_bytes
            FROM {"src" if side == "source" else "tgt"}_{table}""",
        ["source", "target"],
    )
    figures = "(n_null, n_distinct, min_text, max_text, total_bytes)"
    return f"SELECT *, count(DISTINCT {figures}) OVER () = 1 AS same_profile FROM ({sides})"


COLUMN_PROFILES = stacked(
    lambda table: stacked(
        lambda column: _column_profile(table, column), COLUMNS[table]
    ),
    ["person", "schedule"],
)

_DIFFERING_TEXTS = stacked(
    lambda column: f"""
        SELECT nid, '{column}' AS column_name, s.{column} AS ours, t.{column} AS theirs
        FROM src_person s JOIN tgt_person t USING (nid) WHERE ours IS DISTINCT FROM theirs""",
    ["strname", "strdescription"],
)

# DuckDB's nfc_normalize stops at a NUL, so the pieces between NULs are normalised apart.
TEXT_DIFFERENCE_CAUSES = rf"""
    SELECT nid, column_name,
        CASE
            WHEN ours IS NULL OR theirs IS NULL THEN IF(
                coalesce(ours, theirs) IN ('', 'NULL', '#NULL#', '#~NULL~#'),
                'null_lookalike', 'one_null')
            WHEN regexp_replace(ours, '[ \t\r\n]', '', 'g')
                = regexp_replace(theirs, '[ \t\r\n]', '', 'g') THEN 'white_space'
            WHEN lower(ours) = lower(theirs) THEN 'letter_case'
            WHEN [nfc_normalize(piece) FOR piece IN string_split(ours, chr(0))]
                = [nfc_normalize(piece) FOR piece IN string_split(theirs, chr(0))]
                THEN 'unicode_form'
            WHEN theirs = array_to_string(
                [chr(CAST('0x' || b AS INT)) FOR b IN regexp_extract_all(hex(ours), '..')], '')
                THEN 'encoding'
            WHEN starts_with(ours, theirs) THEN 'truncated'
            ELSE 'edited'
        END AS cause
    FROM ({_DIFFERING_TEXTS})"""


def _changed_cells(table: str) -> str:
    """One row per differing cell, with both texts and, where the type has one, the distance."""

    def cells(column: str) -> str:
        ours, theirs = f"new_{column}", f"old_{column}"
        if column.startswith("str"):
            shift, unit = "NULL", ""
        elif column in ("dtstart", "dtend"):
            shift = f"epoch_us({ours}) - epoch_us({theirs})"
            unit = "microsecond"
        elif column.startswith("dt"):
            shift, unit = f"{ours} - {theirs}", "day"
        else:
            shift = f"CAST({ours} AS HUGEINT) - {theirs}"
            unit = "one"
        return f"""
            SELECT row({", ".join(KEYS[table])}) AS key, {joined("-", KEYS[table])} AS key_text,
                '{column}' AS column_name, {text(ours)} AS new_text, {text(theirs)} AS old_text,
                TRY_CAST({shift} AS BIGINT) AS shift, '{unit}' AS unit
            FROM updates WHERE {ours} IS DISTINCT FROM {theirs}"""

    updates = f"FROM {compared(table)} WHERE op = 'update'"
    return f"WITH updates AS MATERIALIZED ({updates}) {stacked(cells, VALUES[table])}"


MOVED_VALUES = stacked(
    lambda table: f"""
        WITH cells AS ({_changed_cells(table)})
        SELECT '{table}' AS table_name, a.column_name, b.column_name AS found_in,
            count(*) AS n_rows, arg_min(a.key_text, a.key) AS first_key
        FROM cells a JOIN cells b ON a.key = b.key AND a.new_text = b.old_text
        GROUP BY a.column_name, b.column_name""",
    TABLES_WITH_VALUES,
)

REPEATED_SHIFTS = stacked(
    lambda table: f"""
        SELECT '{table}' AS table_name, column_name, shift, unit, count(*) AS n_rows,
            arg_min(key_text, key) AS first_key, arg_max(key_text, key) AS last_key
        FROM ({_changed_cells(table)}) WHERE shift IS NOT NULL
        GROUP BY column_name, shift, unit HAVING n_rows > 1""",
    TABLES_WITH_VALUES,
)

DRIFT_BY_CHANNEL_AND_MONTH = f"""
    SELECT ['channel_month', 'channel', 'month', 'total'][grouping(nchannelid, start_month) + 1]
            AS grain,
        nchannelid, start_month, {OP_COUNTS}
    FROM (SELECT op, IF(op = 'delete', old_nchannelid, new_nchannelid) AS nchannelid,
              strftime(IF(op = 'delete', old_dtstart, new_dtstart), '%Y-%m') AS start_month
          FROM {compared("schedule")})
    GROUP BY CUBE (nchannelid, start_month) HAVING count(*) > 0"""

SLOTS_TO_REPUBLISH = f"""
    SELECT nscheduleid, coalesce(max(slot_op), 'absent') AS slot_op, {OP_COUNTS}
    FROM (SELECT nscheduleid, op, NULL AS slot_op FROM {compared("credit")}
          UNION ALL SELECT nscheduleid, NULL, op FROM {compared("schedule")}) AS keys
    GROUP BY nscheduleid HAVING bool_or(coalesce(keys.op, keys.slot_op) != 'identical')"""

MOST_CHANGED_PEOPLE = f"""
    SELECT npersonid, CAST(row_number() OVER (ORDER BY n_changes DESC, npersonid) AS INT) AS seq_no,
        coalesce(s.strname, t.strname) AS strname, n_insert, n_update, n_delete, n_changes
    FROM (SELECT npersonid, {OP_COUNTS}, count(*) AS n_changes
          FROM {compared("credit")} WHERE op != 'identical' GROUP BY npersonid)
    LEFT JOIN src_person s ON s.nid = npersonid
    LEFT JOIN tgt_person t ON t.nid = npersonid
    QUALIFY seq_no <= 100"""

_LINK_COLUMNS = {
    "schedule_channel": "nchannelid",
    "credit_schedule": "nscheduleid",
    "credit_person": "npersonid",
}


def _orphans(link: str) -> str:
    child, parent = link.split("_")
    (key,) = KEYS[parent]
    return f"""
        SELECT '{link}' AS link_name, parent_id, count(*) AS n_children,
            parent_id IN (SELECT {key} FROM tgt_{parent}) AS deleted_by_sync
        FROM (SELECT {_LINK_COLUMNS[link]} AS parent_id FROM src_{child})
        WHERE parent_id IS NOT NULL AND parent_id NOT IN (SELECT {key} FROM src_{parent})
        GROUP BY parent_id"""


ORPHANS = stacked(_orphans, _LINK_COLUMNS)


def _unmatched_people(view: str, other: str) -> str:
    return f"""
        SELECT *, row_number() OVER (alike ORDER BY nid) AS place, count(*) OVER alike AS n
        FROM {view} ANTI JOIN {other} USING (nid)
        WINDOW alike AS (PARTITION BY {", ".join(VALUES["person"])})"""


RENUMBERED_PEOPLE = f"""
    SELECT t.nid AS old_nid, s.nid AS new_nid, s.n > 1 OR t.n > 1 AS ambiguous
    FROM ({_unmatched_people("src_person", "tgt_person")}) s
    JOIN ({_unmatched_people("tgt_person", "src_person")}) t
        ON s.place = t.place
        AND {each("s.@ IS NOT DISTINCT FROM t.@", VALUES["person"], " AND ")}"""

_CANDIDATES = ["l_orderkey", "l_partkey", "l_suppkey", "l_linenumber", "l_shipdate"]

CANDIDATE_KEYS = f"""
    WITH combinations AS (
        SELECT grouping({", ".join(_CANDIDATES)}) AS left_out, count(*) AS n,
            concat_ws(',', {each("IF(grouping(@) = 0, '@', NULL)", _CANDIDATES)}) AS key_columns,
            {each("(grouping(@) = 0 AND @ IS NULL)", _CANDIDATES, " OR ")} AS with_null
        FROM (SELECT DISTINCT * FROM lineitem) GROUP BY CUBE ({", ".join(_CANDIDATES)})
    ), sets AS (
        SELECT left_out, key_columns, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_distinct,
            max(n) = 1 AS is_unique, bool_or(with_null) AS has_null
        FROM combinations WHERE key_columns != '' GROUP BY left_out, key_columns)
    SELECT * EXCLUDE (left_out) FROM sets a
    WHERE NOT EXISTS (FROM sets b WHERE b.is_unique AND b.left_out != a.left_out
                      AND b.left_out & a.left_out = a.left_out)"""
