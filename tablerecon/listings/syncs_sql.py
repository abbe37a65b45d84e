"""DuckDB reference queries for the jobs in :mod:`tablerecon.listings.syncs`."""

from tablerecon.listings.sql_parts import (
    COLUMNS,
    KEY_COLUMNS,
    OP_COUNTS,
    diff_subquery,
    expand_template,
    concat_ws_sql,
    union_all_sql,
)

_NULL_NOTE_COUNT = """(SELECT count(*) - count(strlocalnote)
    FROM src_channel LEFT JOIN tgt_channel USING (nid))"""

_LATEST_PERSON_COLUMNS = expand_template(
    "IF(op = 'delete', old_@, new_@) AS @", COLUMNS["person"]
)

DATABASE_CORRECTIONS = union_all_sql(lambda table: f"""
        SELECT '{table}' AS table_name,
            count(*) FILTER (op != 'insert') AS n_before,
            count(*) FILTER (op = 'delete') AS n_deleted,
            count(*) FILTER (op = 'update') AS n_updated,
            count(*) FILTER (op = 'insert') AS n_inserted,
            count(*) FILTER (op != 'delete') AS n_after,
            {expand_template("n_after - count(new_@)", COLUMNS[table], " + ")}
                + {_NULL_NOTE_COUNT if table == "channel" else 0} AS n_null_cells,
            CAST(0 AS BIGINT) AS n_remaining
        FROM {diff_subquery(table)}""")

CORRECTED_CREDITS = f"""
    SELECT {expand_template("new_@ AS @", COLUMNS["credit"])}, IF(op = 'identical', 'none', op) AS last_op
    FROM {diff_subquery("credit")} WHERE op != 'delete'"""

MERGED_PEOPLE = f"""
    SELECT {_LATEST_PERSON_COLUMNS},
        CASE op WHEN 'insert' THEN 'inserted' WHEN 'update' THEN 'updated'
            WHEN 'delete' THEN 'retired' ELSE 'unchanged' END AS outcome
    FROM {diff_subquery("person")}"""

WINDOW_CHANGES = f"""
    SELECT nscheduleid, op,
        (new_dtstart >= '2024-06-01' AND new_dtstart < '2024-06-15') IS TRUE AS source_in_window,
        (old_dtstart >= '2024-06-01' AND old_dtstart < '2024-06-15') IS TRUE AS target_in_window
    FROM {diff_subquery("schedule")}
    WHERE op != 'identical' AND (source_in_window OR target_in_window)"""

DAILY_OUTCOMES = """
    SELECT coalesce(strftime(dtstart, '%Y-%m-%d'), 'none') AS start_day,
        count(*) FILTER (stage = 'before') AS n_before,
        count(*) FILTER (stage = 'after') AS n_after,
        count(*) FILTER (stage = 'kept') AS n_kept,
        CASE WHEN n_before = 0 THEN 'created' WHEN n_after = 0 THEN 'dropped'
            WHEN n_before = n_kept AND n_after = n_kept THEN 'untouched'
            ELSE 'rewritten' END AS outcome
    FROM (
        SELECT 'before' AS stage, dtstart FROM tgt_schedule
        UNION ALL SELECT 'after', dtstart FROM src_schedule
        UNION ALL SELECT 'kept', dtstart FROM (FROM src_schedule INTERSECT FROM tgt_schedule))
    GROUP BY start_day"""

RESUMED_CHANGES = union_all_sql(lambda table: f"""
        SELECT '{table}' AS table_name, {concat_ws_sql("-", KEY_COLUMNS[table])} AS key_text, op, changed_columns,
            {1 if table < "keyword" else 2} AS run_no
        FROM {diff_subquery(table)} WHERE op != 'identical'""")

CHANNEL_AND_KEYWORD_CHANGES = union_all_sql(
    lambda table: f"""
        SELECT '{table}' AS table_name, '{",".join(KEY_COLUMNS[table])}' AS key_columns,
            {concat_ws_sql("-", KEY_COLUMNS[table])} AS key_text, op
        FROM {diff_subquery(table)} WHERE op != 'identical'""",
    ["channel", "keyword"],
)

LIVE_CORRECTIONS = union_all_sql(lambda table: f"""
        SELECT '{table}' AS table_name, {OP_COUNTS}, CAST(0 AS BIGINT) AS n_remaining
        FROM {diff_subquery(table)}""")

CHANGED_PEOPLE = f"SELECT {_LATEST_PERSON_COLUMNS}, op FROM {diff_subquery('person')} WHERE op != 'identical'"
