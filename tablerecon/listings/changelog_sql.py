"""DuckDB reference queries for the jobs in :mod:`tablerecon.listings.changelog`."""

from tablerecon.listings.sql_parts import (
    COLUMNS,
    VALID_ENTRIES,
    VALUES,
    changed_columns_sql,
    diff_subquery,
    expand_template,
)

_ROW_IMAGE_COLUMNS = VALUES["schedule"]
_ROW_STRUCT = f"struct_pack({', '.join(_ROW_IMAGE_COLUMNS)})"

_LOG_ENTRIES = f"""
    SELECT nscheduleid, nlogid, dtcommit, straction,
        IF(straction = 'delete', NULL, {_ROW_STRUCT}) AS later,
        IF(straction = 'insert', NULL, struct_pack({expand_template("@ := old_@", _ROW_IMAGE_COLUMNS)})) AS earlier
    FROM {VALID_ENTRIES}"""

_TIMELINE = f"""
    SELECT *, lag(later) OVER slot AS expected, lag(nlogid) OVER slot AS previous_logid
    FROM ({_LOG_ENTRIES} UNION ALL BY NAME SELECT nscheduleid, {_ROW_STRUCT} AS later FROM src_schedule)
    WINDOW slot AS (PARTITION BY nscheduleid ORDER BY nlogid NULLS FIRST)"""


def schedule_after_log_sql(entries: str = VALID_ENTRIES) -> str:
    """Build a query that applies ``entries`` to the source schedule and adds ``last_logid``."""
    return f"""
        SELECT {", ".join(COLUMNS["schedule"])}, nlogid AS last_logid
        FROM (FROM {entries} UNION ALL BY NAME FROM src_schedule)
        QUALIFY row_number() OVER (PARTITION BY nscheduleid ORDER BY nlogid DESC NULLS LAST) = 1
            AND straction IS DISTINCT FROM 'delete'"""


NET_CHANGES = f"""
    SELECT nscheduleid,
        CASE WHEN t IS NULL THEN 'insert' WHEN s IS NULL THEN 'delete' ELSE 'update' END AS op,
        {expand_template("s.@ AS @", _ROW_IMAGE_COLUMNS)},
        IF(op = 'update', {changed_columns_sql(_ROW_IMAGE_COLUMNS)}, '') AS changed_columns, n_entries
    FROM (SELECT nscheduleid, last(later ORDER BY nlogid) AS s,
              first(earlier ORDER BY nlogid) AS t, count(*) AS n_entries
          FROM ({_LOG_ENTRIES}) GROUP BY nscheduleid)
    WHERE s IS DISTINCT FROM t"""

CHAIN_BREAKS = f"""
    SELECT nlogid, nscheduleid,
        CASE WHEN straction = 'insert' THEN IF(expected IS NULL, NULL, 'row_exists')
            WHEN expected IS NULL THEN 'row_missing'
            WHEN earlier IS DISTINCT FROM expected THEN 'stale_image' END AS problem,
        previous_logid
    FROM ({_TIMELINE}) WHERE nlogid IS NOT NULL AND problem IS NOT NULL"""

SLOT_HISTORY = f"""
    SELECT nscheduleid, CAST(count(later) OVER slot AS INT) AS version_no,
        {expand_template("later.@ AS @", _ROW_IMAGE_COLUMNS)}, dtcommit AS valid_from, lead(dtcommit) OVER slot AS valid_to
    FROM ({_TIMELINE}) WHERE later IS DISTINCT FROM expected
    WINDOW slot AS (PARTITION BY nscheduleid ORDER BY nlogid NULLS FIRST)
    QUALIFY later IS NOT NULL"""

_SCHEDULE_AS_OF_TIME = schedule_after_log_sql(
    f"(FROM {VALID_ENTRIES} WHERE dtcommit < '2024-06-17')"
)

CHANGES_AS_OF_TIME = f"""
    SELECT nscheduleid, later.op, coalesce(earlier.op = 'identical', true) AS was_in_sync
    FROM {diff_subquery("schedule", "(" + _SCHEDULE_AS_OF_TIME + ")")} later
    LEFT JOIN {diff_subquery("schedule")} earlier USING (nscheduleid)
    WHERE later.op != 'identical'"""
