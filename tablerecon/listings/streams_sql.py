"""DuckDB reference queries for the final output of the :mod:`tablerecon.listings.streams` jobs."""

from tablerecon.listings.changelog_sql import schedule_after_log_sql
from tablerecon.listings.checksums_sql import SLOT_CHECKSUM_COLUMNS
from tablerecon.listings.exports_sql import PROGRAMME_DIFF
from tablerecon.listings.sql_parts import (
    COLUMNS,
    IS_VALID_ENTRY,
    VALID_ENTRIES,
    VALUES,
    assignments_sql,
    changed_columns_sql,
    diff_subquery,
    concat_ws_sql,
    key_range_sql,
    word,
)

CURRENT_SCHEDULE = schedule_after_log_sql()

LOG_STATEMENTS = f"""
    SELECT nlogid,
        CASE straction
            WHEN 'delete' THEN 'DELETE FROM `schedule` WHERE nscheduleid=' || nscheduleid
            WHEN 'update' THEN 'UPDATE `schedule` SET '
                || {assignments_sql(VALUES["schedule"], "", "old_")}
                || ' WHERE nscheduleid=' || nscheduleid
            ELSE 'INSERT INTO `schedule` SET ' || {assignments_sql(COLUMNS["schedule"], "")}
        END || ';' AS statement
    FROM {VALID_ENTRIES}
    WHERE straction != 'update' OR {changed_columns_sql(VALUES["schedule"], "", "old_")} != ''"""

_CHECKSUM_SUMS = ", ".join(
    f"CAST(sum(sign * {word('h', n)}) AS BIGINT) AS sum_{n + 1}" for n in range(4)
)

RUNNING_CHECKSUMS = f"""
    WITH images AS (
        SELECT {", ".join(SLOT_CHECKSUM_COLUMNS)}, 1 AS sign FROM src_schedule
        UNION ALL
        SELECT {", ".join(SLOT_CHECKSUM_COLUMNS)}, 1 FROM {VALID_ENTRIES} WHERE straction != 'delete'
        UNION ALL
        SELECT nscheduleid, old_strdescription, old_dtstart, old_dtend, -1
        FROM {VALID_ENTRIES} WHERE straction != 'insert')
    SELECT {key_range_sql("nscheduleid")} AS range_id, CAST(sum(sign) AS BIGINT) AS cnt, {_CHECKSUM_SUMS}
    FROM (SELECT *, md5({concat_ws_sql("/##/", SLOT_CHECKSUM_COLUMNS, null="#NULL#")}) AS h FROM images)
    GROUP BY range_id"""

HOURLY_CHANGE_COUNTS = f"""
    SELECT date_trunc('hour', dtcommit) AS hour_start,
        count(*) FILTER (valid AND straction = 'insert') AS n_insert,
        count(*) FILTER (valid AND straction = 'update') AS n_update,
        count(*) FILTER (valid AND straction = 'delete') AS n_delete,
        count(*) FILTER (NOT valid) AS n_invalid,
        count(DISTINCT nscheduleid) FILTER (valid) AS n_slots,
        count(*) FILTER (valid AND delay > 600000000) AS n_late,
        max(delay) FILTER (valid) AS max_lag_micros
    FROM (SELECT DISTINCT *, {IS_VALID_ENTRY} IS TRUE AS valid,
              epoch_us(dtreceived) - epoch_us(dtcommit) AS delay
          FROM schedule_log)
    GROUP BY hour_start"""

CHANGED_CREDITS = f"""
    SELECT nscheduleid, npersonid, ntype, op, changed_columns
    FROM {diff_subquery("credit")} WHERE op != 'identical'"""

FINAL_DIFF_RESULTS = f"SELECT * EXCLUDE (changed_columns) FROM ({PROGRAMME_DIFF})"
