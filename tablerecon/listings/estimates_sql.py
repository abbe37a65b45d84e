"""DuckDB reference query for the only :mod:`tablerecon.listings.estimates` job with exact output."""

from tablerecon.listings.sql_parts import (
    KEY_COLUMNS,
    OP_COUNTS,
    diff_subquery,
    concat_ws_sql,
    union_all_sql,
)

SAMPLED_COUNTS = union_all_sql(
    lambda table: f"""
        SELECT '{table}' AS table_name, {OP_COUNTS},
            16 * (count(*) - n_identical) AS est_changes,
            (count(*) - n_identical) / nullif(count(*), 0) AS changed_share
        FROM {diff_subquery(table)} WHERE starts_with(md5({concat_ws_sql("-", KEY_COLUMNS[table])}), '0')"""
)
