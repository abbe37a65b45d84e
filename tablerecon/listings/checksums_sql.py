"""DuckDB reference queries for the jobs in :mod:`tablerecon.listings.checksums`."""

from tablerecon.listings.sql_parts import (
    COLUMNS,
    VALUES,
    diff_subquery,
    concat_ws_sql,
    key_range_sql,
    union_all_sql,
    concat_with_null_bitmap_sql,
    word,
)

_SUM_CHECKSUM = " || ".join(
    f"CAST(coalesce(sum({word('h', n)}), 0) AS VARCHAR)" for n in range(4)
)
_XOR_CHECKSUM = " || ".join(
    f"printf('%08x', coalesce(bit_xor({word('h', n)}), 0))" for n in range(4)
)
_BUCKET = "IF(nid < 0, '-', '+') || left(printf('%09d', abs(CAST(nid AS HUGEINT))), 3)"

_CHANNEL_HASH_ORDER = ["ncategoryid", "nid", *COLUMNS["channel"][2:]]
_CHANNEL_OPTIONAL_COLUMNS = [
    column
    for column in _CHANNEL_HASH_ORDER
    if column not in ("nid", "strname", "bincludeinlibrarysearch", "strshortname")
]

SLOT_CHECKSUM_COLUMNS = ["nscheduleid", "strdescription", "dtstart", "dtend"]

NAME_SIGNATURES = union_all_sql(
    lambda table: f"""
        SELECT '{table}' AS table_name, count(*) AS cnt, {_SUM_CHECKSUM} AS sig
        FROM (SELECT sha1(nid || '/##/' || strname) AS h FROM {table})""",
    ["src_channel", "tgt_channel", "src_person", "tgt_person"],
)

SCHEDULE_SIGNATURES = union_all_sql(
    lambda table: f"""
        SELECT '{table}' AS table_name, count(*) AS cnt, {_SUM_CHECKSUM} AS sig
        FROM (SELECT md5({concat_ws_sql("/##/", SLOT_CHECKSUM_COLUMNS, null="#NULL#")}) AS h FROM {table})""",
    ["src_schedule", "tgt_schedule"],
)

PERSON_BUCKET_SIGNATURES = union_all_sql(
    lambda table: f"""
        SELECT *, CAST(row_number() OVER (ORDER BY sig, bucket) AS INT) AS seq_no
        FROM (
            SELECT '{table}' AS table_name, bucket, {_SUM_CHECKSUM} AS sig,
                count(*) AS cnt, min(nid) AS min_nid
            FROM (SELECT nid, {_BUCKET} AS bucket, md5(nid || ',' || strname) AS h FROM {table})
            GROUP BY bucket)""",
    ["src_person", "tgt_person"],
)

PERSON_BUCKETS = f"SELECT nid, {_BUCKET} AS bucket FROM src_person"

CHANNEL_XOR = union_all_sql(
    lambda table: f"""
        SELECT '{table}' AS table_name, 0 AS chunk_num, count(*) AS cnt, {_XOR_CHECKSUM} AS crc
        FROM (SELECT md5({concat_with_null_bitmap_sql(_CHANNEL_HASH_ORDER, _CHANNEL_OPTIONAL_COLUMNS)}) AS h FROM {table})""",
    ["src_channel", "tgt_channel"],
)

CREDIT_XOR_CHUNKS = union_all_sql(
    lambda table: f"""
        SELECT '{table}' AS table_name, chunk_num, count(*) AS cnt, {_XOR_CHECKSUM} AS crc
        FROM (SELECT {key_range_sql("nscheduleid")} AS chunk_num,
                md5({concat_with_null_bitmap_sql(COLUMNS["credit"], VALUES["credit"])}) AS h FROM {table})
        GROUP BY chunk_num""",
    ["src_credit", "tgt_credit"],
)

# The checksum columns have no SQL equivalent, so this query covers only the other columns.
SLOT_RANGE_COMPARISON = f"""
    SELECT {key_range_sql("nscheduleid")} AS range_id, count(new_nscheduleid) AS source_cnt,
        count(old_nscheduleid) AS target_cnt, bool_and(op = 'identical') AS in_sync
    FROM {diff_subquery("schedule")} GROUP BY range_id"""

TABLE_COMPARISON = union_all_sql(lambda table: f"""
        SELECT *, source_cnt = target_cnt AND NOT EXISTS (
            FROM src_{table} EXCEPT ALL SELECT {", ".join(COLUMNS[table])} FROM tgt_{table}
        ) AS in_sync
        FROM (SELECT '{table}' AS table_name, (SELECT count(*) FROM src_{table}) AS source_cnt,
                (SELECT count(*) FROM tgt_{table}) AS target_cnt)""")

SLOT_CHANGES_BY_RANGE = f"""
    SELECT nscheduleid, {key_range_sql("nscheduleid")} AS range_id, op, changed_columns
    FROM {diff_subquery("schedule")} WHERE op != 'identical'"""

DIFFERING_SLOT_RANGES = f"""
    WITH RECURSIVE differing AS (
        SELECT CAST(width AS BIGINT) AS range_width, {key_range_sql("nscheduleid", "width")} AS range_id,
            count(new_nscheduleid) AS source_cnt, count(old_nscheduleid) AS target_cnt,
            greatest(source_cnt, target_cnt) <= 10 AS is_leaf
        FROM (SELECT *, unnest([10, 100, 1000, 10000, 100000, 1000000]) AS width
              FROM {diff_subquery("schedule")})
        GROUP BY 1, 2 HAVING bool_or(op != 'identical')
    ), examined AS (
        SELECT * FROM differing WHERE range_width = 1000000
        UNION ALL
        SELECT child.* FROM examined parent JOIN differing child
            ON child.range_width * 10 = parent.range_width
            AND {key_range_sql("child.range_id", 10)} = parent.range_id
        WHERE NOT parent.is_leaf)
    SELECT * FROM examined"""
