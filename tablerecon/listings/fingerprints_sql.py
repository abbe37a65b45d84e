"""DuckDB reference queries for the jobs in :mod:`tablerecon.listings.fingerprints`."""

from tablerecon.listings.sql_parts import (
    COLUMNS,
    KEY_COLUMNS,
    TABLES_WITH_VALUE_COLUMNS,
    VALUES,
    diff_subquery,
    expand_template,
    concat_ws_sql,
    union_all_sql,
    text,
    concat_with_null_bitmap_sql,
)

_NULL_MARKER = "#~NULL~#"

PERSON_FINGERPRINTS = f"""
    SELECT nid, md5(CAST(nid AS VARCHAR)) AS key_hash,
        sha1({concat_ws_sql("-", COLUMNS["person"])}) AS plain_hash,
        sha1({concat_ws_sql("-", COLUMNS["person"], null=_NULL_MARKER)}) AS marked_hash,
        md5({concat_with_null_bitmap_sql(COLUMNS["person"], COLUMNS["person"][2:])}) AS nullmap_hash
    FROM src_person"""

KEYWORD_KEY_HASHES = (
    "SELECT *, md5(nprogrammeid || '-' || nkeywordid) AS key_hash FROM src_keyword"
)

CHANNEL_ROW_HASHES = f"""
    SELECT nid, sha1({concat_ws_sql("-", COLUMNS["channel"])}) AS row_hash FROM src_channel"""

SLOT_NULL_MARKED_HASHES = f"""
    SELECT nscheduleid, sha1({concat_ws_sql("-", COLUMNS["schedule"], null=_NULL_MARKER)}) AS row_hash
    FROM src_schedule"""

CREDIT_NULLMAP_HASHES = f"""
    SELECT nscheduleid, npersonid, ntype,
        md5({concat_with_null_bitmap_sql(COLUMNS["credit"], VALUES["credit"])}) AS row_hash
    FROM src_credit"""

PERSON_HASH_PAIRS = f"""
    SELECT nid, sha1({concat_ws_sql("-", COLUMNS["person"], "s.")}) AS source_hash,
        sha1({concat_ws_sql("-", COLUMNS["person"], "t.")}) AS target_hash,
        source_hash = target_hash AS same_hash
    FROM src_person s JOIN tgt_person t USING (nid)"""

DEATH_DATE_MISMATCH_TEXTS = f"""
    SELECT *, {concat_ws_sql("-", ["nid", "dtdeath"], null=_NULL_MARKER)} AS marked_text,
        {concat_ws_sql("-", ["nid", "dtdeath", "strname"])} AS plain_text
    FROM (SELECT 'source' AS side, * FROM src_person UNION ALL SELECT 'target', * FROM tgt_person)
    WHERE nid IN (SELECT nid FROM src_person s JOIN tgt_person t USING (nid)
                  WHERE s.dtdeath IS DISTINCT FROM t.dtdeath)"""


def _encodings_equal_sql(table: str, null_marker: str | None) -> str:
    return " = ".join(
        concat_ws_sql("-", COLUMNS[table], prefix, null_marker)
        for prefix in ("new_", "old_")
    )


UNDETECTED_CHANGES = union_all_sql(
    lambda table: f"""
        SELECT '{table}' AS table_name, {concat_ws_sql("-", KEY_COLUMNS[table])} AS key_text,
            {_encodings_equal_sql(table, None)} AS plain_blind,
            {_encodings_equal_sql(table, _NULL_MARKER)} AS marked_blind
        FROM {diff_subquery(table)} WHERE op = 'update' AND (plain_blind OR marked_blind)""",
    TABLES_WITH_VALUE_COLUMNS,
)


def _fingerprint_sql(prefix: str) -> str:
    text_exprs = (text(prefix + column) for column in sorted(VALUES["person"]))
    hash_input = expand_template(
        "coalesce(strlen(@) || ':' || @, 'N')", text_exprs, " || "
    )
    return f"IF({prefix}nid IS NULL, NULL, sha256({hash_input})) AS {prefix}fingerprint"


MANIFEST_CHANGES = f"""
    SELECT nid, op, {_fingerprint_sql("old_")}, {_fingerprint_sql("new_")}
    FROM {diff_subquery("person")} WHERE op != 'identical'"""

CREDITS_IN_HASH_ORDER = f"""
    SELECT *, row_number() OVER (ORDER BY key_hash, nscheduleid, npersonid, ntype) AS seq_no
    FROM (SELECT *, md5({concat_ws_sql("-", KEY_COLUMNS["credit"])}) AS key_hash FROM src_credit)"""
