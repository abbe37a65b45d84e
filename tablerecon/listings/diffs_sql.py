"""DuckDB reference queries for the jobs in :mod:`tablerecon.listings.diffs`."""

from tablerecon.listings.sql_parts import (
    COLUMNS,
    VALUES,
    diff_subquery,
    expand_template,
    union_all_sql,
    text,
    classify_change_sql,
)

PERSON_DIFF = f"SELECT nid, op, changed_columns FROM {diff_subquery('person')}"

CREDIT_CHANGES = f"""
    SELECT nscheduleid, npersonid, ntype, op,
        new_norder, new_strrole, old_norder, old_strrole, changed_columns
    FROM {diff_subquery("credit")} WHERE op != 'identical'"""

CHANNEL_CELLS = union_all_sql(
    lambda column: f"""
        SELECT nid, '{column}' AS column_name,
            {text("s." + column)} AS source_value, {text("t." + column)} AS target_value
        FROM src_channel s JOIN tgt_channel t USING (nid)
        WHERE s.{column} IS DISTINCT FROM t.{column}""",
    VALUES["channel"],
)

CHANNEL_CHANGED_COLUMNS = f"""
    SELECT nid, changed_columns, CAST(len(string_split(changed_columns, ',')) AS INT) AS n_changed
    FROM {diff_subquery("channel")} WHERE op = 'update'"""

ALIGNED_TARGET_CHANNELS = f"SELECT {', '.join(COLUMNS['channel'])} FROM tgt_channel"

_LENIENT_PERSON_CHANGED_COLUMNS = """concat_ws(',',
    IF(rtrim(lower(s.strname), ' ') = rtrim(lower(t.strname), ' '), NULL, 'strname'),
    IF(s.dtbirth IS NOT DISTINCT FROM t.dtbirth OR abs(s.dtbirth - t.dtbirth) <= 1,
        NULL, 'dtbirth'),
    IF(s.dtdeath IS DISTINCT FROM t.dtdeath, 'dtdeath', NULL),
    IF(replace(coalesce(s.strdescription, ''), chr(13) || chr(10), chr(10))
        = replace(coalesce(t.strdescription, ''), chr(13) || chr(10), chr(10)),
        NULL, 'strdescription'))"""

LENIENT_PERSON_DIFF = f"""
    SELECT coalesce(s.nid, t.nid) AS nid, {classify_change_sql("nid", _LENIENT_PERSON_CHANGED_COLUMNS)}
    FROM src_person s FULL JOIN tgt_person t ON s.nid = t.nid"""

_EXACT_DIFF_TEMPLATE = "IF(s.@ IS DISTINCT FROM t.@, '@', NULL)"
_HOUR_SHIFT_DIFF_TEMPLATE = """IF(s.@ IS NOT DISTINCT FROM t.@
    OR abs(epoch_us(s.@) - epoch_us(t.@)) = 3600000000, NULL, '@')"""
_LENIENT_SLOT_CHANGED_COLUMNS = f"""concat_ws(',',
    {expand_template(_EXACT_DIFF_TEMPLATE, ["nchannelid", "nprogrammeid", "strdescription"])},
    {expand_template(_HOUR_SHIFT_DIFF_TEMPLATE, ["dtstart", "dtend"])})"""

SLOT_CHANGES_IGNORING_HOUR_SHIFT = f"""
    SELECT * FROM (
        SELECT coalesce(s.nscheduleid, t.nscheduleid) AS nscheduleid,
            {classify_change_sql("nscheduleid", _LENIENT_SLOT_CHANGED_COLUMNS)}
        FROM src_schedule s FULL JOIN tgt_schedule t ON s.nscheduleid = t.nscheduleid)
    WHERE op != 'identical'"""

NEW_SLOTS = "SELECT * FROM src_schedule ANTI JOIN tgt_schedule USING (nscheduleid)"

OBSOLETE_KEYWORDS = "SELECT * FROM tgt_keyword EXCEPT SELECT * FROM src_keyword"

UPDATED_SLOTS = f"""
    SELECT nscheduleid, {expand_template("new_@", VALUES["schedule"])}, {expand_template("old_@", VALUES["schedule"])}
    FROM {diff_subquery("schedule")} WHERE op = 'update'"""

MATCHED_PEOPLE = """
    SELECT *, sha1(CAST(nid AS VARCHAR)) AS key_hash
    FROM src_person SEMI JOIN tgt_person USING (nid)"""

IDENTICAL_PEOPLE = """
    SELECT *, sha1(nid || '-' || strname) AS key_hash
    FROM (SELECT * FROM src_person INTERSECT SELECT * FROM tgt_person)"""

NEW_OR_CHANGED_PEOPLE = """
    SELECT *, sha1(nid || '-' || strname) AS key_hash
    FROM (SELECT * FROM src_person EXCEPT SELECT * FROM tgt_person)"""
