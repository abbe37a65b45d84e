"""What the jobs of :mod:`tablerecon.listings.exports` return, in DuckDB SQL."""

from tablerecon.listings.sql_parts import (
    LATEST_DUMP_ROWS,
    PROGRAMME_VALUE_COLUMNS,
    changed_columns_sql,
    expand_template,
    escape_string_sql,
    union_all_sql,
    classify_change_sql,
)

_VALUES_STRUCT = f"struct_pack({', '.join(PROGRAMME_VALUE_COLUMNS)})"
_RELEASED_TEXT = (
    "strftime(make_timestamp(epoch_us(dtreleased)), '%Y-%m-%d %H:%M:%S.%f')"
)
_SUBTITLED_TEXT = "CAST(CAST(bsubtitled AS INT) AS VARCHAR)"

_SOURCE_TARGET_JOIN = f"""(FROM {LATEST_DUMP_ROWS} WHERE strorigin = 'source') s
    FULL JOIN (FROM {LATEST_DUMP_ROWS} WHERE strorigin = 'target') t USING (strprovider, strcode)"""

PROGRAMME_DIFF = f"""
    SELECT strprovider, strcode, {classify_change_sql("nlineid", changed_columns_sql(PROGRAMME_VALUE_COLUMNS))},
        s.nlineid AS source_lineid, t.nlineid AS target_lineid
    FROM {_SOURCE_TARGET_JOIN}"""

KEY_VIOLATIONS = f"""
    SELECT strorigin, strprovider, strcode, count(*) AS n_rows,
        count(DISTINCT {_VALUES_STRUCT}) AS n_versions,
        CASE WHEN strprovider IS NULL OR strcode IS NULL THEN 'null_key'
            WHEN n_versions > 1 THEN 'conflict' ELSE 'repeat' END AS problem,
        max(nlineid) AS last_lineid
    FROM programme_dump GROUP BY strorigin, strprovider, strcode
    HAVING n_rows > 1 OR strprovider IS NULL OR strcode IS NULL"""

COLLIDING_KEYS = """
    SELECT strorigin, key_text, md5(key_text) AS key_hash,
        count(DISTINCT (strprovider, strcode)) AS n_keys, count(*) AS n_lines
    FROM (SELECT *, strprovider || '-' || strcode AS key_text FROM programme_dump)
    WHERE key_text IS NOT NULL GROUP BY strorigin, key_text HAVING n_keys > 1"""

# Doubles and JSON are spelled differently by each engine; this states the other columns.
SCALAR_TEXTS = f"""
    SELECT nlineid, CAST(nprogrammeid AS VARCHAR) AS nprogrammeid, strtitle,
        CAST(decfee AS VARCHAR) AS decfee, {_SUBTITLED_TEXT} AS bsubtitled, hex(binthumb) AS binthumb,
        {_RELEASED_TEXT} AS dtreleased
    FROM programme_dump"""


def _column_literals_sql(quote_all: bool = False) -> dict[str, str]:
    def in_quotes(value: str) -> str:
        return f"'''' || {value} || ''''"

    def number(value: str) -> str:
        return in_quotes(value) if quote_all else f"CAST({value} AS VARCHAR)"

    literals = {
        "strprovider": in_quotes(escape_string_sql("strprovider")),
        "strcode": in_quotes(escape_string_sql("strcode")),
        "nprogrammeid": number("nprogrammeid"),
        "strtitle": in_quotes(escape_string_sql("strtitle")),
        "decfee": number("decfee"),
        "bsubtitled": number(_SUBTITLED_TEXT),
        "binthumb": "'X' || " + in_quotes("hex(binthumb)"),
        "dtreleased": in_quotes(_RELEASED_TEXT),
    }
    return {column: f"coalesce({text}, 'NULL')" for column, text in literals.items()}


def _value_list_sql(quote_all: bool) -> str:
    return (
        "'(' || "
        + " || ',' || ".join(_column_literals_sql(quote_all).values())
        + " || ')'"
    )


VALUE_LISTS = f"""
    SELECT nlineid, {_value_list_sql(False)} AS typed_values, {_value_list_sql(True)} AS quoted_values
    FROM programme_dump"""

PROGRAMME_CHANGES = f"""
    SELECT strprovider, strcode, op, changed_columns
    FROM ({PROGRAMME_DIFF}) WHERE op != 'identical'"""

CASELESS_DIFF = f"""
    WITH folded AS (
        SELECT *, rtrim(lower(strprovider), ' ') AS provider_key,
            rtrim(lower(strcode), ' ') AS code_key
        FROM programme_dump WHERE strprovider IS NOT NULL AND strcode IS NOT NULL
        QUALIFY nlineid = max(nlineid) OVER (PARTITION BY strorigin, provider_key, code_key))
    SELECT provider_key, code_key,
        {classify_change_sql("nlineid", changed_columns_sql(["strprovider", "strcode", *PROGRAMME_VALUE_COLUMNS]))},
        s.nlineid AS source_lineid, t.nlineid AS target_lineid
    FROM (FROM folded WHERE strorigin = 'source') s
    FULL JOIN (FROM folded WHERE strorigin = 'target') t USING (provider_key, code_key)"""

_COLUMN_ASSIGNMENTS = ", ".join(
    f"'{column}=' || {text}" for column, text in _column_literals_sql().items()
)

CASELESS_SCRIPT = f"""
    WITH lines AS (SELECT nlineid, [{_COLUMN_ASSIGNMENTS}] AS terms FROM programme_dump)
    SELECT coalesce(source_lineid, target_lineid) AS nlineid, op,
        CASE op
            WHEN 'insert' THEN 'INSERT INTO `programme` SET ' || array_to_string(s.terms, ',')
            WHEN 'delete' THEN 'DELETE FROM `programme`'
            ELSE 'UPDATE `programme` SET ' || array_to_string(
                list_filter(s.terms, lambda term, place: term != t.terms[place]), ',')
        END || coalesce(' WHERE ' || t.terms[1] || ' AND ' || t.terms[2], '') || ';' AS statement
    FROM ({CASELESS_DIFF})
    LEFT JOIN lines s ON s.nlineid = source_lineid LEFT JOIN lines t ON t.nlineid = target_lineid
    WHERE s.terms IS DISTINCT FROM t.terms"""

MULTISET_DIFF = f"""
    SELECT min(nlineid) AS first_lineid,
        count(*) FILTER (strorigin = 'source') AS n_source,
        count(*) FILTER (strorigin = 'target') AS n_target,
        IF(n_source > n_target, 'insert', 'delete') AS op, abs(n_source - n_target) AS n_rows
    FROM programme_dump WHERE strorigin IN ('source', 'target')
    GROUP BY strprovider, strcode, {", ".join(PROGRAMME_VALUE_COLUMNS)} HAVING n_source != n_target"""

_TOLERANCE_PREDICATES = {
    "decfee": "abs(s.decfee - t.decfee) <= 0.01",
    "frating": """isfinite(s.frating) AND isfinite(t.frating)
        AND abs(s.frating - t.frating) <= 1e-6 * greatest(abs(s.frating), abs(t.frating))""",
    "dtreleased": "abs(epoch_us(s.dtreleased) - epoch_us(t.dtreleased)) <= 1000000",
}

NUMERIC_DIFFERENCES = union_all_sql(
    lambda column: f"""
        SELECT strprovider, strcode, '{column}' AS column_name,
            ({_TOLERANCE_PREDICATES[column]}) IS TRUE AS within_tolerance
        FROM {_SOURCE_TARGET_JOIN}
        WHERE s.nlineid IS NOT NULL AND t.nlineid IS NOT NULL
            AND s.{column} IS DISTINCT FROM t.{column}""",
    _TOLERANCE_PREDICATES,
)

COPY_DEVIATIONS = f"""
    WITH states AS (
        SELECT strorigin, strprovider, strcode, {_VALUES_STRUCT} AS state FROM {LATEST_DUMP_ROWS}
    ), expected AS (
        SELECT strprovider, strcode, any_value(state) FILTER (strorigin = 'source') AS truth,
            unnest((SELECT list(DISTINCT strorigin) FROM programme_dump)) AS copy
        FROM states GROUP BY strprovider, strcode)
    SELECT copy AS strorigin, e.strprovider, e.strcode,
        CASE WHEN state IS NULL THEN 'insert' WHEN truth IS NULL THEN 'delete'
            ELSE 'update' END AS op,
        count(*) OVER (PARTITION BY e.strprovider, e.strcode, state) AS n_agreeing
    FROM expected e LEFT JOIN states s
        ON s.strorigin = e.copy AND s.strprovider = e.strprovider AND s.strcode = e.strcode
    WHERE state IS DISTINCT FROM truth"""

_CONFLICT_TEMPLATE = """IF(s.@ IS DISTINCT FROM b.@ AND t.@ IS DISTINCT FROM b.@
    AND s.@ IS DISTINCT FROM t.@, '@', NULL)"""
_MERGED_VALUE_TEMPLATE = """IF(outcome = 'take_source' OR (outcome = 'merged' AND s.@ IS DISTINCT FROM b.@),
    s.@, t.@) AS @"""

MERGE_OUTCOMES = f"""
    WITH states AS (
        SELECT strprovider, strcode,
            any_value({_VALUES_STRUCT}) FILTER (strorigin = 'backup') AS b,
            any_value({_VALUES_STRUCT}) FILTER (strorigin = 'source') AS s,
            any_value({_VALUES_STRUCT}) FILTER (strorigin = 'target') AS t,
            count(*) = 3 AS all_present
        FROM {LATEST_DUMP_ROWS} WHERE strorigin IN ('backup', 'source', 'target')
        GROUP BY strprovider, strcode
    ), decided AS (
        SELECT *,
            IF(all_present, concat_ws(',', {expand_template(_CONFLICT_TEMPLATE, PROGRAMME_VALUE_COLUMNS)}), '')
                AS conflict_columns,
            CASE WHEN s IS NOT DISTINCT FROM t THEN 'same'
                WHEN t IS NOT DISTINCT FROM b THEN 'take_source'
                WHEN s IS NOT DISTINCT FROM b THEN 'keep_target'
                WHEN all_present AND conflict_columns = '' THEN 'merged'
                ELSE 'conflict' END AS outcome
        FROM states)
    SELECT strprovider, strcode, outcome,
        IF(outcome = 'take_source', s IS NOT NULL, t IS NOT NULL) AS is_present,
        {expand_template(_MERGED_VALUE_TEMPLATE, ["strtitle", "decfee"])}, conflict_columns
    FROM decided"""

LINE_OUTCOMES = f"""
    SELECT nlineid, strorigin,
        CASE WHEN op IS NULL THEN 'null_key'
            WHEN nlineid IN (source_lineid, target_lineid) THEN op
            ELSE 'superseded' END AS outcome,
        IF((outcome = 'superseded') = (strorigin = 'source'), source_lineid, target_lineid)
            AS related_lineid
    FROM programme_dump LEFT JOIN ({PROGRAMME_DIFF}) USING (strprovider, strcode)
    WHERE strorigin IN ('source', 'target')"""
