"""DuckDB reference queries for the corpus jobs whose results can be expressed in SQL."""

_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x20\x09-\x0D]+')"""

NEAR_DUPLICATE_CLUSTERS = f"""
WITH RECURSIVE sets AS (
    SELECT doc_id, list_distinct(list_transform(
        range(1, greatest(len(words) - 3, least(len(words), 1)) + 1),
        lambda i: array_to_string(words[i:i + 3], ' '))) AS shingles
    FROM (SELECT doc_id, {_WORDS} AS words FROM documents)
), postings AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM postings a JOIN postings b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT links.other, origin FROM reached JOIN links USING (doc_id) WHERE origin < links.other
), components AS (
    SELECT doc_id, min(origin) AS component_id FROM reached GROUP BY doc_id
)
SELECT doc_id, len(shingles) AS n_shingles, component_id,
       (SELECT count(*) FROM links WHERE links.doc_id = sets.doc_id) AS n_links,
       doc_id = component_id AS kept
FROM sets JOIN components USING (doc_id)
"""
