"""DuckDB equivalents of the reports that can be expressed in SQL. They assume unique, non-null document ids."""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^ \x09-\x0D]+'
    ) AS w FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest([concat_ws(' ', z[1], z[2], z[3], z[4]) FOR z IN zipped]) AS shingle
    FROM (SELECT doc_id, list_zip(w, w[2:], w[3:], w[4:])[:greatest(len(w) - 3, 1)] AS zipped FROM words)
), sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS MATERIALIZED (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
        FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL
    ) JOIN sizes x ON x.doc_id = one JOIN sizes y ON y.doc_id = other
    WHERE 100 * shared >= 85 * (x.n_shingles + y.n_shingles - shared)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT doc_id, n_shingles, min(other) AS component_id, (SELECT count(*) FROM links WHERE one = doc_id) AS n_links
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""

TEXTS_WITHOUT_REPEATED_LINES = r"""
WITH lines AS MATERIALIZED (
    SELECT doc_id, generate_subscripts(parts, 1) AS number, unnest(parts) AS line
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), windows AS (
    SELECT doc_id, number AS first, lead(number, 2) OVER text_order AS last,
        [content, lead(content) OVER text_order, lead(content, 2) OVER text_order] AS contents
    FROM (SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content FROM lines)
    WHERE content <> '' WINDOW text_order AS (PARTITION BY doc_id ORDER BY number)
), covered AS (
    SELECT DISTINCT doc_id, unnest(generate_series(first, last)) AS number, true AS gone
    FROM (FROM windows WHERE last > 0 QUALIFY row_number() OVER (PARTITION BY contents ORDER BY doc_id, first) > 1)
), marked AS (
    SELECT *, lag(gone) OVER (PARTITION BY doc_id ORDER BY number) AS follows_gone
    FROM lines LEFT JOIN covered USING (doc_id, number)
)
SELECT doc_id, count(*) AS n_lines, count(gone) AS n_removed_lines,
    count(gone) FILTER (follows_gone IS NULL) AS n_spans,
    coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (gone IS NULL), '') AS text
FROM marked GROUP BY doc_id
"""
