"""DuckDB reference SQL for corpus queries, run against a view named ``documents``."""

TEXTS_WITHOUT_BOILERPLATE = r"""
WITH split AS (
    SELECT doc_id, source, string_split(text, chr(10)) AS lines FROM documents
), numbered AS (
    SELECT doc_id, source, unnest(lines) AS line, generate_subscripts(lines, 1) AS number FROM split
), lines AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content
    FROM numbered
), boilerplate AS (
    SELECT content, min(first_id) AS first_id
    FROM (SELECT content, min(doc_id) AS first_id FROM lines GROUP BY content, source)
    WHERE content <> '' GROUP BY content HAVING count(*) >= 5
), cleaned AS (
    SELECT doc_id, count(first_id) AS n_removed_lines,
        coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (first_id IS NULL), '') AS text
    FROM lines LEFT JOIN boilerplate ON lines.content = boilerplate.content AND doc_id <> first_id
    GROUP BY doc_id
)
SELECT doc_id, source, cleaned.text, coalesce(n_removed_lines, 0) AS n_removed_lines
FROM documents LEFT JOIN cleaned USING (doc_id)
"""
