"""DuckDB equivalents of the corpus queries that can be expressed entirely in SQL."""

TEXTS_WITHOUT_BOILERPLATE = """
WITH split AS (
    SELECT doc_id, source, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents
), lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS trimmed
    FROM (
        SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
        FROM split
    )
), spread AS (
    SELECT trimmed, trimmed <> '' AND count(DISTINCT source) >= 10 AS is_boilerplate
    FROM lines GROUP BY trimmed
)
SELECT
    doc_id,
    coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT is_boilerplate), '') AS text,
    count(*) FILTER (is_boilerplate) AS n_removed_lines
FROM lines JOIN spread USING (trimmed)
GROUP BY doc_id
"""
