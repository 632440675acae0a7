"""DuckDB reference queries for testing the corpus queries that can be expressed in SQL."""

BOILERPLATE_FREE_TEXT = """
    WITH lines AS (
        SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS trimmed FROM (
            SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS position
            FROM (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents)
        )
    ),
    sites AS (SELECT source, count(*) AS site_pages FROM documents GROUP BY ALL),
    judged AS (
        SELECT doc_id, position, line, count(DISTINCT doc_id) OVER (PARTITION BY lines.source, trimmed) AS pages,
            trimmed <> '' AND pages >= 3 AND pages / site_pages > 0.02 AS is_boilerplate
        FROM lines JOIN sites ON lines.source IS NOT DISTINCT FROM sites.source
    ),
    rewritten AS (
        SELECT doc_id, count(*) FILTER (WHERE is_boilerplate) AS dropped,
            coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (WHERE NOT is_boilerplate), '') AS kept
        FROM judged GROUP BY ALL
    )
    SELECT doc_id, source, kept AS text, length(kept) AS n_chars, coalesce(dropped, 0)::INT AS lines_dropped
    FROM documents LEFT JOIN rewritten USING (doc_id)
"""
