WITH split AS (SELECT doc_id, source, string_split(text, chr(10)) AS lines FROM documents),
numbered AS (
    SELECT doc_id, source, unnest(lines) AS line, generate_subscripts(lines, 1) AS number FROM split
),
lines AS (SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS content FROM numbered),
totals AS (SELECT source, count(*) AS total FROM documents GROUP BY source),
judged AS (
    SELECT l.*, total, count(DISTINCT doc_id) OVER (PARTITION BY l.source, content) AS pages,
           content <> '' AND pages >= 3 AND pages / total > 0.05 AS dropped
    FROM lines l JOIN totals t ON l.source IS NOT DISTINCT FROM t.source
)
SELECT doc_id, d.source,
       CASE WHEN count(line) > 0 THEN
           coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT dropped), '')
       END AS text,
       count(*) FILTER (dropped)::INT AS lines_dropped
FROM documents d LEFT JOIN judged USING (doc_id)
GROUP BY doc_id, d.source
