WITH RECURSIVE feed AS (FROM (FROM feed_staging UNION ALL BY NAME FROM feed_arrivals)),
$parsed,
links AS (
    SELECT DISTINCT a.phone, b.phone AS other
    FROM parsed a JOIN parsed b USING (id, first_name, last_name)
    WHERE a.phone <> b.phone AND first_name <> '' AND last_name <> ''
),
reached AS (
    SELECT phone, other FROM links
    UNION
    SELECT r.phone, l.other FROM reached r JOIN links l ON l.phone = r.other
)
SELECT phone, min(other) AS group_phone, count(*) AS group_size FROM reached GROUP BY phone
