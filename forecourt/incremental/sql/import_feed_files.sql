WITH split AS (
    SELECT list_transform(
               regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
               lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"')
                   ELSE nullif(f, '') END
           ) AS f
    FROM feed_lines
    WHERE regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){9}')
),
records AS (
    SELECT DISTINCT TRY_CAST(f[1] AS BIGINT) AS id, f[2] AS auto, f[3] AS gasoline_consumption,
           TRY_CAST(f[4] AS DOUBLE) AS price, f[5] AS date, f[6] AS person_name, f[7] AS phone,
           f[8] AS discount, f[9] AS brand_origin
    FROM split
    WHERE regexp_full_match(f[1], ' *[+-]?[0-9]+ *') AND id IS NOT NULL
      AND (f[4] IS NULL OR isfinite(price)
           AND regexp_full_match(f[4], ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *'))
)
FROM records QUALIFY count(*) OVER (PARTITION BY id) = 1
