WITH cells AS (
    FROM (SELECT 'feed_staging' AS table_name, * FROM feed_staging
          UNION ALL BY NAME SELECT 'feed_arrivals' AS table_name, * FROM feed_arrivals)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN
        (auto, gasoline_consumption, date, person_name, phone, discount, brand_origin))
),
listed AS (
    SELECT table_name, unnest(['auto', 'gasoline_consumption', 'date', 'person_name', 'phone',
                               'discount', 'brand_origin']) AS column_name
    FROM unnest(['feed_staging', 'feed_arrivals']) t(table_name)
)
SELECT table_name, column_name,
       count(cells.column_name) AS row_count,
       row_count - count(value) AS null_count,
       count(*) FILTER (trim(value, ' ') = '') AS blank_count,
       count(*) FILTER (lower(trim(value, ' ')) = 'null') AS null_text_count,
       count(*) FILTER (trim(value, ' ') NOT IN ('', value)) AS padded_count,
       count(DISTINCT value) AS distinct_count,
       max(length(value))::INT AS max_length
FROM listed LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name
