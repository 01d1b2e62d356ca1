WITH feed AS (FROM feed_staging UNION ALL BY NAME SELECT DISTINCT * FROM feed_arrivals),
$parsed,
variants AS (
    SELECT 'brand' AS kind, brand_name, origin_country FROM parsed WHERE brand_name IS NOT NULL
    UNION ALL BY NAME
    SELECT 'model' AS kind, brand_name, model_name, gasoline_consumption
    FROM parsed WHERE model_name IS NOT NULL AND NOT bad_consumption
    UNION ALL BY NAME
    SELECT 'customer' AS kind, phone, first_name, last_name FROM parsed WHERE phone IS NOT NULL
)
FROM (SELECT kind, brand_name, model_name, phone, origin_country, gasoline_consumption,
             first_name, last_name, count(*) AS row_count
      FROM variants GROUP BY ALL)
QUALIFY count(*) OVER (PARTITION BY kind, brand_name, model_name, phone) > 1
