WITH feed AS (FROM feed_staging),
$parsed
SELECT brand_name, year(sale_date)::INT AS year, $mean_price AS price_avg
FROM purchases GROUP BY ALL ORDER BY ALL
