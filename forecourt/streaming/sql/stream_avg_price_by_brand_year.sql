WITH $latest,
feed AS (FROM latest),
$parsed
SELECT brand_name, year(sale_date)::INT AS year, count(*) AS sale_count, $mean_price AS price_avg
FROM purchases GROUP BY ALL
