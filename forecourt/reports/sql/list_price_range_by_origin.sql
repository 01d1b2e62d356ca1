WITH $sold
SELECT origin_country AS brand_origin, max($list_price) AS price_max, min($list_price) AS price_min
FROM sold GROUP BY ALL ORDER BY ALL
