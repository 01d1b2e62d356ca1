WITH $sold
SELECT brand_name, year, $mean_price AS price_avg FROM sold GROUP BY ALL ORDER BY ALL
