WITH $sold
SELECT brand_name, year, $mean_discounted AS price_avg
FROM (SELECT *, $discounted AS discounted FROM sold)
GROUP BY ALL ORDER BY ALL
