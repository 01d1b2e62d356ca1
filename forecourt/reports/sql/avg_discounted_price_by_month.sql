SELECT month(sale_date)::INT AS month, 2022 AS year, $mean_discounted AS price_avg
FROM (SELECT *, $discounted AS discounted FROM car_sales)
WHERE year(sale_date) = 2022
GROUP BY ALL ORDER BY ALL
