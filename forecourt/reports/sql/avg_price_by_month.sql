SELECT month(sale_date)::INT AS month, 2022 AS year, $mean_price AS price_avg
FROM car_sales
WHERE year(sale_date) = 2022
GROUP BY ALL ORDER BY ALL
