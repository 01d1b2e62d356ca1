WITH priced AS (
    SELECT DISTINCT sale_id, model_id, year(sale_date)::INT AS year, price
    FROM car_sales WHERE price > 0
),
medians AS (
    SELECT model_id, year, list(price ORDER BY price)[(count(*) + 1) // 2] AS median_price
    FROM priced GROUP BY ALL HAVING count(*) >= 5
)
FROM priced JOIN medians USING (model_id, year)
WHERE price > 3 * median_price OR 3 * price < median_price
