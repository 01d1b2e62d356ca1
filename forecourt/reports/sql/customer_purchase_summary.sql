WITH gaps AS (
    SELECT *, sale_date - lag(sale_date) OVER (PARTITION BY customer_id ORDER BY sale_date) AS gap
    FROM (SELECT DISTINCT * FROM car_sales)
)
SELECT customer_id, count(sale_id) AS sale_count, count(DISTINCT model_id) AS model_count,
       coalesce(sum(price), 0) AS total_spent, min(sale_date) AS first_date,
       max(sale_date) AS last_date, max(gap)::INT AS longest_gap_days
FROM car_customers LEFT JOIN gaps USING (customer_id)
GROUP BY customer_id
