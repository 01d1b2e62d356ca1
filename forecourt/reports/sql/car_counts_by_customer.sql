WITH $sold
SELECT customer_id, concat_ws(' ', first_name, last_name) AS person,
       brand_name || ' ' || model_name AS car, count(*) AS car_count
FROM sold JOIN car_customers USING (customer_id)
WHERE car IS NOT NULL
GROUP BY ALL
