WITH $sold
SELECT customer_id, concat_ws(' ', first_name, last_name) AS person,
       string_agg(car, ', ' ORDER BY car) AS cars, count(car) AS car_count
FROM (SELECT customer_id, brand_name || ' ' || model_name AS car FROM sold)
JOIN car_customers USING (customer_id)
GROUP BY ALL ORDER BY person, customer_id
