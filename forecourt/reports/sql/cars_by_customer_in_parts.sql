WITH bought AS (
    SELECT customer_id, concat_ws(' ', first_name, last_name) AS person,
           brand_name || ' ' || model_name AS car
    FROM car_sales
    JOIN car_customers USING (customer_id)
    JOIN car_models USING (model_id)
    JOIN car_brands USING (brand_id)
),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY car NULLS LAST) AS place
    FROM bought
)
SELECT customer_id, person, if(car IS NULL, 1, (place + 999) // 1000) AS part,
       string_agg(car, ', ' ORDER BY car) AS cars, count(car) AS car_count
FROM placed GROUP BY ALL
