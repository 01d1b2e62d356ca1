$checked,
facts AS (
    SELECT sales.*, origin_country, year(sale_date)::INT AS year, $discounted AS discounted
    FROM sales JOIN brands USING (brand_name)
),
pack AS (
    SELECT 1 AS report,
           (20000 * (count(*) - count(gasoline_consumption)) + count(*))
               // nullif(2 * count(*), 0) * 0.01 AS amount
    FROM models
    UNION ALL BY NAME
    SELECT 2 AS report, brand_name AS label, year,
           if((SELECT discount_again FROM options), $mean_discounted, $mean_price) AS amount
    FROM facts GROUP BY brand_name, year
    UNION ALL BY NAME
    SELECT 3 AS report, year, month(sale_date)::INT AS month,
           if((SELECT discount_again FROM options), $mean_discounted, $mean_price) AS amount
    FROM facts WHERE year = 2022 GROUP BY year, month
    UNION ALL BY NAME
    SELECT 4 AS report, any_value(first_name || ' ' || last_name) AS label, count(*) AS amount,
           array_to_string(list_sort(list(brand_name || ' ' || model_name)), ', ') AS cars
    FROM facts JOIN customers USING (customer_id) GROUP BY customer_id
    UNION ALL BY NAME
    SELECT 5 AS report, origin_country AS label,
           max($list_price) AS amount, min($list_price) AS amount_min
    FROM facts GROUP BY origin_country
    UNION ALL BY NAME
    SELECT 6 AS report, count(*) AS amount FROM customers WHERE starts_with(phone, '+1')
    UNION ALL BY NAME
    SELECT 0 AS report
)
SELECT report, label, year, month, amount::DECIMAL(38, 2) AS amount, amount_min, cars
FROM pack
WHERE (report = 0) = EXISTS (FROM faults)
