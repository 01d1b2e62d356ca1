WITH $missing_values,
$long_values,
$broken_checks,
faults AS (
    SELECT table_name, row_id FROM broken_checks WHERE rule_name <> 'chk_origin_country_not_empty'
    UNION SELECT table_name, row_id FROM missing_values
    UNION SELECT table_name, row_id FROM long_values
),
brands AS (
    SELECT brand_id, min(brand_id) OVER (PARTITION BY brand_name) AS kept_id
    FROM car_brands ANTI JOIN faults ON table_name = 'car_brands' AND row_id = brand_id
),
models AS (
    SELECT model_id, min(model_id) OVER (PARTITION BY brands.kept_id, model_name) AS kept_id
    FROM car_models JOIN brands USING (brand_id)
    ANTI JOIN faults ON table_name = 'car_models' AND row_id = model_id
),
colors AS (
    SELECT color_id, min(color_id) OVER (PARTITION BY color_name) AS kept_id
    FROM car_colors ANTI JOIN faults ON table_name = 'car_colors' AND row_id = color_id
),
customers AS (
    SELECT customer_id,
           if(phone IS NULL, customer_id, min(customer_id) OVER (PARTITION BY phone)) AS kept_id
    FROM car_customers ANTI JOIN faults ON table_name = 'car_customers' AND row_id = customer_id
),
sales AS (
    SELECT DISTINCT sale_id, min(sale_id) OVER (
        PARTITION BY m.kept_id, b.kept_id, c.kept_id, price, discount, sale_date) AS kept_id
    FROM car_sales
    LEFT JOIN models m USING (model_id)
    LEFT JOIN customers b USING (customer_id)
    LEFT JOIN colors c USING (color_id)
    ANTI JOIN faults ON table_name = 'car_sales' AND row_id = sale_id
    WHERE (model_id IS NULL) = (m.kept_id IS NULL) AND (customer_id IS NULL) = (b.kept_id IS NULL)
      AND (color_id IS NULL) = (c.kept_id IS NULL)
),
fates(table_name, row_id, kept_id) AS (
    SELECT 'car_brands', brand_id, kept_id FROM car_brands LEFT JOIN brands USING (brand_id)
    UNION SELECT 'car_models', model_id, kept_id FROM car_models LEFT JOIN models USING (model_id)
    UNION SELECT 'car_colors', color_id, kept_id FROM car_colors LEFT JOIN colors USING (color_id)
    UNION SELECT 'car_customers', customer_id, kept_id
    FROM car_customers LEFT JOIN customers USING (customer_id)
    UNION SELECT 'car_sales', sale_id, kept_id FROM car_sales LEFT JOIN sales USING (sale_id)
)
SELECT table_name, row_id,
       CASE WHEN kept_id IS NULL THEN 'quarantined' WHEN kept_id = row_id THEN 'kept'
            ELSE 'merged' END AS outcome,
       kept_id
FROM fates
