WITH $latest,
feed AS (SELECT DISTINCT * FROM feed_arrivals WHERE id IS NOT NULL),
$parsed,
$sound,
models AS (
    SELECT brand_name, model_name, min(model_id) AS model_id
    FROM car_models JOIN car_brands USING (brand_id) GROUP BY ALL
),
colors AS (SELECT color_name, min(color_id) AS color_id FROM car_colors GROUP BY ALL),
customers AS (SELECT phone, min(customer_id) AS customer_id FROM car_customers GROUP BY ALL),
-- Added rows have no id here, so no stored sale can equal a sale that refers to one.
new_sales AS (
    SELECT DISTINCT brand_name, model_name, color_name, phone, price, discount, sale_date
    FROM sound p
    SEMI JOIN latest USING (arrival_id)
    LEFT JOIN models m USING (brand_name, model_name)
    LEFT JOIN colors c USING (color_name)
    LEFT JOIN customers b USING (phone)
    WHERE NOT EXISTS (
        FROM car_sales s
        WHERE s.model_id = m.model_id AND s.color_id = c.color_id AND s.customer_id = b.customer_id
          AND (s.price, s.discount, s.sale_date)
              IS NOT DISTINCT FROM (p.price, p.discount, p.sale_date))
)
SELECT 'brands' AS table_name, (SELECT count(*) FROM car_brands) AS rows_before,
       count(DISTINCT brand_name) AS rows_added
FROM sound ANTI JOIN car_brands USING (brand_name)
UNION ALL
SELECT 'models', (SELECT count(*) FROM car_models), count(DISTINCT (brand_name, model_name))
FROM sound ANTI JOIN models USING (brand_name, model_name)
UNION ALL SELECT 'colors', (SELECT count(*) FROM car_colors), count(DISTINCT color_name)
FROM sound ANTI JOIN colors USING (color_name)
UNION ALL SELECT 'customers', (SELECT count(*) FROM car_customers), count(DISTINCT phone)
FROM sound ANTI JOIN customers USING (phone)
UNION ALL SELECT 'sales', (SELECT count(*) FROM car_sales), count(*) FROM new_sales
