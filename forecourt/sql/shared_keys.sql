-- The stored dimension rows whose unique key another row has too.
shared_keys AS (
    SELECT table_name, row_id, key_text,
           min(row_id) OVER same AS first_id, count(*) OVER same AS row_count
    FROM (SELECT 'car_brands' AS table_name, brand_id AS row_id, brand_name AS key_text, 0 AS scope
          FROM car_brands
          UNION ALL SELECT 'car_models', model_id, model_name, brand_id FROM car_models
          UNION ALL SELECT 'car_colors', color_id, color_name, 0 FROM car_colors
          UNION ALL SELECT 'car_customers', customer_id, phone, 0 FROM car_customers)
    WHERE key_text IS NOT NULL AND scope IS NOT NULL
    WINDOW same AS (PARTITION BY table_name, key_text, scope)
    QUALIFY row_count > 1
)
