-- The primary key of every stored row.
stored_keys AS (
    SELECT 'car_brands' AS table_name, brand_id AS key_value FROM car_brands
    UNION ALL SELECT 'car_models', model_id FROM car_models
    UNION ALL SELECT 'car_colors', color_id FROM car_colors
    UNION ALL SELECT 'car_customers', customer_id FROM car_customers
    UNION ALL SELECT 'car_sales', sale_id FROM car_sales
)
