-- The stored nulls in columns that must be filled.
missing_values AS (
    SELECT 'car_brands' AS table_name, 'brand_name' AS column_name, brand_id AS row_id
    FROM car_brands WHERE brand_name IS NULL
    UNION ALL SELECT 'car_models', 'model_name', model_id FROM car_models WHERE model_name IS NULL
    UNION ALL SELECT 'car_models', 'brand_id', model_id FROM car_models WHERE brand_id IS NULL
    UNION ALL SELECT 'car_colors', 'color_name', color_id FROM car_colors WHERE color_name IS NULL
)
