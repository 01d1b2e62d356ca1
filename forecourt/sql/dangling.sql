-- Each stored reference that its parent table lacks.
dangling AS (
    SELECT 'car_models' AS table_name, model_id AS row_id, 'brand_id' AS column_name,
           brand_id AS missing_id
    FROM car_models ANTI JOIN car_brands USING (brand_id) WHERE brand_id IS NOT NULL
    UNION ALL SELECT 'car_sales', sale_id, 'model_id', model_id
    FROM car_sales ANTI JOIN car_models USING (model_id) WHERE model_id IS NOT NULL
    UNION ALL SELECT 'car_sales', sale_id, 'customer_id', customer_id
    FROM car_sales ANTI JOIN car_customers USING (customer_id) WHERE customer_id IS NOT NULL
    UNION ALL SELECT 'car_sales', sale_id, 'color_id', color_id
    FROM car_sales ANTI JOIN car_colors USING (color_id) WHERE color_id IS NOT NULL
)
