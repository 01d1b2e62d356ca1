WITH $stored_keys
SELECT table_name, key_value AS row_id FROM stored_keys WHERE table_name <> 'car_sales'
EXCEPT SELECT 'car_models', model_id FROM car_sales
EXCEPT SELECT 'car_colors', color_id FROM car_sales
EXCEPT SELECT 'car_customers', customer_id FROM car_sales
EXCEPT SELECT 'car_brands', brand_id FROM car_sales JOIN car_models USING (model_id)
