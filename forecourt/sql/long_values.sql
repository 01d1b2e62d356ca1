-- The stored texts that exceed their limit.
long_values AS (
    SELECT table_name, column_name, row_id, length(rtrim(value, ' '))::INT AS actual_length,
           max_length
    FROM (SELECT 'car_brands', 'brand_name', brand_id, brand_name, 30 FROM car_brands
          UNION ALL SELECT 'car_brands', 'origin_country', brand_id, origin_country, 50
              FROM car_brands
          UNION ALL SELECT 'car_models', 'model_name', model_id, model_name, 50 FROM car_models
          UNION ALL SELECT 'car_colors', 'color_name', color_id, color_name, 20 FROM car_colors
          UNION ALL SELECT 'car_customers', 'first_name', customer_id, first_name, 50
              FROM car_customers
          UNION ALL SELECT 'car_customers', 'last_name', customer_id, last_name, 50
              FROM car_customers
          UNION ALL SELECT 'car_customers', 'phone', customer_id, phone, 25 FROM car_customers
         ) t(table_name, column_name, row_id, value, max_length)
    WHERE actual_length > max_length
)
