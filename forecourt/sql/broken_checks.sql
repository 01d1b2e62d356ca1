-- Each stored row with each check that it breaks.
broken_checks AS (
    SELECT 'car_brands' AS table_name, brand_id AS row_id, 'chk_brand_name_not_empty' AS rule_name
    FROM car_brands WHERE regexp_full_match(brand_name, ' *')
    UNION ALL SELECT 'car_brands', brand_id, 'chk_origin_country_not_empty'
    FROM car_brands WHERE regexp_full_match(origin_country, ' *')
    UNION ALL SELECT 'car_models', model_id, 'chk_model_name_not_empty'
    FROM car_models WHERE regexp_full_match(model_name, ' *')
    UNION ALL SELECT 'car_models', model_id, 'chk_gasoline_positive'
    FROM car_models WHERE gasoline_consumption <= 0
    UNION ALL SELECT 'car_colors', color_id, 'chk_color_name_trim'
    FROM car_colors WHERE color_name = '' OR color_name LIKE ' %' OR color_name LIKE '% '
    UNION ALL SELECT 'car_customers', customer_id, 'chk_name_present'
    FROM car_customers WHERE coalesce(first_name, last_name) IS NULL
    UNION ALL SELECT 'car_customers', customer_id, 'chk_names_not_empty'
    FROM car_customers WHERE '' IN (trim(first_name, ' '), trim(last_name, ' '))
    UNION ALL SELECT 'car_sales', sale_id, 'chk_price_positive' FROM car_sales WHERE price <= 0
    UNION ALL SELECT 'car_sales', sale_id, 'chk_discount_range'
    FROM car_sales WHERE discount < 0 OR discount > 100 OR isnan(discount)
    UNION ALL SELECT 'car_sales', sale_id, 'chk_sale_date_not_future'
    FROM car_sales WHERE sale_date > DATE '2025-12-31'
)
