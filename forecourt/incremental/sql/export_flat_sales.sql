SELECT DISTINCT sale_id, brand_name || ' ' || model_name || ', ' || color_name AS auto,
       gasoline_consumption, price, sale_date,
       CASE WHEN coalesce(first_name, last_name) IS NOT NULL
            THEN concat_ws(' ', first_name, last_name) END AS person_name,
       phone, discount, origin_country AS brand_origin
FROM car_sales
LEFT JOIN car_models USING (model_id)
LEFT JOIN car_brands USING (brand_id)
LEFT JOIN car_colors USING (color_id)
LEFT JOIN car_customers USING (customer_id)
