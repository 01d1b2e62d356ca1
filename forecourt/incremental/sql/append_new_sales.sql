WITH $latest,
feed AS (FROM latest),
$parsed,
keyed AS (
    SELECT min(model_id) AS model_id, min(customer_id) AS customer_id, min(color_id) AS color_id,
           price, discount, sale_date
    FROM parsed p
    JOIN car_brands USING (brand_name)
    JOIN car_models m USING (brand_id, model_name)
    JOIN car_colors USING (color_name)
    JOIN car_customers USING (phone)
    WHERE is_purchase AND m.gasoline_consumption IS NOT DISTINCT FROM p.gasoline_consumption
      AND (price > 0 AND discount BETWEEN 0 AND 100 AND sale_date <= DATE '2025-12-31') IS NOT FALSE
    GROUP BY id, price, discount, sale_date
)
SELECT (SELECT greatest(max(sale_id), 0) FROM car_sales)
           + row_number()
               OVER (ORDER BY sale_date, model_id, customer_id, color_id, price, discount)
           AS sale_id,
       *
FROM (FROM keyed EXCEPT SELECT * EXCLUDE (sale_id) FROM car_sales)
