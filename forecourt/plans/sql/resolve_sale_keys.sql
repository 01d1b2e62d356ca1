WITH feed AS (FROM feed_staging),
$parsed,
found AS (
    SELECT
        id,
        (SELECT min(model_id) FROM car_models m JOIN car_brands b USING (brand_id)
         WHERE b.brand_name = p.brand_name AND m.model_name = p.model_name AND NOT p.bad_consumption
           AND m.gasoline_consumption IS NOT DISTINCT FROM p.gasoline_consumption) AS model_id,
        (SELECT min(color_id) FROM car_colors c WHERE c.color_name = p.color_name) AS color_id,
        (SELECT min(customer_id) FROM car_customers c WHERE c.phone = p.phone) AS customer_id
    FROM parsed p
)
SELECT *, model_id IS NOT NULL AND color_id IS NOT NULL AND customer_id IS NOT NULL AS matched
FROM found
