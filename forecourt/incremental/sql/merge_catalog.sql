WITH feed AS (FROM feed_staging),
$parsed,
added AS (
    SELECT 'car_brands' AS table_name,
           (SELECT max(brand_id) FROM (FROM car_brands UNION ALL BY NAME FROM car_models))
               AS last_id,
           brand_name, first(origin_country ORDER BY id) AS origin_country
    FROM parsed ANTI JOIN car_brands USING (brand_name)
    WHERE brand_name IS NOT NULL GROUP BY brand_name
    UNION ALL BY NAME
    SELECT 'car_models' AS table_name, (SELECT max(model_id) FROM car_models) AS last_id,
           brand_name, model_name, first(gasoline_consumption ORDER BY id) AS gasoline_consumption
    FROM parsed
    ANTI JOIN (FROM car_models JOIN car_brands USING (brand_id)) USING (brand_name, model_name)
    WHERE model_name IS NOT NULL AND NOT bad_consumption GROUP BY brand_name, model_name
    UNION ALL BY NAME
    SELECT DISTINCT 'car_colors' AS table_name, (SELECT max(color_id) FROM car_colors) AS last_id,
           color_name
    FROM parsed ANTI JOIN car_colors USING (color_name) WHERE color_name IS NOT NULL
)
SELECT table_name,
       greatest(last_id, 0)
           + row_number() OVER (PARTITION BY table_name ORDER BY brand_name, model_name, color_name)
           AS new_id,
       brand_name, model_name, color_name, origin_country, gasoline_consumption
FROM added
