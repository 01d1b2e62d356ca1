WITH $sold,
shades AS (
    SELECT year, model_id, color_name AS top_color
    FROM sold JOIN car_colors USING (color_id)
    WHERE color_name IS NOT NULL
    GROUP BY year, model_id, color_name
    QUALIFY row_number() OVER (PARTITION BY year, model_id ORDER BY count(*) DESC, color_name) = 1
),
ranked AS (
    SELECT year,
           row_number() OVER (PARTITION BY year ORDER BY count(*) DESC, model_id)::INT AS place,
           model_id, brand_name, model_name, count(*) AS sale_count
    FROM sold WHERE year IS NOT NULL
    GROUP BY year, model_id, brand_name, model_name
)
FROM ranked LEFT JOIN shades USING (year, model_id) WHERE place <= 10
