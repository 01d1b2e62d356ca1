-- The five tables that `feed` gives under the one row of `options`.
$parsed,
brands AS (
    SELECT row_number() OVER (ORDER BY brand_name, origin_country) AS brand_id,
           brand_name, origin_country
    FROM parsed
    WHERE brand_name IS NOT NULL
      AND (origin_country IS NOT NULL OR NOT (SELECT require_origin FROM options))
    GROUP BY brand_name, origin_country
),
branded AS (
    SELECT * FROM parsed
    JOIN (SELECT brand_name, min(brand_id) AS brand_id FROM brands GROUP BY ALL) USING (brand_name)
),
models AS (
    SELECT row_number() OVER (ORDER BY brand_name, model_name, gasoline_consumption) AS model_id,
           model_name, brand_id, brand_name, gasoline_consumption
    FROM branded
    WHERE model_name IS NOT NULL AND NOT bad_consumption
    GROUP BY model_name, brand_id, brand_name, gasoline_consumption
),
colors AS (
    SELECT row_number() OVER (ORDER BY color_name) AS color_id, color_name
    FROM parsed WHERE color_name IS NOT NULL GROUP BY color_name
),
customers AS (
    SELECT row_number() OVER (ORDER BY phone, first_name, last_name) AS customer_id,
           first_name, last_name, phone
    FROM parsed WHERE phone IS NOT NULL GROUP BY first_name, last_name, phone
),
sales AS (
    SELECT row_number() OVER (ORDER BY sale_date, model_id, customer_id, color_id, price, discount)
               AS sale_id,
           model_id, customer_id, color_id, p.*
    FROM purchases p
    JOIN models m ON (m.brand_name, m.model_name, m.gasoline_consumption)
        IS NOT DISTINCT FROM (p.brand_name, p.model_name, p.gasoline_consumption)
    JOIN colors USING (color_name)
    JOIN (SELECT phone, min(customer_id) AS customer_id FROM customers GROUP BY ALL) USING (phone)
)
