WITH feed AS (FROM feed_staging),
$parsed,
kept AS (
    SELECT *, CASE WHEN is_purchase THEN min(id) OVER (PARTITION BY is_purchase, $purchase) END
                  AS kept_id
    FROM parsed
)
SELECT id,
       CASE WHEN brand_name IS NULL THEN 'no_brand' WHEN model_name IS NULL THEN 'no_model'
            WHEN color_name IS NULL THEN 'no_color' WHEN phone IS NULL THEN 'no_phone'
            WHEN malformed THEN 'malformed' WHEN kept_id < id THEN 'duplicate' ELSE 'loaded'
       END AS outcome,
       kept_id
FROM kept
