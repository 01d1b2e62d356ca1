WITH feed AS (FROM feed_staging),
$parsed,
facts AS (
    SELECT *, $discounted AS discounted,
           EXISTS (FROM parsed r WHERE r.brand_name = p.brand_name AND origin_country IS NOT NULL)
               AS origin_known
    FROM purchases p
)
SELECT brand_name, year(sale_date)::INT AS year, count(*) AS sale_count, origin_known,
       $mean_price AS price_avg,
       CASE WHEN origin_known THEN $mean_discounted END AS old_price_avg,
       price_avg - old_price_avg AS gap
FROM facts GROUP BY brand_name, year, origin_known
