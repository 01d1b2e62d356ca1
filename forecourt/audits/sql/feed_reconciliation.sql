WITH feed AS (FROM feed_staging),
$parsed,
marked AS (
    SELECT *, is_purchase AND row_number() OVER (PARTITION BY is_purchase, $purchase) = 1 AS loaded
    FROM parsed
)
SELECT date_trunc('month', sale_date)::DATE AS sale_month,
       count(*) AS raw_rows,
       count(*) FILTER (NOT complete) AS incomplete_rows,
       count(*) FILTER (complete AND malformed) AS malformed_rows,
       count(*) FILTER (is_purchase AND NOT loaded) AS duplicate_rows,
       count(*) FILTER (loaded) AS loaded_sales,
       coalesce(sum(price), 0) AS raw_amount,
       coalesce(sum(price) FILTER (loaded), 0) AS loaded_amount
FROM marked GROUP BY ALL
