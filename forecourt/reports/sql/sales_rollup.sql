WITH $sold
SELECT depth::INT AS depth,
       CASE WHEN depth >= 1 THEN origin_country END AS origin_country,
       CASE WHEN depth >= 2 THEN brand_name END AS brand_name,
       CASE WHEN depth >= 3 THEN model_name END AS model_name,
       count(*) AS sale_count, count(DISTINCT customer_id) AS buyer_count,
       sum(price) AS revenue, $mean_price AS price_avg
FROM (SELECT *, unnest([0, 1, 2, 3]) AS depth FROM sold)
GROUP BY 1, 2, 3, 4
