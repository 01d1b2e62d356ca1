WITH $sold,
moves AS (
    SELECT customer_id, brand_name AS to_brand,
           lag(brand_name) OVER (PARTITION BY customer_id ORDER BY sale_date, sale_id) AS from_brand
    FROM (SELECT DISTINCT * FROM sold)
    WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL AND brand_name IS NOT NULL
)
SELECT from_brand, to_brand, count(*) AS move_count, count(DISTINCT customer_id) AS buyer_count,
       ((20000 * count(*) + leaving) // (2 * leaving) * 0.01)::DECIMAL(5, 2) AS share_pct
FROM (SELECT *, count(*) OVER (PARTITION BY from_brand) AS leaving FROM moves)
WHERE from_brand IS NOT NULL
GROUP BY from_brand, to_brand, leaving
