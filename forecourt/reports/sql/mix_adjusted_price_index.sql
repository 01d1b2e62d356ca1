WITH RECURSIVE points AS (
    SELECT model_id, date_trunc('month', sale_date)::DATE AS sale_month, ln(price::DOUBLE) AS y
    FROM (SELECT DISTINCT * FROM car_sales)
    WHERE model_id IS NOT NULL AND price > 0 AND sale_date <= DATE '2025-12-31'
),
effects AS (
    SELECT 0 AS sweep, sale_month, count(*) AS sale_count, 0::DOUBLE AS effect
    FROM points GROUP BY sale_month
    UNION ALL
    SELECT sweep + 1, sale_month, count(*), avg(y - model_effect)
    FROM (SELECT *, avg(y - effect) OVER (PARTITION BY model_id) AS model_effect
          FROM points JOIN effects USING (sale_month) WHERE sweep < 10)
    GROUP BY sweep, sale_month
)
SELECT sale_month, sale_count,
       100 * exp(effect - first(effect) OVER (ORDER BY sale_month)) AS price_index
FROM effects WHERE sweep = 10
