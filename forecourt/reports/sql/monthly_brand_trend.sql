WITH $sold,
months AS (
    SELECT brand_name, date_trunc('month', sale_date)::DATE AS sale_month, count(*) AS sale_count,
           $mean_price AS price_avg, sum(price) AS revenue
    FROM sold WHERE price IS NOT NULL AND sale_date IS NOT NULL GROUP BY ALL
)
SELECT m.brand_name, m.sale_month, m.sale_count, m.price_avg,
       p.price_avg AS prev_month_avg, y.price_avg AS prev_year_avg,
       sum(m.revenue) OVER (PARTITION BY m.brand_name, year(m.sale_month) ORDER BY m.sale_month)
           AS revenue_ytd
FROM months m
LEFT JOIN months p ON p.brand_name IS NOT DISTINCT FROM m.brand_name
                  AND p.sale_month = m.sale_month - INTERVAL 1 MONTH
LEFT JOIN months y ON y.brand_name IS NOT DISTINCT FROM m.brand_name
                  AND y.sale_month = m.sale_month - INTERVAL 1 YEAR
