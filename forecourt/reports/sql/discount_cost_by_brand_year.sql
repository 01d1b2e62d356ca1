WITH $sold
SELECT brand_name, year, count(*) AS sale_count, count(*) FILTER (discount > 0) AS discounted_count,
       sum(price) AS revenue, sum($list_price) AS list_revenue,
       list_revenue - revenue AS discount_cost
FROM sold
WHERE price > 0 AND discount >= 0 AND discount < 100
GROUP BY brand_name, year
