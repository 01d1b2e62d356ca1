SELECT year(sale_date)::INT AS year, count(*) AS sale_count, sum(price) AS revenue,
       min(sale_date) AS first_date, max(sale_date) AS last_date
FROM (SELECT DISTINCT * FROM car_sales) GROUP BY ALL
