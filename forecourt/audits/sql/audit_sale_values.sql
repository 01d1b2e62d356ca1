WITH $broken_checks
SELECT DISTINCT sale_id, rule_name, price, discount, sale_date
FROM broken_checks JOIN car_sales ON table_name = 'car_sales' AND sale_id = row_id
