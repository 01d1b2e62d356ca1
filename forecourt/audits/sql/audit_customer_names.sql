WITH $broken_checks
SELECT customer_id, rule_name, first_name, last_name
FROM broken_checks JOIN car_customers ON table_name = 'car_customers' AND customer_id = row_id
