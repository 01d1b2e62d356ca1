WITH feed AS (FROM feed_arrivals),
$parsed
SELECT phone, p.first_name, p.last_name, min(customer_id) AS customer_id
FROM parsed p JOIN car_customers c USING (phone)
GROUP BY phone, p.first_name, p.last_name
HAVING bool_and((p.first_name, p.last_name) IS DISTINCT FROM (c.first_name, c.last_name))
