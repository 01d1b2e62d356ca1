WITH feed AS (FROM feed_arrivals),
$parsed,
buyers AS (
    SELECT first_name, last_name, phone FROM parsed
    WHERE length(phone) <= 25
      AND length(first_name) BETWEEN 1 AND 50 AND length(last_name) BETWEEN 1 AND 50
    QUALIFY row_number() OVER (PARTITION BY phone ORDER BY sent_at DESC, arrival_id DESC) = 1
)
SELECT customer_id, customer_id AS stored_id,
       coalesce(b.first_name, c.first_name) AS first_name,
       coalesce(b.last_name, c.last_name) AS last_name, c.phone,
       CASE WHEN b.phone IS NOT NULL
                 AND (b.first_name, b.last_name) IS DISTINCT FROM (c.first_name, c.last_name)
            THEN 'updated' ELSE 'kept' END AS outcome
FROM car_customers c LEFT JOIN buyers b ON b.phone = c.phone
UNION ALL
SELECT (SELECT greatest(max(customer_id), 0) FROM car_customers)
    + row_number() OVER (ORDER BY phone),
       NULL, first_name, last_name, phone, 'inserted'
FROM buyers ANTI JOIN car_customers USING (phone)
