WITH dialled AS (
    SELECT customer_id,
           nullif(ltrim(regexp_replace(split_part(phone, 'x', 1), '[^0-9]', '', 'g'), '0'), '')
               AS dial_digits,
           (SELECT count(*) FROM car_sales s WHERE s.customer_id = c.customer_id) AS sales_before
    FROM car_customers c
)
SELECT customer_id, dial_digits, min(customer_id) OVER same AS survivor_id, sales_before,
       if(customer_id = min(customer_id) OVER same, sum(sales_before) OVER same, 0)::BIGINT
           AS sales_after
FROM dialled
WINDOW same AS (PARTITION BY dial_digits, if(dial_digits IS NULL, customer_id, NULL))
