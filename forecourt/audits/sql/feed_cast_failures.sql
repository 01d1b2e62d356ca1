WITH feed AS (FROM feed_arrivals),
$parsed
SELECT arrival_id, 'gasoline_consumption' AS column_name, id, raw.gasoline_consumption AS raw_text,
       model_name IS NOT NULL AS fatal
FROM parsed WHERE bad_consumption
UNION SELECT arrival_id, 'price', id, NULL, complete FROM parsed WHERE bad_price
UNION SELECT arrival_id, 'date', id, raw.date, complete FROM parsed WHERE bad_date
UNION SELECT arrival_id, 'discount', id, raw.discount, complete FROM parsed WHERE bad_discount
