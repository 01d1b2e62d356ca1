-- Ids depend on the order of receipt, so only the other columns can be stated.
WITH feed AS (FROM feed_arrivals),
$parsed,
$sound
SELECT DISTINCT brand_name, model_name,
       first(gasoline_consumption) OVER model AS gasoline_consumption,
       color_name, phone, price, discount, sale_date,
       first(origin_country) OVER brand AS origin_country,
       first(first_name) OVER buyer AS first_name, first(last_name) OVER buyer AS last_name
FROM sound
WINDOW brand AS (PARTITION BY brand_name ORDER BY sent_at, arrival_id),
       model AS (PARTITION BY brand_name, model_name ORDER BY sent_at, arrival_id),
       buyer AS (PARTITION BY phone ORDER BY sent_at, arrival_id)
