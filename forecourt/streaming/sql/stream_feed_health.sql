WITH feed AS (FROM feed_arrivals),
$parsed
SELECT sent_at::DATE AS sent_day,
       count(DISTINCT arrival_id) AS message_count,
       count(*) - message_count AS repeat_count,
       count(DISTINCT arrival_id) FILTER (NOT complete) AS incomplete_count,
       count(DISTINCT arrival_id) FILTER (malformed) AS malformed_count,
       count(DISTINCT arrival_id) FILTER (sent_at::DATE - sale_date > 30) AS late_count
FROM parsed GROUP BY sent_day
