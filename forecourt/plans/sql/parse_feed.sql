WITH feed AS (FROM feed_staging),
$parsed
SELECT id, $purchase, origin_country, first_name, last_name, malformed FROM parsed
