WITH feed AS (SELECT DISTINCT * FROM feed_arrivals),
$parsed,
islands AS (
    SELECT phone, first_name, last_name, sent_at,
           row_number() OVER (PARTITION BY phone ORDER BY sent_at, arrival_id) AS place,
           row_number()
               OVER (PARTITION BY phone, first_name, last_name ORDER BY sent_at, arrival_id)
               AS place_in_name
    FROM parsed WHERE phone IS NOT NULL AND first_name <> '' AND last_name <> ''
)
SELECT phone, row_number() OVER versions AS version_no, first_name, last_name,
       min(sent_at) AS valid_from, lead(min(sent_at)) OVER versions AS valid_to,
       count(*) AS message_count
FROM islands
GROUP BY phone, first_name, last_name, place - place_in_name
WINDOW versions AS (PARTITION BY phone ORDER BY min(place))
