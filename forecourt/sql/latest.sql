-- The latest message of each id.
latest AS (
    SELECT * FROM feed_arrivals
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY sent_at DESC, arrival_id DESC) = 1
),
merged AS (
    SELECT * FROM feed_staging WHERE id NOT IN (SELECT id FROM latest)
    UNION ALL
    SELECT * EXCLUDE (arrival_id, sent_at) FROM latest
)
