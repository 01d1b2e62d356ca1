WITH messages AS (SELECT *, date_trunc('month', sent_at)::DATE AS sent_month FROM feed_arrivals),
closes AS (
    SELECT sent_month AS close_month, row_number() OVER (ORDER BY sent_month) AS close_no
    FROM messages GROUP BY sent_month
    UNION ALL SELECT NULL, 0
),
standing AS (
    SELECT messages.* EXCLUDE (arrival_id, sent_at, sent_month), close_no
    FROM messages JOIN closes ON sent_month <= close_month
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY close_no, id ORDER BY sent_at DESC, arrival_id DESC) = 1
),
feed AS (
    FROM standing
    UNION ALL
    FROM (SELECT feed_staging.*, close_no FROM feed_staging, closes)
    ANTI JOIN standing USING (close_no, id)
),
$parsed,
reports AS (
    SELECT close_no, date_trunc('month', sale_date)::DATE AS sale_month, count(*) AS n,
           $mean_price AS mean
    FROM (SELECT DISTINCT close_no, $purchase FROM parsed WHERE is_purchase)
    WHERE sale_date IS NOT NULL GROUP BY ALL
)
SELECT close_month, sale_month, coalesce(present.n, 0) AS sale_count, present.mean AS price_avg,
       coalesce(past.n, 0) AS previous_count, past.mean AS previous_avg
FROM reports present
FULL JOIN (SELECT * REPLACE (close_no + 1 AS close_no) FROM reports) past
    USING (close_no, sale_month)
JOIN closes USING (close_no)
WHERE close_no > 0 AND (present.n, present.mean) IS DISTINCT FROM (past.n, past.mean)
