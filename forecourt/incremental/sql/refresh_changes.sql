WITH $latest,
feed AS (SELECT *, 'removed' AS side FROM feed_staging UNION ALL SELECT *, 'added' FROM merged),
$parsed
SELECT min(side) AS change_type, $purchase
FROM parsed WHERE is_purchase
GROUP BY ALL HAVING count(DISTINCT side) = 1
