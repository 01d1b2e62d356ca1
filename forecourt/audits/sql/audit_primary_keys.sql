WITH $stored_keys
SELECT table_name, key_value, count(*) AS row_count
FROM (FROM stored_keys
      UNION ALL SELECT 'feed', id FROM feed_staging
      UNION ALL SELECT 'feed', id FROM feed_arrivals)
GROUP BY ALL HAVING count(*) > 1 OR key_value IS NULL
