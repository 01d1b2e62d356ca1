WITH $latest
SELECT *, CASE WHEN id NOT IN (SELECT id FROM latest) THEN 'kept'
               WHEN id IN (SELECT id FROM feed_staging) THEN 'replaced'
                   ELSE 'inserted' END AS outcome
FROM merged
