WITH $dangling
SELECT table_name, column_name, missing_id, count(*) AS row_count FROM dangling GROUP BY ALL
