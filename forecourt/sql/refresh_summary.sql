$checked
SELECT
    table_name,
    (SELECT count(*) FROM verdicts v WHERE v.table_name = t.table_name) AS row_count,
    count(DISTINCT row_id) AS bad_rows,
    count(*) FILTER (rule_name = 'cast') AS cast_failures,
    NOT EXISTS (FROM faults) AS published
FROM unnest(['brands', 'models', 'colors', 'customers', 'sales']) t(table_name)
LEFT JOIN faults USING (table_name)
GROUP BY table_name
