WITH $stored_keys,
$shared_keys,
$missing_values,
$long_values,
$dangling,
$broken_checks,
declared AS (
    SELECT table_name, unnest(['primary_key'] || rule_names) AS rule_name
    FROM (VALUES
        ('car_brands', ['not_null', 'unique', 'max_length', 'chk_brand_name_not_empty',
                        'chk_origin_country_not_empty']),
        ('car_models', ['not_null', 'unique', 'foreign_key', 'max_length',
                        'chk_model_name_not_empty', 'chk_gasoline_positive']),
        ('car_colors', ['not_null', 'unique', 'max_length', 'chk_color_name_trim']),
        ('car_customers', ['unique', 'max_length', 'chk_name_present', 'chk_names_not_empty']),
        ('car_sales', ['foreign_key', 'chk_price_positive', 'chk_discount_range',
                       'chk_sale_date_not_future'])) t(table_name, rule_names)
),
faults AS (
    FROM broken_checks
    UNION SELECT table_name, row_id, 'unique' FROM shared_keys
    UNION SELECT table_name, row_id, 'not_null' FROM missing_values
    UNION SELECT table_name, row_id, 'max_length' FROM long_values
    UNION SELECT table_name, row_id, 'foreign_key' FROM dangling
    UNION SELECT table_name, key_value, 'primary_key' FROM stored_keys
        GROUP BY ALL HAVING count(*) > 1
)
SELECT d.table_name, d.rule_name, count(key_value) AS rows_checked, count(row_id) AS violations,
       violations = 0 AS passed
FROM declared d
LEFT JOIN stored_keys k USING (table_name)
LEFT JOIN faults f
    ON f.table_name = d.table_name AND f.rule_name = d.rule_name AND f.row_id = k.key_value
GROUP BY d.table_name, d.rule_name
