-- The built tables, and one row of `faults` for each row and rule that it breaks.
$built,
verdicts AS (
    SELECT 'brands' AS table_name, brand_id AS row_id, [
        if(count(*) OVER (PARTITION BY brand_name) > 1, 'unique', NULL),
        if(length(brand_name) > 30 OR length(rtrim(origin_country, ' ')) > 50, 'max_length', NULL),
        if(brand_name = '', 'chk_brand_name_not_empty', NULL),
        if(trim(origin_country, ' ') = '' AND (SELECT require_origin FROM options),
           'chk_origin_country_not_empty', NULL)] AS broken
    FROM brands
    UNION ALL
    SELECT 'models', model_id, [
        if(count(*) OVER (PARTITION BY brand_name, model_name) > 1, 'unique', NULL),
        if(length(model_name) > 50, 'max_length', NULL),
        if(gasoline_consumption <= 0, 'chk_gasoline_positive', NULL)]
    FROM models
    UNION ALL
    SELECT 'colors', color_id, [if(length(color_name) > 20, 'max_length', NULL)] FROM colors
    UNION ALL
    SELECT 'customers', customer_id, [
        if(count(*) OVER (PARTITION BY phone) > 1, 'unique', NULL),
        if(length(first_name) > 50 OR length(last_name) > 50 OR length(phone) > 25,
           'max_length', NULL),
        if(first_name IS NULL, 'chk_name_present', NULL),
        if('' IN (first_name, last_name), 'chk_names_not_empty', NULL)]
    FROM customers
    UNION ALL
    SELECT 'sales', sale_id, [
        if(price <= 0, 'chk_price_positive', NULL),
        if(discount NOT BETWEEN 0 AND 100, 'chk_discount_range', NULL),
        if(sale_date > DATE '2025-12-31', 'chk_sale_date_not_future', NULL)]
    FROM sales
),
faults AS (
    SELECT * FROM (SELECT table_name, row_id, unnest(broken) AS rule_name FROM verdicts)
    WHERE rule_name IS NOT NULL
    UNION ALL
    SELECT 'models', NULL, 'cast' FROM branded WHERE model_name IS NOT NULL AND bad_consumption
    UNION ALL
    SELECT 'sales', NULL, 'cast' FROM branded
    WHERE complete AND (bad_price OR bad_date OR bad_discount)
)
