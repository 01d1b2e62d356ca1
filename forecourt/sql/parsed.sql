-- The typed fields of each row of `feed`.
typed AS (
    SELECT
        feed.* EXCLUDE (gasoline_consumption, price, phone, discount),
        feed AS raw,
        nullif(regexp_extract(auto, '^[^ ]*'), 'null') AS brand_name,
        nullif(trim(regexp_extract(auto, '^[^,]*')[length(brand_name) + 2:], ' '), '')
            AS model_name,
        nullif(trim(string_split(auto, ', ')[2], ' '), '') AS color_name,
        regexp_extract(person_name, '^ *([^ ]*)', 1) AS first_name,
        trim(regexp_replace(person_name, '^ *[^ ]*', ''), ' ') AS last_name,
        nullif(nullif(trim(feed.phone, ' '), ''), 'null') AS phone,
        brand_origin AS origin_country,
        ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *' AS number_format,
        CASE WHEN regexp_full_match(feed.gasoline_consumption, number_format)
                  AND isfinite(TRY_CAST(feed.gasoline_consumption AS DOUBLE))
             THEN TRY_CAST(feed.gasoline_consumption AS DOUBLE) END AS gasoline_consumption,
        CASE WHEN coalesce(trim(feed.discount, ' '), '') = '' THEN 0
             WHEN regexp_full_match(feed.discount, number_format)
                  AND isfinite(TRY_CAST(feed.discount AS DOUBLE))
             THEN TRY_CAST(feed.discount AS DOUBLE) END AS discount,
        TRY_CAST(round(TRY_CAST(printf('%.15g', feed.price) AS DECIMAL(38, 20)), 2)
                 AS DECIMAL(10, 2)) AS price,
        CASE WHEN regexp_full_match(date, ' *[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} *')
                  AND trim(date) NOT LIKE '0000%'
             THEN TRY_CAST(trim(date) AS DATE) END AS sale_date
    FROM feed
),
parsed AS (
    SELECT
        *,
        gasoline_consumption IS NULL
            AND coalesce(lower(trim(raw.gasoline_consumption, ' ')), '') NOT IN ('', 'null')
            AS bad_consumption,
        price IS NULL AND raw.price IS NOT NULL AS bad_price,
        sale_date IS NULL AND date IS NOT NULL AS bad_date,
        discount IS NULL AS bad_discount,
        bad_consumption OR bad_price OR bad_date OR bad_discount AS malformed,
        brand_name || model_name || color_name || phone IS NOT NULL AS complete,
        complete AND NOT malformed AS is_purchase
    FROM typed
),
purchases AS (
    SELECT DISTINCT $purchase FROM parsed WHERE is_purchase
)
