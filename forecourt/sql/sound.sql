-- The parsed rows whose own fields keep every rule.
sound AS (
    SELECT * FROM parsed
    WHERE is_purchase
      AND length(brand_name) BETWEEN 1 AND 30
      AND coalesce(length(rtrim(origin_country, ' ')), 0) <= 50
      AND length(model_name) <= 50
      AND coalesce(gasoline_consumption, 1) > 0
      AND length(color_name) <= 20
      AND length(first_name) BETWEEN 1 AND 50
      AND length(last_name) BETWEEN 1 AND 50
      AND length(phone) <= 25
      AND coalesce(price, 1) > 0
      AND discount BETWEEN 0 AND 100
      AND coalesce(sale_date <= DATE '2025-12-31', true)
)
