-- The stored sales that have a model and a brand.
sold AS (
    SELECT *, year(sale_date)::INT AS year
    FROM car_sales JOIN car_models USING (model_id) JOIN car_brands USING (brand_id)
)
