SELECT CAST((20000 * (count(*) - count(gasoline_consumption)) + count(*))
            // nullif(2 * count(*), 0) * 0.01 AS DECIMAL(5, 2))
           AS nulls_percentage_gasoline_consumption
FROM car_models
