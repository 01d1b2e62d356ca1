WITH $latest,
feed AS (FROM merged),
$parsed,
$sound,
votes AS (
    SELECT *,
           count(*) OVER (PARTITION BY brand_name, origin_country) AS for_origin,
           count(*) OVER (PARTITION BY brand_name, model_name, gasoline_consumption) AS for_fuel,
           count(*) OVER (PARTITION BY phone, first_name, last_name) AS for_name
    FROM sound
)
SELECT DISTINCT $purchase, origin_country, first_name, last_name
FROM votes
QUALIFY rank() OVER (PARTITION BY brand_name ORDER BY for_origin DESC, origin_country) = 1
    AND rank() OVER (PARTITION BY brand_name, model_name
                     ORDER BY for_fuel DESC, gasoline_consumption) = 1
    AND rank() OVER (PARTITION BY phone ORDER BY for_name DESC, first_name, last_name) = 1
