WITH $sold
SELECT origin_country, year, count(*) AS sale_count,
       count(*) - count(gasoline_consumption) AS electric_count,
       ((20000 * electric_count + sale_count) // (2 * sale_count) * 0.01)::DECIMAL(5, 2)
           AS electric_pct,
       avg(gasoline_consumption)
           FILTER (isfinite(gasoline_consumption) AND gasoline_consumption > 0)
           AS consumption_avg
FROM sold GROUP BY origin_country, year
