WITH feed AS (FROM feed_staging),
$parsed,
attributes AS (
    SELECT unnest(['brand', 'car', 'color', 'consumption', 'origin', 'phone', 'name']) AS attribute
),
cells AS (
    FROM (SELECT id, brand_name AS brand,
                 CASE WHEN model_name IS NOT NULL
                     THEN to_json([brand_name, model_name])::TEXT END AS car,
                 color_name AS color, (gasoline_consumption + 0.0)::TEXT AS consumption,
                 origin_country AS origin, phone,
                 CASE WHEN person_name IS NOT NULL
                     THEN to_json([first_name, last_name])::TEXT END AS name
          FROM parsed)
    UNPIVOT INCLUDE NULLS (value FOR attribute IN
        (brand, car, color, consumption, origin, phone, name))
),
spread AS (
    SELECT a.attribute AS determinant, b.attribute AS dependent, a.value,
           count(DISTINCT [b.value]) AS dependent_values
    FROM cells a JOIN cells b USING (id) WHERE a.value IS NOT NULL GROUP BY ALL
)
SELECT a.attribute AS determinant, b.attribute AS dependent, count(value) AS value_count,
       count(*) FILTER (dependent_values > 1) AS conflict_count, conflict_count = 0 AS holds
FROM attributes a
JOIN attributes b ON a.attribute <> b.attribute
LEFT JOIN spread s ON s.determinant = a.attribute AND s.dependent = b.attribute
GROUP BY a.attribute, b.attribute
