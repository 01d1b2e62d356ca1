WITH $latest,
feed AS (FROM merged), options AS (SELECT false AS require_origin),
$checked
SELECT table_name, rule_name, count(*) AS violations FROM faults GROUP BY ALL
