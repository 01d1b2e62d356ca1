WITH feed AS (FROM feed_staging), options AS (SELECT false AS require_origin),
$built
FROM brands
