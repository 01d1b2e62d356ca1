WITH feed AS (FROM feed_staging), options AS (SELECT true AS require_origin),
$built
FROM brands
