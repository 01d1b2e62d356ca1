WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
      AND len([x FOR x IN embedding IF x <> 0]) > 0
),
links AS (
    SELECT x.vec_id AS a, y.vec_id AS b FROM usable x JOIN usable y USING (label)
    WHERE x.vec_id <> y.vec_id
      AND CASE WHEN len(x.v) = len(y.v) THEN list_cosine_similarity(x.v, y.v) >= 0.98 END
),
reach(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings UNION SELECT vec_id, b FROM reach JOIN links ON other = a
)
SELECT vec_id, (SELECT count(*) FROM links WHERE a = vec_id) AS n_links,
       min(other) AS component_id, vec_id = min(other) AS kept
FROM reach GROUP BY vec_id
