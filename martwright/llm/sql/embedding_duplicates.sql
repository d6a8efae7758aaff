WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
      AND list_bool_or([x <> 0 FOR x IN embedding])
), links AS (
    SELECT a.vec_id, b.vec_id AS other
    FROM usable a JOIN usable b ON len(a.vector) = len(b.vector) AND a.vec_id <> b.vec_id
    WHERE list_cosine_similarity(a.vector, b.vector) >= 0.9
), counts AS (
    SELECT vec_id, count(*) AS linked FROM links GROUP BY vec_id
), reachable AS (
    SELECT vec_id, vec_id AS other FROM embeddings
    UNION
    SELECT reachable.vec_id, links.other FROM reachable JOIN links ON links.vec_id = reachable.other
)
SELECT vec_id, coalesce(linked, 0) AS n_links, min(other) AS component_id, vec_id = min(other) AS kept
FROM reachable LEFT JOIN counts USING (vec_id) GROUP BY vec_id, linked
