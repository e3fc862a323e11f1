"""Brute-force DuckDB SQL reference implementations of corpus queries."""

EXACT_TOP_K = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_inner_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors query JOIN vectors other ON query.vec_id != other.vec_id
    WHERE query.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 20
"""

_ASSIGN_CLUSTERS_CTE = """
assigned_{0} AS MATERIALIZED (
    SELECT vec_id, cluster, sum((x - c) * (x - c)) AS distance FROM components NATURAL JOIN centroids_{0}
    GROUP BY vec_id, cluster QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
)"""
_UPDATE_CENTROIDS_CTE = """
centroids_{1} AS MATERIALIZED (
    SELECT cluster, dimension, coalesce(floor(sum(x) / count(x))::BIGINT, any_value(c)) AS c
    FROM centroids_{0} NATURAL LEFT JOIN (FROM assigned_{0} NATURAL JOIN components) GROUP BY ALL
)"""

CENTROID_CLUSTERS = f"""
WITH kept AS (
    FROM embeddings WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
), components AS (
    SELECT vec_id, unnest(range(64)) AS dimension, floor(64 * unnest(embedding)::DOUBLE)::BIGINT AS x FROM kept
), seeds AS (
    SELECT vec_id, (row_number() OVER (ORDER BY sha256('1:' || vec_id)) - 1)::INT AS cluster FROM kept
), centroids_0 AS (
    SELECT cluster, dimension, x AS c FROM seeds NATURAL JOIN components WHERE cluster < 16
), {", ".join(f"{_ASSIGN_CLUSTERS_CTE}, {_UPDATE_CENTROIDS_CTE}".format(iteration, iteration + 1) for iteration in range(3))}, {_ASSIGN_CLUSTERS_CTE.format(3)}
SELECT vec_id, cluster, distance::BIGINT AS distance,
       (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
       (sum(distance) OVER ())::BIGINT AS inertia, centroid_sha256
FROM assigned_3 NATURAL JOIN (
    SELECT cluster, sha256(string_agg(c, ',' ORDER BY dimension)) AS centroid_sha256 FROM centroids_3 GROUP BY ALL)
"""
