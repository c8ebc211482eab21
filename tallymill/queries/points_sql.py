"""Reference DuckDB SQL for the expected results of the point queries.

K-means iterations are unrolled into a chain of CTEs.
"""

from tallymill.queries.shared_sql import decimal, lines, tokens

_TABLE_POINTS = "used AS (FROM points WHERE isfinite(x) AND isfinite(y))"

LOADED_POINTS = f"""
SELECT file_name, {decimal("t[1]")} AS x, {decimal("t[2]")} AS y
FROM (SELECT file_name, {tokens("line")} AS t FROM {lines("points")})
WHERE x IS NOT NULL AND y IS NOT NULL
"""

_FILE_POINTS = f"""used AS MATERIALIZED (
    SELECT row_number() OVER () AS point_id, x, y FROM ({LOADED_POINTS})
)"""

_GRID_INIT_CTE = """centres_0 AS (
    SELECT range::INT AS cluster, 60 * (range % 3) - 60e0 AS x, 60 * (range // 3) - 60e0 AS y
    FROM range(9)
)"""

_IDENTICAL_INIT_CTE = (
    "centres_0 AS (SELECT range::INT AS cluster, 5e-1 AS x, 5e-1 AS y FROM range(2))"
)

_SQUARED_DISTANCE = "(p.x - c.x) * (p.x - c.x) + (p.y - c.y) * (p.y - c.y)"


def _assign_clusters_sql(iteration: int, precision: str = "DOUBLE") -> str:
    return f"""(
        SELECT p.*, cluster, sqrt({_SQUARED_DISTANCE}) AS distance
        FROM used p, (
            SELECT cluster, x::{precision}::DOUBLE AS x, y::{precision}::DOUBLE AS y
            FROM centres_{iteration}
        ) c
        QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY {_SQUARED_DISTANCE}, cluster DESC) = 1
    )"""


def _kmeans_iteration_ctes(count: int, precision: str = "DOUBLE") -> str:
    return ", ".join(f"""centres_{iteration + 1} AS MATERIALIZED (
            SELECT cluster, coalesce(avg(p.x), c.x) AS x, coalesce(avg(p.y), c.y) AS y,
                   count(p.x) AS n
            FROM centres_{iteration} c LEFT JOIN {_assign_clusters_sql(iteration, precision)} p USING (cluster)
            GROUP BY cluster, c.x, c.y
        )""" for iteration in range(count))


CENTROIDS_BY_ITERATION = f"""
WITH {_FILE_POINTS}, {_IDENTICAL_INIT_CTE}, {_kmeans_iteration_ctes(3, "FLOAT")}
SELECT *
FROM (
    SELECT 1 AS round_no, * FROM centres_1
    UNION ALL SELECT 2, * FROM centres_2
    UNION ALL SELECT 3, * FROM centres_3
)
WHERE n > 0
"""

FINAL_CENTROIDS = (
    f"SELECT cluster, x, y, n FROM ({CENTROIDS_BY_ITERATION}) WHERE round_no = 3"
)

ASSIGNED_CLUSTERS = f"""
WITH {_TABLE_POINTS}, {_GRID_INIT_CTE}
SELECT point_id, cluster, distance FROM points LEFT JOIN {_assign_clusters_sql(0)} USING (point_id)
"""

UPDATED_CENTROIDS = f"""
WITH {_TABLE_POINTS}, {_GRID_INIT_CTE}, {_kmeans_iteration_ctes(1)}
SELECT p.*, sqrt({_SQUARED_DISTANCE}) AS moved FROM centres_1 p JOIN centres_0 c USING (cluster)
"""

CLUSTER_OUTLIERS = f"""
WITH {_TABLE_POINTS}, {_GRID_INIT_CTE}, {_kmeans_iteration_ctes(3)}
SELECT cluster,
       row_number() OVER (PARTITION BY cluster ORDER BY distance DESC, point_id)::INT AS place,
       point_id, distance
FROM {_assign_clusters_sql(3)}
QUALIFY place <= 10
"""

NEAREST_POINTS = f"""
WITH {_TABLE_POINTS},
nearest AS (
    SELECT p.point_id, min({{'squared': {_SQUARED_DISTANCE}, 'id': c.point_id}}, 3) AS found
    FROM used p JOIN used c ON p.point_id <> c.point_id
    GROUP BY p.point_id
)
SELECT point_id, generate_subscripts(found, 1)::INT AS place, unnest(found).id AS neighbour_id,
       sqrt(unnest(found).squared) AS distance
FROM nearest
"""
