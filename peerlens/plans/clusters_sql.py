"""DuckDB reference SQL for the queries in ``clusters`` that start from the default model."""

from peerlens.plans.inputs_sql import FLEET_CTES, percentile, zscore

_KMEANS_INIT_CTES = """
points AS (SELECT *, [coalesce(size, 0), coalesce(age, 0)] AS point FROM normalized),
model0 AS (
    SELECT [[16.29, 4.1], [17.25, 12.79], [27.81, 4.33], [28.66, 13.29], [39.65, 4.16], [41.37, 11.89]]::DOUBLE[][]
           AS centres
)"""


def _kmeans_iteration_ctes(number: int) -> str:
    """Build the CTEs for one k-means iteration on ``model<n>``: ``assigned<n>``, ``clusters<n>`` and ``model<n+1>``."""
    return f"""
assigned{number} AS (
    SELECT *, [pow(point[1] - centre[1], 2) + pow(point[2] - centre[2], 2) FOR centre IN centres] AS distances,
           list_position(distances, list_min(distances)) - 1 AS cluster
    FROM (SELECT *, (SELECT centres FROM model{number}) AS centres FROM points)
),
clusters{number} AS MATERIALIZED (
    SELECT cluster, centre, count(point) AS members, coalesce(sum(list_min(distances)), 0) AS cost,
           if(members = 0, centre, [avg(point[1]), avg(point[2])]) AS moved
    FROM (SELECT unnest(range(6))::INT AS cluster, unnest(centres) AS centre FROM model{number})
    LEFT JOIN assigned{number} USING (cluster)
    GROUP BY cluster, centre
),
model{number + 1} AS MATERIALIZED (SELECT list(moved ORDER BY cluster) AS centres FROM clusters{number})"""


CLUSTER_BENCHMARK = f"""
WITH {FLEET_CTES}, {_KMEANS_INIT_CTES}, {_kmeans_iteration_ctes(0)}
SELECT entity_id, year, cluster, x AS co2_per_km,
       {percentile("x", "year, cluster")} AS percentile_co2, {zscore("year, cluster")} AS zscore_co2
FROM assigned0
"""

PEER_CENTRES_REFIT = f"""
WITH {FLEET_CTES}, {_KMEANS_INIT_CTES}, {", ".join(map(_kmeans_iteration_ctes, range(11)))}
SELECT cluster, centre[1] AS centre_size, centre[2] AS centre_age, members, cost FROM clusters10
"""
