"""DuckDB reference SQL for the queries in ``fleets``."""

from peerlens.plans.inputs_sql import FLEET_CTES, percentile

_BY_TYPE_CTE = """
by_type AS (
    SELECT operator_id, year, type, count(*) AS n, sum(co2) AS co2, sum(km) AS km
    FROM measured WHERE operator_id IS NOT NULL AND type IS NOT NULL GROUP BY operator_id, year, type
)"""

OPERATOR_VS_FLEET = f"""
WITH {FLEET_CTES},
rated AS (
    SELECT *, sum(co2) OVER peers / sum(km) OVER peers AS rate
    FROM comparable WINDOW peers AS (PARTITION BY year, peer_group)
)
SELECT operator_id, year, count(*) AS vehicles, avg(percentile_co2) AS mean_percentile,
       avg((percentile_co2 <= 0.25)::INT) AS best_quarter_share, sum(co2) AS actual_co2,
       sum(km * rate) AS expected_co2, actual_co2 / nullif(expected_co2, 0) AS co2_ratio
FROM rated WHERE operator_id IS NOT NULL GROUP BY operator_id, year
"""

OPERATOR_COMPOSITION = f"""
WITH {FLEET_CTES}
SELECT operator_id, year, type, size_bucket, count(*) AS vehicles,
       count(*) / sum(count(*)) OVER fleet AS vehicle_share, sum(km) / sum(sum(km)) OVER fleet AS km_share
FROM grouped WHERE operator_id IS NOT NULL GROUP BY operator_id, year, type, size_bucket
WINDOW fleet AS (PARTITION BY operator_id, year)
"""

OPERATOR_SIMILAR_BENCHMARK = f"""
WITH {FLEET_CTES}, {_BY_TYPE_CTE},
fleets AS (
    SELECT operator_id, year, sum(n)::BIGINT AS vehicles, first(type ORDER BY n DESC, type) AS main_type,
           ((4 * max(n) - 1) // sum(n) + 1)::INT AS share_band, sum(co2) / sum(km) AS weighted_efficiency
    FROM by_type GROUP BY operator_id, year
)
SELECT *, count(*) OVER (PARTITION BY year, main_type, share_band) AS similar_operators,
       {percentile("round(weighted_efficiency, 12)", "year, main_type, share_band")} AS percentile
FROM fleets
"""

OPERATOR_RANKINGS = f"""
WITH {FLEET_CTES}, {_BY_TYPE_CTE}
SELECT type, year, side, operator_id,
       rank() OVER (PARTITION BY type, year, side ORDER BY if(side = 'top', 1, -1) * round(co2 / km, 12)) AS rank,
       n AS vehicles, co2 / km AS weighted_efficiency
FROM (SELECT *, unnest(['top', 'bottom']) AS side FROM by_type WHERE n >= 3)
QUALIFY rank <= 10
"""
