"""DuckDB reference SQL for the queries in ``exports``."""

from peerlens.plans.inputs_sql import ANOMALY_CTES, FLEET_CTES, TREND_CTES

ENTITY_RECORDS_EXPORT = f"""
WITH {FLEET_CTES}, {ANOMALY_CTES}, {TREND_CTES}
SELECT entity_id, year, percentile_co2 AS percentile, peer_group, anomaly AS anomaly_flag,
       [mean_x + slope * (year + horizon - mean_year) FOR horizon IN [3, 5, 10] IF slope IS NOT NULL] AS forecast
FROM flagged LEFT JOIN trends USING (entity_id)
QUALIFY year = max(year) OVER (PARTITION BY entity_id)
"""

OPERATOR_RECORDS_EXPORT = f"""
WITH {FLEET_CTES}, {ANOMALY_CTES}, {TREND_CTES}
SELECT operator_id, year, count(*) AS vehicles, sum(co2) / sum(km) AS weighted_efficiency,
       avg(percentile_co2) AS mean_percentile, count(*) FILTER (anomaly) AS anomalies,
       count(crossing_year) AS crossing_vehicles, min(crossing_year) AS first_crossing_year
FROM flagged LEFT JOIN crossings ON flagged.entity_id = crossings.entity_id AND year = last_year
WHERE operator_id IS NOT NULL GROUP BY operator_id, year
QUALIFY year = max(year) OVER (PARTITION BY operator_id)
"""

ANNUAL_REPORT_EXPORT = f"""
WITH {FLEET_CTES},
ranked AS (
    SELECT year, operator_id, count(*) AS vehicles, sum(km) AS total_km, sum(fuel) AS total_fuel,
           sum(co2) AS total_co2, total_co2 / total_km AS weighted_efficiency,
           rank() OVER (PARTITION BY year ORDER BY round(sum(co2) / sum(km), 12)) AS rank_in_year
    FROM measured WHERE operator_id IS NOT NULL GROUP BY operator_id, year
)
SELECT ranked.*, earlier.rank_in_year AS previous_rank
FROM ranked LEFT JOIN ranked earlier ON earlier.operator_id = ranked.operator_id AND earlier.year = ranked.year - 1
"""
