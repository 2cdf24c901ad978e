"""DuckDB reference SQL for the final results of the queries in ``streams``."""

from peerlens.plans.inputs_sql import FEED_CTES, FLEET_CTES, MERGED_CTE

STREAM_REPORT_UPSERT = f"WITH {MERGED_CTE} SELECT * FROM merged"

STREAM_OPERATOR_TOTALS = f"""
WITH {FEED_CTES}
SELECT operator_id, year, count(*) AS fleet_size, sum(km) AS total_km, sum(co2) AS total_co2,
       total_co2 / total_km AS weighted_efficiency
FROM latest WHERE operator_id IS NOT NULL AND km > 0 AND fuel > 0 GROUP BY operator_id, year
"""

STREAM_HISTORY_ALERTS = f"""
WITH {FLEET_CTES}, {FEED_CTES},
histories AS (
    SELECT submission_id, row_no, report.entity_id, report.year, report.co2 / report.km AS co2_per_km, x
    FROM storable report JOIN measured ON measured.entity_id = report.entity_id AND measured.year < report.year
    WHERE report.km > 0 AND report.fuel > 0
    QUALIFY row_number() OVER (PARTITION BY submission_id, row_no ORDER BY measured.year DESC) <= 3
)
SELECT submission_id, row_no, entity_id, year, co2_per_km, avg(x) AS rolling_mean, stddev_samp(x) AS rolling_std
FROM histories GROUP BY ALL
HAVING count(*) = 3 AND min(x) < max(x) AND abs(co2_per_km - rolling_mean) > 2 * rolling_std
"""

STREAM_INTAKE_QUALITY = f"""
WITH {FEED_CTES},
delivered AS (SELECT received_at::DATE AS day, count(*) AS deliveries FROM report_rows GROUP BY day)
SELECT day, deliveries, count(*) AS distinct_rows, count(DISTINCT submission_id) AS submissions,
       count(entity_id || year || co2 || km) AS storable_rows, count(*) - count(entity_id) AS null_entity_name,
       count(*) - count(year) AS null_year, count(*) - count(co2) AS null_co2, count(*) - count(km) AS null_km
FROM typed JOIN delivered ON received_at::DATE = day GROUP BY day, deliveries
"""
