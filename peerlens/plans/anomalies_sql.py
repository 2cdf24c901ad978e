"""DuckDB reference SQL for the queries in ``anomalies``."""

from peerlens.plans.inputs_sql import ANOMALY_CTES, FLEET_CTES

SELF_HISTORY_ANOMALIES = f"""
WITH {FLEET_CTES}, {ANOMALY_CTES}
SELECT entity_id, year, x AS co2_per_km, rolling_mean, rolling_std, self_flag FROM flagged
"""

PEER_ANOMALIES = f"""
WITH {FLEET_CTES}, {ANOMALY_CTES}
SELECT entity_id, year, x AS co2_per_km, percentile_co2, peer_count, if(percentile_co2 < 0.5, 'low', 'high') AS side
FROM flagged WHERE peer_flag
"""

COMBINED_ANOMALIES = f"WITH {FLEET_CTES}, {ANOMALY_CTES} SELECT entity_id, year, self_flag, peer_flag, anomaly FROM flagged"

PEER_ADJUSTED_SHIFTS = f"""
WITH {FLEET_CTES},
levels AS (
    SELECT entity_id, year, x / median(x) OVER peers AS relative_level
    FROM comparable WINDOW peers AS (PARTITION BY year, peer_group) QUALIFY median(x) OVER peers > 0
),
baselines AS (
    SELECT *, if(count(*) OVER earlier = 3, avg(relative_level) OVER earlier, NULL) AS baseline_level,
           stddev_samp(relative_level) OVER earlier AS spread
    FROM levels WINDOW earlier AS (PARTITION BY entity_id ORDER BY year ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
)
SELECT * EXCLUDE (spread),
       coalesce(spread > 1e-9 AND abs(relative_level - baseline_level) > 2 * spread, false) AS shifted
FROM baselines
"""

AUTOREGRESSIVE_ANOMALIES = f"""
WITH {FLEET_CTES},
fitted AS (
    SELECT later.entity_id, later.year, later.type, later.x AS co2_per_km,
           regr_intercept(later.x, earlier.x) OVER kind + regr_slope(later.x, earlier.x) OVER kind * earlier.x
           AS expected
    FROM measured later JOIN measured earlier ON later.entity_id = earlier.entity_id AND later.year = earlier.year + 1
    WHERE later.type IS NOT NULL
    WINDOW kind AS (PARTITION BY later.type)
    QUALIFY count(*) OVER kind >= 10 AND min(earlier.x) OVER kind < max(earlier.x) OVER kind
)
SELECT *, sqrt(sum(pow(co2_per_km - expected, 2)) OVER kind / (count(*) OVER kind - 2)) AS residual_std,
       abs(co2_per_km - expected) > greatest(3 * residual_std, 1e-12) AS anomaly
FROM fitted WINDOW kind AS (PARTITION BY type)
"""
