"""DuckDB reference SQL for the queries in ``forecasts``."""

from peerlens.plans.inputs_sql import FLEET_CTES, TREND_CTES, snap_to_zero

LIMIT_CROSSINGS = f"""
WITH {FLEET_CTES}, {TREND_CTES}
SELECT crossings.* EXCLUDE (last_x), coalesce(last_x > limits.max_co2_per_km, false) AS over_already
FROM crossings ASOF LEFT JOIN emission_limits limits ON crossings.type = limits.type AND last_year >= from_year
"""

FORECAST_BACKTEST = f"""
WITH {FLEET_CTES},
cases AS (
    SELECT target.type, horizon, target.x AS actual, last(known.x ORDER BY known.year) AS naive,
           avg(known.x) + regr_slope(known.x, known.year) * (target.year - avg(known.year)) AS trend
    FROM (SELECT *, unnest([1, 3, 5]) AS horizon FROM measured WHERE type IS NOT NULL) target
    JOIN measured known ON known.entity_id = target.entity_id AND known.year <= target.year - horizon
    GROUP BY target.entity_id, target.year, target.type, target.x, horizon
    HAVING count(*) >= 3 AND max(known.year) = target.year - horizon
)
SELECT type, horizon, count(*) AS cases,
       {snap_to_zero("avg(abs(trend - actual))")} AS trend_mae, {snap_to_zero("avg(abs(naive - actual))")} AS naive_mae
FROM cases GROUP BY type, horizon
"""

# DuckDB has no Student's t-distribution, so this returns the standard error without multiplying by the t quantile.
PROJECTION_WITH_STANDARD_ERRORS = f"""
WITH {FLEET_CTES}, {TREND_CTES},
spreads AS (
    SELECT entity_id, sum(pow(year - mean_year, 2)) AS year_squares,
           sqrt(sum(pow(x - mean_x - slope * (year - mean_year), 2)) / nullif(count(*) - 2, 0)) AS s
    FROM measured JOIN trends USING (entity_id) GROUP BY entity_id
)
SELECT entity_id, horizon, points, last_year + horizon AS target_year,
       mean_x + slope * (target_year - mean_year) AS forecast,
       if(s < 1e-10, 0, s) * sqrt(1 + 1 / points + pow(target_year - mean_year, 2) / year_squares) AS standard_error
FROM (SELECT *, unnest([3, 5, 10]) AS horizon FROM trends JOIN spreads USING (entity_id))
"""
