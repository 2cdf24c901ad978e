"""DuckDB reference SQL for the queries in ``features``."""

from peerlens.plans.inputs_sql import (
    FLEET_CTES,
    MERGED_CTE,
    RECORDS_CTE,
    SCORING_CTES,
    snap_to_zero,
)

NORMALIZED_METRICS = f"""
WITH {FLEET_CTES}
SELECT entity_id, year, operator_id, type, fuel_per_km, x AS co2_per_km, km AS km_per_year FROM normalized
"""

SIZE_AGE_BUCKETS = f"WITH {FLEET_CTES} SELECT entity_id, year, size_bucket, age_bucket, peer_group FROM grouped"

TEMPORAL_FEATURES = f"""
WITH {FLEET_CTES}
SELECT entity_id, year, x AS co2_per_km,
       lag(x) OVER (PARTITION BY entity_id ORDER BY year) AS co2_per_km_lag1,
       (count(x) OVER recent)::INT AS window_points,
       avg(x) OVER recent AS rolling_mean_3y,
       {snap_to_zero("regr_slope(x, year) OVER recent")} AS trend_co2_3y
FROM normalized
WINDOW recent AS (PARTITION BY entity_id ORDER BY year RANGE 2 PRECEDING)
"""

ENTITY_TREND = f"""
WITH {FLEET_CTES}
SELECT entity_id, count(*) AS points, min(year) AS first_year, max(year) AS last_year,
       avg(x) AS mean_co2_per_km, {snap_to_zero("regr_slope(x, year)")} AS slope
FROM measured GROUP BY entity_id
"""

_IMPUTATION_VALUES = {
    **{
        name: f"(SELECT {name} FROM records WHERE {name} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"
        for name in ("operator_id", "type")
    },
    **{
        name: f"(SELECT median({name}::DOUBLE) FROM records)"
        for name in ("size", "age", "fuel", "co2", "km")
    },
}
_IMPUTED_COLUMNS = ", ".join(
    f"coalesce({name}, {fill_value}) AS {name}"
    for name, fill_value in _IMPUTATION_VALUES.items()
)
_IMPUTED_COUNT = " + ".join(
    f"({name} IS NULL AND {fill_value} IS NOT NULL)::INT"
    for name, fill_value in _IMPUTATION_VALUES.items()
)

ENTITY_YEAR_GAP_FILL = f"WITH {RECORDS_CTE} SELECT entity_id, year, {_IMPUTED_COLUMNS}, {_IMPUTED_COUNT} AS filled_cells FROM records"

OPERATOR_YEAR_BUILD = f"""
WITH {FLEET_CTES},
fleets AS (
    SELECT operator_id, year, count(*) AS fleet_size, avg(x) AS avg_co2_per_km,
           sum(co2) / sum(km) FILTER (x IS NOT NULL) AS weighted_efficiency,
           count(type) AS typed, coalesce(histogram(type), MAP {{}}) AS counts
    FROM normalized WHERE operator_id IS NOT NULL GROUP BY operator_id, year
)
SELECT * EXCLUDE (typed, counts), map(map_keys(counts), [n / typed FOR n IN map_values(counts)]) AS composition_vector
FROM fleets
"""

ANNUAL_REFRESH = f"""
WITH {MERGED_CTE}, records AS (FROM merged), {SCORING_CTES}
SELECT entity_id, year, x AS co2_per_km, percentile_co2, rank_in_type, rank_global,
       submission_id IS NOT NULL AS from_reports
FROM scored
"""

# Cluster IDs are not stable, so these two queries omit the cluster column.
ANALYSIS_WITHOUT_CLUSTERS = f"""
WITH {FLEET_CTES}
SELECT entity_id, year, fuel_per_km, x AS co2_per_km, size_bucket, age_bucket,
       lag(x) OVER (PARTITION BY entity_id ORDER BY year) AS co2_per_km_lag1,
       percentile_co2, zscore_co2, rank_in_type, rank_global
FROM scored
"""

FEATURES_WITHOUT_CLUSTERS = f"""
WITH {FLEET_CTES}, temporal AS ({TEMPORAL_FEATURES})
SELECT entity_id, year, co2_per_km, fuel_per_km, zscore_co2 AS zscore_co2_peer, percentile_co2 AS percentile_co2_peer,
       age_bucket::VARCHAR AS age_bucket, size_bucket::VARCHAR AS size_bucket,
       co2_per_km_lag1 AS co2_prev_1y, trend_co2_3y, peer_group
FROM scored JOIN temporal USING (entity_id, year)
"""
