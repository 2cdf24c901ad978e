"""DuckDB reference SQL for the queries in ``peers``."""

from peerlens.plans.inputs_sql import FLEET_CTES, percentile, snap_to_zero, zscore

PEER_BENCHMARK = f"""
WITH {FLEET_CTES}
SELECT entity_id, year, x AS co2_per_km, peer_count, percentile_co2, zscore_co2 FROM scored
"""

_COMPARISON_KEYS = "year, type, size_bucket, band"

PEER_FALLBACK_BENCHMARK = f"""
WITH {FLEET_CTES},
bands AS (SELECT DISTINCT year, type, size_bucket, age_bucket AS band, peer_count < 20 AS widened FROM comparable)
SELECT entity_id, year, widened, count(*) OVER (PARTITION BY {_COMPARISON_KEYS}) AS peer_count,
       {percentile("x", _COMPARISON_KEYS)} AS percentile_co2, {zscore(_COMPARISON_KEYS)} AS zscore_co2
FROM comparable JOIN bands USING (year, type, size_bucket)
WHERE abs(age_bucket - band) <= widened::INT
QUALIFY age_bucket = band
"""

NEAREST_PEER_BENCHMARK = f"""
WITH {FLEET_CTES},
nearest AS (
    SELECT own.entity_id, own.year, own.x, other.x AS other_x,
           round(pow(own.size - other.size, 2) + pow(own.age::DOUBLE - other.age, 2), 6) AS distance
    FROM described own
    LEFT JOIN described other ON own.year = other.year AND own.type = other.type AND own.entity_id <> other.entity_id
    QUALIFY rank() OVER (PARTITION BY own.entity_id, own.year ORDER BY distance) <= 20
)
SELECT entity_id, year, count(other_x) AS neighbours, max(distance) AS max_distance, avg(other_x) AS neighbour_mean,
       (1 + count(*) FILTER (other_x < x) + count(*) FILTER (other_x = x) / 2) / (neighbours + 1) AS percentile_co2
FROM nearest GROUP BY entity_id, year
"""

PERCENTILE_TREND = f"""
WITH {FLEET_CTES}
SELECT entity_id, list(year ORDER BY year) AS years, list(percentile_co2 ORDER BY year) AS percentiles,
       percentiles[-1] AS latest_percentile, {snap_to_zero("regr_slope(percentile_co2, year)")} AS slope
FROM comparable GROUP BY entity_id
"""

PEER_GROUP_PROFILE = f"""
WITH {FLEET_CTES}
SELECT year, type, size_bucket, age_bucket, count(*) AS members, avg(x) AS mean_co2_per_km,
       if(min(x) = max(x), 0, stddev_pop(x)) AS std_co2_per_km,
       quantile_cont(x, 0.05) AS p05, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
       quantile_cont(x, 0.75) AS p75, quantile_cont(x, 0.95) AS p95
FROM comparable GROUP BY year, type, size_bucket, age_bucket
"""

ENTITY_RANKINGS = f"WITH {FLEET_CTES} SELECT entity_id, year, type, x AS co2_per_km, rank_in_type, rank_global FROM scored"

TOP_BOTTOM_ENTITIES = f"""
WITH {FLEET_CTES}
SELECT type, year, side, entity_id, operator_id,
       rank() OVER (PARTITION BY type, year, side ORDER BY if(side = 'top', x, -x)) AS rank, x AS co2_per_km
FROM (SELECT *, unnest(['top', 'bottom']) AS side FROM measured WHERE type IS NOT NULL)
QUALIFY rank <= 10
"""

STABLE_RANKINGS = f"""
WITH {FLEET_CTES},
steady AS (
    SELECT *, avg(x) OVER recent AS mean_3y FROM measured
    WINDOW recent AS (PARTITION BY entity_id ORDER BY year RANGE 2 PRECEDING)
    QUALIFY count(*) OVER recent = 3 AND mean_3y > 0 AND stddev_samp(x) OVER recent <= 0.1 * mean_3y
)
SELECT entity_id, year, type, x AS co2_per_km, mean_3y, count(*) OVER (PARTITION BY year, type) AS group_size,
       rank() OVER (PARTITION BY year, type ORDER BY x) AS rank_in_type
FROM steady WHERE type IS NOT NULL
QUALIFY group_size >= 20
"""
