"""DuckDB SQL reference queries defining the expected results of the queries in ``store``."""

from peerlens.plans.exports_sql import ANNUAL_REPORT_EXPORT
from peerlens.plans.inputs_sql import ANOMALY_CTES, FLEET_CTES, RECORDS_CTE, TREND_CTES

INGESTION_SUMMARY = """
WITH operators AS (
    SELECT operator_id, count(*) AS count FROM entity_year WHERE operator_id IS NOT NULL
    GROUP BY operator_id ORDER BY count DESC, operator_id LIMIT 10
),
types AS (SELECT type, count(*) AS count FROM entity_year WHERE type IS NOT NULL GROUP BY type)
SELECT count(DISTINCT entity_id) AS total_entities,
       coalesce(list(DISTINCT year ORDER BY year), []) AS years_available,
       count(*) AS total_records,
       (SELECT count(*) FROM upload_log) AS uploads_log_count,
       (SELECT coalesce(list(operators ORDER BY count DESC, operator_id), []) FROM operators) AS top_operators,
       (SELECT coalesce(list(types ORDER BY count DESC, type), []) FROM types) AS type_distribution
FROM entity_year
"""

TYPE_STATISTICS = f"""
WITH {RECORDS_CTE}
SELECT type, count(*) AS records, avg(co2) AS avg_co2, avg(km) AS avg_km
FROM records WHERE type IS NOT NULL GROUP BY type
"""

ENTITY_COVERAGE = f"""
WITH {RECORDS_CTE}
SELECT entity_id, count(*) AS years_reported, min(year) AS first_year, max(year) AS last_year,
       last_year - first_year + 1 - count(DISTINCT year) AS missing_years,
       count(*) FILTER (km > 0 AND fuel > 0 AND co2 IS NOT NULL) AS usable_years,
       count(DISTINCT operator_id) AS operators, last(operator_id ORDER BY year) AS last_operator_id
FROM records GROUP BY entity_id
"""

UPLOAD_LOG_OUTCOMES = """
SELECT date_trunc('month', uploaded_at)::DATE AS month, count(*) AS attempts,
       count(*) FILTER (status = 'success') AS successful, count(*) FILTER (status = 'skipped') AS skipped,
       attempts - successful - skipped AS failed, count(*) FILTER (status = 'validation_failed') AS validation_failed,
       coalesce(sum(rows_ingested) FILTER (status = 'success'), 0)::BIGINT AS rows_ingested
FROM upload_log GROUP BY month
"""

TYPE_YEAR_LOOKUP = (
    f"WITH {RECORDS_CTE} SELECT * FROM records WHERE type = 'long-haul' AND year = 2023"
)

ENTITY_HISTORY_LOOKUP = f"""
WITH {RECORDS_CTE}
SELECT * FROM records
WHERE entity_id = (SELECT entity_id FROM records GROUP BY entity_id ORDER BY count(*) DESC, entity_id LIMIT 1)
ORDER BY year LIMIT 5
"""

PUBLISHED_SCORES_LOOKUP = f"""
WITH {FLEET_CTES}, {ANOMALY_CTES}, {TREND_CTES}, operator_ranks AS ({ANNUAL_REPORT_EXPORT})
SELECT entity_id, year, records.operator_id, records.type, scored.x AS co2_per_km, scored.percentile_co2,
       scored.rank_in_type, scored.rank_global, anomaly, last_year + 5 AS target_year,
       mean_x + slope * (last_year + 5 - mean_year) AS forecast, rank_in_year AS operator_rank
FROM records LEFT JOIN operator_ranks USING (operator_id, year) LEFT JOIN scored USING (entity_id, year)
LEFT JOIN flagged USING (entity_id, year) LEFT JOIN trends USING (entity_id)
WHERE records.operator_id = (
    SELECT operator_id FROM records WHERE operator_id IS NOT NULL
    GROUP BY operator_id ORDER BY count(*) DESC, operator_id LIMIT 1
)
"""

STORE_TABLE_COUNTS = """
SELECT stage, table_name, stage <> 'empty' AS table_exists,
       CASE WHEN table_name = 'entity_year' AND stage IN ('loaded', 'cleared') THEN (SELECT count(*) FROM entity_year)
            WHEN table_name = 'upload_log' AND stage = 'loaded' THEN (SELECT count(*) FROM upload_log)
            ELSE 0 END AS row_count
FROM (
    SELECT stage, unnest(['entity_year', 'features_entity_year', 'operator_year', 'upload_log']) AS table_name
    FROM unnest(['empty', 'created', 'loaded', 'cleared']) stages(stage)
)
"""

# The exact counts that ``fleet_counts_approx`` estimates.
EXACT_FLEET_COUNTS = """
SELECT ['type_year', 'type', 'year', 'all'][grouping(type, year) + 1] AS level, type, year,
       count(*) AS records, count(DISTINCT entity_id) AS entities, count(DISTINCT operator_id) AS operators
FROM entity_year GROUP BY CUBE (type, year)
"""
