"""DuckDB reference SQL for the queries in ``submissions``."""

from peerlens.plans.inputs_sql import FEED_CTES, MERGED_CTE, RECORD_COLUMNS, RECORDS_CTE

STORAGE_TRANSFORM = (
    f"WITH {FEED_CTES} SELECT submission_id, row_no, {RECORD_COLUMNS} FROM storable"
)

REPORT_ROWS_DEDUP = f"WITH {FEED_CTES} SELECT {RECORD_COLUMNS}, submission_id, row_no, versions FROM latest"

REPORT_ROWS_QUARANTINE = f"""
WITH {FEED_CTES},
vetted AS (
    SELECT *, [
        reason FOR reason IN [
            if(entity_id IS NULL, 'no_entity', NULL), if(year IS NULL, 'no_year', NULL),
            if(fuel IS NULL, 'no_fuel', NULL), if(co2 IS NULL, 'no_co2', NULL), if(km IS NULL, 'no_km', NULL),
            if(fuel < 0, 'negative_fuel', NULL), if(km = 0 AND fuel > 0, 'fuel_without_km', NULL)
        ] IF reason IS NOT NULL
    ] AS reasons
    FROM typed
)
SELECT submission_id, row_no, len(reasons) = 0 AS accepted, reasons FROM vetted
"""

KEY_CONFLICTS = f"""
WITH {FEED_CTES},
incoming AS (
    SELECT entity_id, year, count(*) AS incoming_rows, count(DISTINCT submission_id) AS submissions,
           min(submission_id) AS first_submission_id, incoming_rows > submissions AS repeated_in_submission
    FROM storable GROUP BY entity_id, year
),
checked AS (
    SELECT *, EXISTS (FROM entity_year WHERE entity_id = incoming.entity_id AND year = incoming.year) AS in_store
    FROM incoming
)
SELECT * FROM checked WHERE incoming_rows > 1 OR in_store
"""

MISSINGNESS_FLAGS = f"""
WITH {FEED_CTES}
SELECT submission_id, row_no, metric_a, metric_b,
       (metric_a IS NULL)::INT AS is_missing_metric_a, (metric_b IS NULL)::INT AS is_missing_metric_b,
       (fuel IS NULL)::INT AS is_missing_fuel, (km IS NULL)::INT AS is_missing_km
FROM typed
"""

MISSINGNESS_SIGNAL = f"""
WITH {FEED_CTES},
metrics AS (
    SELECT *, unnest(['metric_a', 'metric_b']) AS metric, unnest([metric_a IS NULL, metric_b IS NULL]) AS missing
    FROM latest WHERE type IS NOT NULL AND km > 0 AND fuel > 0
)
SELECT type, year, metric, count(*) AS records, avg(missing::INT) AS missing_rate,
       avg(co2 / km) FILTER (NOT missing) AS mean_reported, avg(co2 / km) FILTER (missing) AS mean_missing
FROM metrics GROUP BY type, year, metric
"""

ENTITY_YEAR_INSERT_NEW = f"""
WITH {RECORDS_CTE}, {FEED_CTES}
SELECT *, false AS inserted FROM records
UNION ALL
SELECT {RECORD_COLUMNS}, true FROM storable ANTI JOIN records USING (entity_id, year) WHERE version = 1
"""

ENTITY_YEAR_UPSERT = f"""
WITH {MERGED_CTE}
SELECT {RECORD_COLUMNS},
       CASE WHEN submission_id IS NULL THEN 'kept'
            WHEN EXISTS (FROM entity_year WHERE entity_id = merged.entity_id AND year = merged.year) THEN 'updated'
            ELSE 'inserted' END AS action
FROM merged
"""

ENTITY_YEAR_REPLACE = f"""
WITH {FEED_CTES}
SELECT year, count(id) AS rows_before, count(version) AS rows_after, count(id + version) AS keys_in_both,
       sum(latest.km) AS km_after
FROM entity_year FULL JOIN latest USING (entity_id, year) GROUP BY year
"""
