"""SQL expressions and CTEs shared by the DuckDB reference queries."""

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"


def finite_or_null(value: str) -> str:
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def snap_to_zero(value: str) -> str:
    return f"CASE WHEN abs({value}) <= 1e-12 THEN 0 WHEN isfinite({value}) THEN {value} END"


def trim_whitespace(cell: str) -> str:
    return f"regexp_replace({cell}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def collapse_whitespace(cell: str) -> str:
    return (
        f"regexp_replace({trim_whitespace(cell)}, '{_WHITESPACE_PATTERN}+', ' ', 'g')"
    )


def text(cell: str) -> str:
    return f"CASE WHEN {trim_whitespace(cell)} NOT IN ('', 'nan', 'NaN', 'None', 'N/A', 'n/a') THEN {trim_whitespace(cell)} END"


def parse_number(cell: str) -> str:
    is_decimal = rf"regexp_full_match({trim_whitespace(cell)}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
    return f"CASE WHEN {is_decimal} THEN {finite_or_null(f'try_cast({trim_whitespace(cell)} AS DOUBLE)')} END"


def integer_or_null(value: str) -> str:
    return f"CASE WHEN {value} = floor({value}) THEN try_cast({value} AS INTEGER) END"


def percentile(value: str, partition_by: str) -> str:
    """Build a percentile rank expression: the rank, with ties averaged, divided by the non-null count."""
    rank = f"rank() OVER (PARTITION BY {partition_by} ORDER BY {value} NULLS LAST)"
    tie_count = f"count(*) OVER (PARTITION BY {partition_by}, {value})"
    non_null_count = f"count({value}) OVER (PARTITION BY {partition_by})"
    return f"CASE WHEN {value} IS NOT NULL THEN ({rank} + ({tie_count} - 1) / 2) / {non_null_count} END"


def zscore(partition_by: str) -> str:
    window = f"OVER (PARTITION BY {partition_by})"
    return f"CASE WHEN min(x) {window} < max(x) {window} THEN (x - avg(x) {window}) / stddev_pop(x) {window} END"


RECORDS_CTE = f"""
records AS (
    SELECT entity_id, year, operator_id, type, {finite_or_null("size")} AS size, age,
           {finite_or_null("fuel")} AS fuel, {finite_or_null("co2")} AS co2, {finite_or_null("km")} AS km
    FROM entity_year
)"""

# Compute peer scores and ranks from the ``records`` CTE. ``x`` is CO2 per km.
SCORING_CTES = f"""
normalized AS (
    SELECT *, co2 / km AS x, fuel / km AS fuel_per_km FROM records WHERE km > 0 AND fuel > 0
),
measured AS (SELECT * FROM normalized WHERE x IS NOT NULL),
described AS (SELECT * FROM measured WHERE type IS NOT NULL AND size IS NOT NULL AND age IS NOT NULL),
grouped AS (
    SELECT * EXCLUDE (edges),
           (size > edges[1])::INT + (size > edges[2])::INT + (size > edges[3])::INT AS size_bucket,
           CASE WHEN age BETWEEN 0 AND 100 THEN (age > 3)::INT + (age > 7)::INT + (age > 12)::INT END AS age_bucket,
           type || '/' || size_bucket || '/' || age_bucket AS peer_group
    FROM (SELECT *, (SELECT quantile_cont(size, [0.25, 0.5, 0.75]) FROM normalized) AS edges FROM normalized)
),
scored AS (
    SELECT *,
           if(peer_group IS NULL, NULL, count(x) OVER (PARTITION BY year, peer_group)) AS peer_count,
           if(peer_group IS NULL, NULL, {percentile("x", "year, peer_group")}) AS percentile_co2,
           if(peer_group IS NULL, NULL, {zscore("year, peer_group")}) AS zscore_co2,
           if(x IS NULL OR type IS NULL, NULL, rank() OVER (PARTITION BY year, type ORDER BY x)) AS rank_in_type,
           if(x IS NULL, NULL, rank() OVER (PARTITION BY year ORDER BY x)) AS rank_global
    FROM grouped
),
comparable AS (SELECT * FROM scored WHERE percentile_co2 IS NOT NULL)"""

FLEET_CTES = f"{RECORDS_CTE}, {SCORING_CTES}"

ANOMALY_CTES = """
baselines AS (
    SELECT *,
           if(count(*) OVER earlier = 3, avg(x) OVER earlier, NULL) AS rolling_mean,
           CASE WHEN count(*) OVER earlier < 3 THEN NULL
                WHEN min(x) OVER earlier = max(x) OVER earlier THEN 0
                ELSE stddev_samp(x) OVER earlier END AS rolling_std
    FROM scored WHERE x IS NOT NULL
    WINDOW earlier AS (PARTITION BY entity_id ORDER BY year ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
),
flagged AS (
    SELECT *,
           coalesce(rolling_std > 0 AND abs(x - rolling_mean) > 2 * rolling_std, false) AS self_flag,
           coalesce(percentile_co2 < 0.05 OR percentile_co2 > 0.95, false) AS peer_flag,
           self_flag AND peer_flag AS anomaly
    FROM baselines
)"""

TREND_CTES = """
trends AS (
    SELECT entity_id, count(*) AS points, max(year) AS last_year, avg(year) AS mean_year, avg(x) AS mean_x,
           regr_slope(x, year) AS slope, last(type ORDER BY year) AS type, last(x ORDER BY year) AS last_x
    FROM measured GROUP BY entity_id HAVING count(*) >= 2
),
crossings AS (
    SELECT entity_id, outlook.type, last_year, last_x, crossing_year,
           mean_x + slope * (crossing_year - mean_year) AS forecast, max_co2_per_km
    FROM (SELECT *, last_year + unnest(range(1, 11))::INT AS crossing_year FROM trends) outlook
    ASOF JOIN emission_limits limits ON outlook.type = limits.type AND crossing_year >= from_year
    WHERE forecast - max_co2_per_km > 1e-12
    QUALIFY crossing_year = min(crossing_year) OVER (PARTITION BY entity_id)
)"""

FEED_CTES = f"""
typed AS (
    SELECT * REPLACE ({integer_or_null("year")} AS year, {integer_or_null("age")} AS age)
    FROM (
        SELECT DISTINCT ON (submission_id, row_no) submission_id, row_no, received_at,
               if({text("entity_name")} IS NULL, NULL, md5(entity_name)[:12]) AS entity_id, {parse_number("year")} AS year,
               {text("operator_id")} AS operator_id, lower({text("type")}) AS type,
               {parse_number("size")} AS size, {parse_number("age")} AS age, {parse_number("fuel")} AS fuel, {parse_number("co2")} AS co2,
               {parse_number("km")} AS km, {parse_number("metric_a")} AS metric_a, {parse_number("metric_b")} AS metric_b
        FROM report_rows
    )
),
storable AS (
    SELECT *,
           row_number() OVER (PARTITION BY entity_id, year ORDER BY received_at, submission_id, row_no) AS version,
           count(*) OVER (PARTITION BY entity_id, year) AS versions
    FROM typed WHERE entity_id IS NOT NULL AND year IS NOT NULL AND co2 IS NOT NULL AND km IS NOT NULL
),
latest AS (SELECT * FROM storable WHERE version = versions)"""

RECORD_COLUMNS = "entity_id, year, operator_id, type, size, age, fuel, co2, km"

# The stored records after upserting the latest submitted row for each key.
MERGED_CTE = f"""
merged AS (
    WITH {RECORDS_CTE}, {FEED_CTES}
    SELECT *, NULL::BIGINT AS submission_id FROM records ANTI JOIN latest USING (entity_id, year)
    UNION ALL
    SELECT {RECORD_COLUMNS}, submission_id FROM latest
)"""
