"""DuckDB reference SQL for the queries in ``publications``."""

from peerlens.plans.inputs_sql import (
    parse_number,
    collapse_whitespace,
    text,
    trim_whitespace,
    integer_or_null,
)

_SHEET_CTES = rf"""
positions AS (
    SELECT sheet_id, unnest(range(max(len(cells))))::INT AS col_no FROM publication_rows GROUP BY sheet_id
),
merged_headers AS (
    SELECT sheet_id, col_no, row_no,
           last_value(nullif(cells[col_no + 1], '') IGNORE NULLS) OVER (PARTITION BY sheet_id, row_no ORDER BY col_no)
           AS cell
    FROM positions JOIN publication_rows USING (sheet_id) WHERE row_no IN (0, 1, 2)
),
titles AS (
    SELECT sheet_id, col_no,
           coalesce(string_agg(part, ' | ' ORDER BY row_no) FILTER (part <> '' AND part NOT ILIKE 'unnamed:%'), 'col')
           AS title
    FROM positions LEFT JOIN (SELECT *, {collapse_whitespace("cell")} AS part FROM merged_headers) USING (sheet_id, col_no)
    GROUP BY sheet_id, col_no
),
named AS (
    SELECT sheet_id, col_no, if(nth = 1, title, title || '__' || nth) AS column_name,
           {trim_whitespace("split_part(column_name, '|', 1)")} AS top_group
    FROM (SELECT *, row_number() OVER (PARTITION BY sheet_id, title ORDER BY col_no) AS nth FROM titles)
),
data_cells AS (
    SELECT named.*, row_no, {text("cells[col_no + 1]")} AS cell
    FROM publication_rows JOIN named USING (sheet_id) WHERE row_no >= 3
    QUALIFY count(cell) OVER (PARTITION BY sheet_id, row_no) > 0
        AND count(cell) OVER (PARTITION BY sheet_id, col_no) > 0
),
layout AS (
    SELECT sheet_id, col_no, column_name, top_group, count(*)::INT AS sampled_rows,
           count({parse_number("cell")})::INT AS numeric_cells, numeric_cells / sampled_rows AS numeric_ratio,
           5 * numeric_cells >= 4 * sampled_rows AS is_numeric
    FROM (FROM data_cells QUALIFY dense_rank() OVER (PARTITION BY sheet_id ORDER BY row_no) <= 200)
    GROUP BY sheet_id, col_no, column_name, top_group
),
cleaned AS (
    SELECT data_cells.*, is_numeric, if(is_numeric, NULL, cell) AS text_value,
           if(is_numeric, {parse_number("replace(cell, ',', '')")}, NULL) AS number_value
    FROM data_cells JOIN layout USING (sheet_id, col_no)
),
roles AS (
    SELECT sheet_id, col_no, role, column_name, col_no = min(col_no) OVER (PARTITION BY sheet_id, role) AS is_first
    FROM (
        SELECT *, unnest(['imo', 'ship_name', 'company', 'verifier']) AS role,
               unnest(['(^|[^\pL\pN_])imo($|[^\pL\pN_])', 'ship name|name of ship', 'company', 'verifier']) AS pattern
        FROM layout
    )
    WHERE regexp_matches(lower(column_name), pattern)
),
listings AS (
    SELECT sheet_id, row_no, imo::BIGINT::VARCHAR AS imo_number
    FROM (
        SELECT sheet_id, row_no, {parse_number("replace(cell, ',', '')")} AS imo
        FROM cleaned JOIN roles USING (sheet_id, col_no) WHERE role = 'imo' AND is_first
    )
    WHERE imo = floor(imo) AND abs(imo) < 1e15
),
vessels AS (
    SELECT imo_number, cell AS ship_name, sheet_id, row_no
    FROM listings
    LEFT JOIN (FROM cleaned JOIN roles USING (sheet_id, col_no) WHERE role = 'ship_name' AND is_first)
    USING (sheet_id, row_no)
    QUALIFY row_number() OVER (PARTITION BY imo_number ORDER BY sheet_id, row_no) = 1
),
companies AS (
    SELECT sheet_id, row_no, col_no, imo_number, column_name, text_value, number_value
    FROM cleaned JOIN listings USING (sheet_id, row_no) WHERE lower(top_group) = 'company'
)"""

GRID_DATA_START = f"""
SELECT *, row_number() OVER (PARTITION BY sheet_id ORDER BY score DESC, row_no) = 1 AS is_best
FROM (
    SELECT sheet_id, row_no, len([cell FOR cell IN cells IF {parse_number("cell")} IS NOT NULL])::INT AS score
    FROM publication_rows
)
"""

GRID_HEADER_NAMES = f"WITH {_SHEET_CTES} SELECT * FROM named"

GRID_COLUMN_GROUPS = f"""
WITH {_SHEET_CTES}
SELECT sheet_id, top_group, count(*)::INT AS n_cols,
       (row_number() OVER (PARTITION BY sheet_id ORDER BY count(*) DESC, top_group))::INT AS position,
       list(column_name ORDER BY col_no)[:12] AS example_columns
FROM layout GROUP BY sheet_id, top_group
"""

GRID_COLUMN_ROLES = f"WITH {_SHEET_CTES} SELECT * FROM roles"

GRID_NUMERIC_COLUMNS = (
    f"WITH {_SHEET_CTES} SELECT * EXCLUDE (column_name, top_group) FROM layout"
)

GRID_COERCION_AUDIT = f"""
WITH {_SHEET_CTES}
SELECT sheet_id, col_no, row_no, cell AS raw_value, count(*) OVER (PARTITION BY sheet_id, col_no) AS failed_cells
FROM cleaned WHERE is_numeric AND cell IS NOT NULL AND number_value IS NULL
QUALIFY row_number() OVER (PARTITION BY sheet_id, col_no ORDER BY row_no) <= 20
"""

GRID_NULL_PROFILE = f"""
WITH {_SHEET_CTES},
counted AS (
    SELECT sheet_id, col_no, count(*) - count(text_value) - count(number_value) AS null_cells,
           null_cells / count(*) AS null_rate
    FROM cleaned GROUP BY sheet_id, col_no
)
SELECT sheet_id, col_no, (row_number() OVER (PARTITION BY sheet_id ORDER BY null_cells DESC, col_no))::INT AS position,
       null_cells, null_rate
FROM counted QUALIFY position <= 15
"""

GRID_GAP_FILL = f"""
WITH {_SHEET_CTES},
modes AS (
    SELECT sheet_id, col_no, text_value AS most_frequent FROM cleaned WHERE text_value IS NOT NULL
    GROUP BY sheet_id, col_no, text_value
    QUALIFY row_number() OVER (PARTITION BY sheet_id, col_no ORDER BY count(*) DESC, text_value) = 1
)
SELECT sheet_id, row_no, col_no, coalesce(text_value, most_frequent) AS text_value,
       coalesce(number_value, median(number_value) OVER (PARTITION BY sheet_id, col_no)) AS number_value,
       cleaned.text_value IS NULL AND cleaned.number_value IS NULL AS was_filled
FROM cleaned LEFT JOIN modes USING (sheet_id, col_no)
"""

PUBLICATION_CLEAN = f"""
WITH {_SHEET_CTES}
SELECT sheet_id, row_no, col_no, column_name, text_value, number_value FROM cleaned
"""

VESSEL_VIEW = f"WITH {_SHEET_CTES} SELECT * FROM vessels"

COMPANY_VIEW = f"WITH {_SHEET_CTES} SELECT * FROM companies"

VESSEL_COMPANY_LINK = f"""
WITH {_SHEET_CTES},
named_companies AS (
    SELECT imo_number, sheet_id AS listed_in, text_value AS company FROM companies
    QUALIFY col_no = min(col_no) OVER (PARTITION BY sheet_id) AND company IS NOT NULL
)
SELECT imo_number, company, ship_name, count(company) AS listings,
       min(listed_in) AS first_sheet_id, max(listed_in) AS last_sheet_id
FROM vessels LEFT JOIN named_companies USING (imo_number) GROUP BY imo_number, company, ship_name
"""

_YEARLY_METRIC_COLUMNS = ", ".join(
    f"{parse_number(f"replace(arg_min_null(cell, col_no) FILTER (title = '{title}'), ',', '')")} AS {name}"
    for name, title in {
        "year": "Year",
        "deadweight": "Deadweight [t]",
        "fuel": "Fuel burnt [t]",
        "co2": "CO₂ emitted [t]",
        "miles": "Distance [nm]",
    }.items()
)

VESSEL_YEAR_BUILD = f"""
WITH {_SHEET_CTES},
figures AS (
    SELECT sheet_id, row_no, arg_min_null(text_value, col_no) FILTER (lower(top_group) = 'company') AS company,
           arg_min_null(cell, col_no) FILTER (title = 'Class') AS ship_class, {_YEARLY_METRIC_COLUMNS}
    FROM (SELECT *, {trim_whitespace("split_part(column_name, '|', -1)")} AS title FROM cleaned) GROUP BY sheet_id, row_no
)
SELECT imo_number, year, company, ship_class, deadweight, fuel, co2, miles, sheet_id, row_no,
       count(*) OVER (PARTITION BY imo_number, year) AS listings
FROM (SELECT * REPLACE ({integer_or_null("year")} AS year) FROM figures) JOIN listings USING (sheet_id, row_no)
WHERE year IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY imo_number, year ORDER BY sheet_id, row_no) = 1
"""

PUBLICATION_SHEET_TABLES = f"""
WITH {_SHEET_CTES},
renamed AS (
    SELECT *, if(row_number() OVER (PARTITION BY sheet_id, row_no, lower(column_name) ORDER BY col_no) > 1
                 OR lower(column_name) = 'row_no', column_name || ' (column ' || col_no || ')', column_name) AS name
    FROM cleaned
)
SELECT sheet_id, row_no, list(name ORDER BY col_no) AS column_names,
       map_from_entries(coalesce(list((name, number_value) ORDER BY col_no) FILTER (is_numeric), [])) AS numbers,
       map_from_entries(coalesce(list((name, text_value) ORDER BY col_no) FILTER (NOT is_numeric), [])) AS texts
FROM renamed GROUP BY sheet_id, row_no
"""
