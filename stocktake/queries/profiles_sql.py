"""DuckDB statements for the exact queries in ``profiles``."""

from stocktake.queries.common_sql import (
    COLUMNS,
    MEASURES,
    nan_to_null,
    number,
    percent,
    normalize_text,
    union,
    upper,
)

_TEXT_COLUMNS = ("code", "description", "uom", "mese_rif")
_NUMERIC_COLUMNS = (*MEASURES, "packs", "checked")
_STORED_COLUMNS = [*COLUMNS, "packs", "checked", "counted_at"]

STORED_VALUES_CTES = f"""
cells(colonna, row_id, text_value, number_value, time_value) AS (
  {union("SELECT '@', row_id, @, NULL::DOUBLE, NULL::TIMESTAMP FROM stored_inventory", _TEXT_COLUMNS)} UNION ALL
  {union(f"SELECT '@', row_id, NULL, {nan_to_null('@::DOUBLE')}, NULL FROM stored_inventory", _NUMERIC_COLUMNS)}
  UNION ALL SELECT 'counted_at', row_id, NULL, NULL, counted_at FROM stored_inventory
), stored_values AS (
  SELECT colonna, min(row_id) AS first_row_id, text_value, number_value, time_value, count(*) AS uses
  FROM cells WHERE text_value IS NOT NULL OR number_value IS NOT NULL OR time_value IS NOT NULL GROUP BY ALL
)"""

PROFILE_RAW_LINES = union(
    f"""
SELECT '@' AS colonna, count(DISTINCT @) AS cardinalita, count(*) - count(@) AS null_n,
       {percent("null_n", "count(*)")} AS null_pct,
       min(length(@))::INT AS min_length, max(length(@))::INT AS max_length,
       count({number("@")}) AS numbers, min({number("@")}) AS min, max({number("@")}) AS max
FROM stock_lines""",
    COLUMNS,
)

COLUMN_SUMMARIES = f"""
WITH {STORED_VALUES_CTES},
names AS (SELECT unnest({_STORED_COLUMNS}) AS colonna, (SELECT count(*) FROM stored_inventory) AS total)
SELECT list_position({_STORED_COLUMNS}, colonna) AS position, colonna,
       CASE WHEN colonna IN {MEASURES} THEN 'float' WHEN colonna = 'packs' THEN 'integer'
            WHEN colonna = 'checked' THEN 'boolean' WHEN colonna = 'counted_at' THEN 'datetime'
            ELSE 'string' END AS tipo,
       (total - coalesce(sum(uses), 0))::BIGINT AS null_n, {percent("null_n", "total")} AS null_pct,
       min(number_value) AS min, max(number_value) AS max
FROM names LEFT JOIN stored_values USING (colonna) GROUP BY colonna, total
"""

COLUMN_CARDINALITY = f"""
WITH {STORED_VALUES_CTES}
SELECT colonna, count(first_row_id) AS cardinalita
FROM unnest({_STORED_COLUMNS}) names(colonna) LEFT JOIN stored_values USING (colonna) GROUP BY colonna
"""

COLUMN_EXAMPLES = f"""
WITH {STORED_VALUES_CTES}
SELECT colonna, row_number() OVER (PARTITION BY colonna ORDER BY first_row_id)::INT AS position, first_row_id,
       left(text_value, 25) AS text_value, number_value, time_value
FROM stored_values QUALIFY position <= 5
"""

TOP_VALUES = f"""
WITH texts AS ({union(f"SELECT '@' AS colonna, {upper('@')} AS value FROM stored_inventory", _TEXT_COLUMNS)})
SELECT colonna, row_number() OVER (PARTITION BY colonna ORDER BY count(*) DESC, value)::INT AS position, value,
       count(*) AS conteggio, count(*) / sum(count(*)) OVER (PARTITION BY colonna) AS share
FROM texts WHERE value IS NOT NULL GROUP BY colonna, value QUALIFY position <= 10
"""

_UNPIVOTED_QUANTITIES = union(
    f"SELECT row_id, '@' AS colonna, code, mese_rif, {nan_to_null('@')} AS value FROM stored_inventory"
)

MEASURE_PROFILE_BY_MONTH = f"""
WITH profile AS (
  SELECT m.mese_rif, mese_n, colonna, count(*) - count(value) AS null_n, count(*) FILTER (value = 0) AS zeros,
         count(*) FILTER (value < 0) AS negatives, min(value) AS min, max(value) AS max, avg(value) AS mean,
         median(value) AS median
  FROM ({_UNPIVOTED_QUANTITIES}) q JOIN report_months m ON m.mese_rif = {normalize_text("q.mese_rif")} GROUP BY ALL
)
SELECT p.* EXCLUDE (mese_n), CASE WHEN earlier.median > 0 THEN p.median / earlier.median END AS median_ratio
FROM profile p LEFT JOIN profile earlier ON earlier.colonna = p.colonna AND earlier.mese_n = p.mese_n - 1
"""

QUANTITY_OUTLIERS = f"""
WITH centred AS (
  SELECT row_id, colonna, code, value, median(value) OVER w AS median
  FROM ({_UNPIVOTED_QUANTITIES}) WHERE code IS NOT NULL AND isfinite(value)
  WINDOW w AS (PARTITION BY code, colonna) QUALIFY count(*) OVER w >= 5
), spread AS (SELECT *, median(abs(value - median)) OVER (PARTITION BY code, colonna) AS mad FROM centred)
SELECT *, 0.6745 * (value - median) / mad AS score FROM spread WHERE mad >= 0.001 AND abs(score) > 3.5
"""
