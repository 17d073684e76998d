"""DuckDB statements for the queries in ``comparison``."""

from stocktake.queries.common_sql import (
    MEASURES,
    code,
    expand_template,
    nan_to_null,
    normalize_text,
)
from stocktake.queries.ingest_sql import RESOLVED_HEADERS_CTES

_COUNT_COLUMNS = ("righe", "valori_nulli", "duplicati", "negativi")
_STORED_DATA_COLUMNS = (
    "code",
    "description",
    "uom",
    *MEASURES,
    "packs",
    "checked",
    "counted_at",
)

_STATS_CTES = """
sheet_rows AS (
  SELECT sheet_id, count(value) AS filled,
         coalesce(list((col_idx, kind, value) ORDER BY col_idx) FILTER (value IS NOT NULL), []) AS content
  FROM sheet_cells WHERE row_idx > 0 GROUP BY sheet_id, row_idx
), sheet_columns AS (
  SELECT sheet_id,
         if(bool_and(kind = 'number') FILTER (row_idx > 0 AND value IS NOT NULL),
            count(*) FILTER (row_idx > 0 AND try_cast(value AS DOUBLE) < 0), 0) AS negatives
  FROM sheet_cells GROUP BY sheet_id, col_idx
), stats AS (
  SELECT sheet_id, folder, file, coalesce(height, 0) AS righe,
         coalesce(height * width - filled, 0)::BIGINT AS valori_nulli, coalesce(height - contents, 0) AS duplicati,
         coalesce(negatives, 0)::BIGINT AS negativi
  FROM sheets
  LEFT JOIN (SELECT sheet_id, count(*) AS height, sum(filled) AS filled, count(DISTINCT content) AS contents
             FROM sheet_rows GROUP BY sheet_id) USING (sheet_id)
  LEFT JOIN (SELECT sheet_id, count(*) AS width, sum(negatives) AS negatives
             FROM sheet_columns GROUP BY sheet_id) USING (sheet_id)
)"""

_COMPARISON_CTES = f"""{_STATS_CTES},
compared AS (
  SELECT file, {expand_template("coalesce(r.@, 0) AS @_raw", _COUNT_COLUMNS)}, {expand_template("coalesce(c.@, 0) AS @_clean", _COUNT_COLUMNS)}
  FROM (FROM stats WHERE folder = 'raw') r FULL JOIN (FROM stats WHERE folder = 'clean') c USING (file)
)"""

FILE_STATS = f"WITH {_STATS_CTES} SELECT * FROM stats"

COMPARE_FILE_STATS = f"WITH {_COMPARISON_CTES} SELECT * FROM compared"

COMPARISON_SERIES = f"""
WITH {_COMPARISON_CTES}
SELECT CASE WHEN series LIKE 'righe%' THEN 'righe' WHEN series LIKE 'valori%' THEN 'nulli'
            ELSE 'duplicati_negativi' END AS chart,
       dense_rank() OVER (ORDER BY file) AS position, file, series, value
FROM (UNPIVOT compared ON COLUMNS(* EXCLUDE (file)) INTO NAME series VALUE "value")
"""

TYPED_TABLE_STATS = f"""
WITH typed AS (SELECT * REPLACE ({expand_template(f"{nan_to_null('@')} AS @")}) FROM stored_inventory)
SELECT coalesce({normalize_text("mese_rif")}, '') AS mese, count(*) AS righe,
       {expand_template("count(*) FILTER (@ IS NULL)", _STORED_DATA_COLUMNS, " + ")} AS valori_nulli,
       count(*) - count(DISTINCT ({expand_template("@", _STORED_DATA_COLUMNS)})) AS duplicati,
       {expand_template("count(*) FILTER (@ < 0)", (*MEASURES, "packs"), " + ")} AS negativi
FROM typed GROUP BY 1
"""

ROWS_LOST_IN_PRECLEANING = f"""
WITH {RESOLVED_HEADERS_CTES},
code_columns AS (
  SELECT sheet_id, folder, file, col_idx FROM sheets JOIN resolved USING (sheet_id)
  WHERE target = 'code' AND col_idx IS NOT NULL AND folder IN ('raw', 'clean')
  QUALIFY count(*) OVER (PARTITION BY file) = 2
), counts AS (
  SELECT file, {code("value")} AS code, count(*) FILTER (folder = 'raw') AS righe_raw,
         count(*) FILTER (folder = 'clean') AS righe_clean
  FROM sheet_cells JOIN code_columns USING (sheet_id, col_idx) WHERE row_idx > 0 GROUP BY 1, 2
)
SELECT *, CASE WHEN righe_clean = 0 THEN 'lost' WHEN righe_raw = 0 THEN 'added'
               WHEN righe_clean < righe_raw THEN 'fewer' ELSE 'more' END AS status
FROM counts WHERE code <> '' AND righe_raw <> righe_clean
"""

IDENTICAL_SHEETS = """
WITH contents AS (
  SELECT sheet_id, list((row_idx, col_idx, kind, value) ORDER BY row_idx, col_idx) AS content
  FROM sheet_cells WHERE value IS NOT NULL GROUP BY sheet_id HAVING max(row_idx) > 0
)
SELECT sheet_id, folder, file, mese_rif, min(sheet_id) OVER w AS first_sheet_id, count(*) OVER w AS copies,
       count(DISTINCT mese_rif) OVER w AS n_months
FROM sheets JOIN contents USING (sheet_id) WINDOW w AS (PARTITION BY content) QUALIFY copies > 1
"""
