"""DuckDB statements for the queries in ``ingest`` that do not parse workbooks."""

from stocktake.queries.common_sql import COLUMNS, expand_template, strip

RESOLVED_HEADERS_CTES = f"""
spellings AS (
  SELECT sheet_id, value AS header, min(col_idx) AS col_idx, {strip("lower(value)")} AS folded
  FROM sheet_cells WHERE row_idx = 0 AND value IS NOT NULL GROUP BY sheet_id, value
), names AS (
  SELECT sheet_id, folded, min(col_idx) AS place, max(col_idx) AS source, arg_max(header, col_idx) AS spelling
  FROM spellings GROUP BY sheet_id, folded
), best AS (
  SELECT sheet_id, target, source, spelling, folded = candidate AS is_exact
  FROM names JOIN header_synonyms ON contains(folded, candidate)
  QUALIFY row_number() OVER (PARTITION BY sheet_id, target ORDER BY NOT is_exact, if(is_exact, priority, place)) = 1
), resolved AS (
  SELECT sheet_id, target,
         CASE is_exact WHEN true THEN 'exact' WHEN false THEN 'substring' ELSE 'none' END AS match_kind,
         source AS col_idx, spelling AS header
  FROM (SELECT sheet_id, unnest((SELECT list(DISTINCT target) FROM header_synonyms)) AS target FROM sheets)
  LEFT JOIN best USING (sheet_id, target)
)"""

INTEGRATED_SHEETS_CTES = f"""{RESOLVED_HEADERS_CTES},
integrated AS (
  SELECT sheet_id, row_idx, {expand_template("max(value) FILTER (target = '@') AS @", COLUMNS[:-1])}, mese_rif
  FROM sheet_cells JOIN sheets USING (sheet_id) LEFT JOIN resolved USING (sheet_id, col_idx)
  WHERE row_idx > 0 AND folder = 'clean' AND mese_rif IS NOT NULL
  GROUP BY sheet_id, row_idx, mese_rif
)"""

MANIFEST_CHECK = """
WITH listed AS (SELECT *, unnest(['raw', 'clean']) AS folder FROM load_manifest),
present AS (
  SELECT split_part(path, '/', 1) AS folder, split_part(path, '/', 2) AS file, modified_at
  FROM workbooks WHERE regexp_full_match(path, '(raw|clean)/[^/]*')
)
SELECT folder, file,
       CASE WHEN modified_at IS NULL THEN 'missing' WHEN src_idx IS NULL THEN 'unlisted' ELSE 'ok' END AS status,
       src_idx, mese_rif, modified_at
FROM listed FULL JOIN present USING (folder, file)
WHERE src_idx IS NOT NULL OR file LIKE '%.xlsx'
"""

RESOLVE_HEADERS = f"WITH {RESOLVED_HEADERS_CTES} SELECT * FROM resolved"

INTEGRATE_SHEETS = f"WITH {INTEGRATED_SHEETS_CTES} SELECT * FROM integrated"

INTEGRATE_CSV_EXPORTS = f"""
WITH {INTEGRATED_SHEETS_CTES} SELECT * REPLACE ({expand_template("nullif(@, '') AS @", COLUMNS[:-1])}) FROM integrated
"""

HEADER_MAPPING_AUDIT = f"""
WITH {RESOLVED_HEADERS_CTES},
headed AS (
  SELECT sheet_id, col_idx, max(value) FILTER (row_idx = 0) AS name, count(value) FILTER (row_idx > 0) AS filled
  FROM sheet_cells JOIN sheets USING (sheet_id) GROUP BY sheet_id, col_idx HAVING name IS NOT NULL
)
SELECT {strip("lower(name)")} AS header_norm, coalesce(target, 'none') AS target,
       coalesce(match_kind, 'none') AS match_kind, count(DISTINCT sheet_id) AS n_sheets, count(*) AS n_columns,
       sum(filled)::BIGINT AS filled_cells
FROM headed LEFT JOIN resolved USING (sheet_id, col_idx) GROUP BY 1, 2, 3
"""

SHEET_COLUMN_TYPES = """
WITH heights AS (SELECT sheet_id, count(DISTINCT row_idx) FILTER (row_idx > 0) AS height FROM sheet_cells GROUP BY 1),
cells AS (SELECT *, row_idx > 0 AND value IS NOT NULL AS filled FROM sheet_cells JOIN heights USING (sheet_id))
SELECT sheet_id, col_idx, max(value) FILTER (row_idx = 0) AS header,
       CASE WHEN height = 0 THEN 'string'
            WHEN count(*) FILTER (filled AND kind = 'number' AND regexp_full_match(value, '-?[0-9]+')) = height
              THEN 'integer'
            WHEN count(*) FILTER (filled AND kind <> 'number') = 0 THEN 'float'
            WHEN count(*) FILTER (filled AND kind = 'boolean') = height THEN 'boolean'
            WHEN count(*) FILTER (filled AND kind <> 'datetime') = 0 THEN 'datetime' ELSE 'string' END AS tipo,
       height - count(*) FILTER (filled) AS null_n, count(*) FILTER (filled AND kind = 'number') AS numbers,
       count(DISTINCT (kind, value)) FILTER (filled) AS cardinalita
FROM cells GROUP BY sheet_id, col_idx, height
"""
