"""DuckDB statements for the queries in ``cleaning``."""

from stocktake.queries.common_sql import (
    COLUMNS,
    cleaning_ctes,
    code,
    expand_template,
    nan_to_null,
    number,
    is_missing_unit,
    strip,
    normalize_text,
    union,
    unit,
)


def _metric_aggregates(value: str) -> str:
    return f"""count(*) AS "rows", count(*) - count(DISTINCT (code, description, mese_rif)) AS dups,
    {expand_template(f"count(*) FILTER ({value} IS NULL) AS null_@")}, {expand_template(f"count(*) FILTER ({value} < 0) AS neg_@")}"""


PAIRED_METRICS_CTES = f"""{cleaning_ctes()},
earlier AS (UNPIVOT (SELECT {_metric_aggregates(number("@"))} FROM stock_lines) ON COLUMNS(*) INTO NAME metric VALUE "before"),
later AS (UNPIVOT (SELECT {_metric_aggregates("@")} FROM cleaned) ON COLUMNS(*) INTO NAME metric VALUE "after")"""

CLEAN_INVENTORY = f"WITH {cleaning_ctes()} SELECT * FROM cleaned"

NORMALIZED_LINES = f"""
SELECT src_idx, row_idx, {code("code")} AS code, description, {unit("uom")} AS uom,
       {expand_template(f"if({number('@')} < 0, 0, {number('@')}) AS @")}, {normalize_text("s.mese_rif")} AS mese_rif, mese_n
FROM stock_lines s LEFT JOIN report_months m ON m.mese_rif = {normalize_text("s.mese_rif")}
"""

DEDUP_KEEP_FIRST = """
SELECT * FROM stored_inventory QUALIFY row_id = min(row_id) OVER (PARTITION BY code, description, mese_rif)
"""

ROW_COUNTS = "SELECT mese_rif, count(*) AS righe FROM stock_lines GROUP BY mese_rif"

QUALITY_METRICS = f"""
SELECT 'stored' AS stage, *
FROM (UNPIVOT (SELECT {_metric_aggregates(nan_to_null("@"))} FROM stored_inventory) ON COLUMNS(*) INTO NAME metric VALUE "value")
"""

QA_SUMMARY_PAIRED = f"""
WITH {PAIRED_METRICS_CTES} SELECT *, "after" - "before" AS delta FROM earlier JOIN later USING (metric)
"""

QUALITY_BY_SHEET = f"""
WITH {cleaning_ctes()},
given AS (SELECT src_idx, {_metric_aggregates(number("@"))} FROM stock_lines GROUP BY src_idx)
SELECT * RENAME ("rows" AS righe), (SELECT count(*) FROM cleaned c WHERE c.src_idx = given.src_idx) AS rows_kept
FROM given
"""

NULLS_PER_COLUMN = f"WITH {cleaning_ctes()}" + union(
    f"""
SELECT list_position({list(COLUMNS)}, '@') AS position, '@' AS colonna,
       (SELECT count(*) - count(@) FROM stock_lines) AS null_before, count(*) - count(@) AS null_count FROM cleaned""",
    COLUMNS,
)

PREVIEW_ROWS = f"""
WITH {cleaning_ctes()}
SELECT row_number() OVER (ORDER BY src_idx, row_idx)::INT AS position, * FROM cleaned QUALIFY position <= 15
"""

DROPPED_DUPLICATES = f"""
WITH {cleaning_ctes()}
SELECT src_idx, row_idx, code, mese_rif, stock, real, outgoing,
       first_value(src_idx) OVER w AS kept_src_idx, first_value(row_idx) OVER w AS kept_row_idx,
       {expand_template("@ <> first_value(@) OVER w", separator=" OR ")} AS conflicting,
       spelling IS DISTINCT FROM first_value(spelling) OVER w AS respelled
FROM valued WINDOW w AS (PARTITION BY code, description, mese_rif ORDER BY src_idx, row_idx)
QUALIFY row_number() OVER w > 1
"""

_MEASURE_REASONS = union(
    f"""
  SELECT mese_rif, src_idx, '@', CASE WHEN @ IS NULL THEN 'missing' WHEN {number("@")} IS NULL THEN 'unparseable'
                                      WHEN {number("@")} < 0 THEN 'clamped' END FROM stock_lines"""
)

CLEANING_CHANGES = f"""
WITH reasons(mese_rif, src_idx, colonna, reason) AS (
  SELECT mese_rif, src_idx, 'code', CASE WHEN code IS NULL OR code = {code("code")} THEN NULL
         WHEN {code("code")} IS NULL THEN 'nulled' WHEN {code("code")} = '' THEN 'emptied' ELSE 'respelled' END
  FROM stock_lines
  UNION ALL
  SELECT mese_rif, src_idx, 'uom',
         CASE WHEN {is_missing_unit("uom")} THEN 'defaulted' WHEN uom <> {normalize_text("uom")} THEN 'respelled' END
  FROM stock_lines
  UNION ALL {_MEASURE_REASONS}
)
SELECT mese_rif, colonna, reason, count(*) AS n_values, count(DISTINCT src_idx) AS n_sheets
FROM reasons WHERE reason IS NOT NULL GROUP BY ALL
"""

UNPARSEABLE_VALUES = f"""
WITH texts AS ({union("SELECT src_idx, row_idx, '@' AS colonna, @ AS value FROM stock_lines")})
SELECT colonna, regexp_replace(value, '[0-9]+', '9', 'g') AS shape, count(*) AS n_values,
       count(DISTINCT value) AS n_distinct, count(DISTINCT src_idx) AS n_sheets,
       first(value ORDER BY src_idx, row_idx) AS example
FROM texts WHERE value IS NOT NULL AND {number("value")} IS NULL GROUP BY 1, 2
"""

CODE_COLLISIONS = f"""
WITH spelled AS (
  SELECT {code("s.code")} AS code, s.code AS spelling, description, count(*) OVER (PARTITION BY s.code) AS uses
  FROM stock_lines s
)
SELECT code, count(DISTINCT spelling) AS n_spellings, count(*) AS righe,
       first(spelling ORDER BY uses DESC, spelling) AS main_spelling, max(uses) AS main_rows,
       count(DISTINCT description) AS n_descriptions
FROM spelled WHERE code IS NOT NULL GROUP BY code HAVING n_spellings > 1
"""

DUPLICATE_POLICY_EFFECT = f"""
WITH {cleaning_ctes()},
kept AS (
  SELECT 'first' AS policy, * FROM cleaned
  UNION ALL BY NAME SELECT 'all' AS policy, * FROM valued
  UNION ALL BY NAME SELECT 'last' AS policy, * FROM valued
  QUALIFY row_number() OVER (PARTITION BY code, description, mese_rif ORDER BY src_idx DESC, row_idx DESC) = 1
)
SELECT policy, m.mese_rif, count(*) AS righe, sum(outgoing) AS consumo_tot, avg((stock + real) / 2) AS stock_med,
       if(stock_med > 0, 12 * consumo_tot / stock_med, 0) AS turnover_annuo
FROM kept JOIN report_months m ON m.mese_rif = {normalize_text("kept.mese_rif")} GROUP BY policy, m.mese_rif
"""

BALANCE_CHECK = f"""
WITH numbers AS (SELECT DISTINCT src_idx, row_idx, code, mese_rif, {expand_template(f"{number('@')} AS @")} FROM stock_lines)
SELECT *, (stock - real) - outgoing AS gap FROM numbers WHERE abs(gap) > 0.001
"""

QUARANTINE_LINES = f"""
SELECT DISTINCT src_idx, row_idx, {expand_template("@", COLUMNS)},
       concat_ws(',', if({code("code")} <> '', NULL, 'code'), if(description IS NULL, 'description', NULL),
                 if({unit("uom")} = 'KG', NULL, 'uom'), {expand_template(f"if({number('@')} >= 0, NULL, '@')")},
                 if(mese_n IS NULL, 'mese_rif', NULL)) AS broken
FROM stock_lines LEFT JOIN report_months USING (mese_rif) WHERE broken <> ''
"""

MONTH_COVERAGE = """
SELECT mese_rif AS mese, mese_n, righe, codici_unici
FROM report_months LEFT JOIN (
  SELECT mese_rif, count(*) AS righe, count(DISTINCT code) AS codici_unici FROM stored_inventory GROUP BY mese_rif
) USING (mese_rif)
"""

RULE_VIOLATIONS = f"""
WITH checks AS (
  SELECT row_id, regexp_full_match(code, '[A-Z0-9]+') AS code, description IS NOT NULL AS description,
         uom = 'KG' AS uom, {expand_template("@ >= 0 AND NOT isnan(@) AS @")},
         mese_rif IN (SELECT mese_rif FROM report_months) AS mese_rif
  FROM stored_inventory
)""" + union(
    """
SELECT '@' AS colonna, count(*) AS checked_rows, count(*) FILTER (@ IS NOT TRUE) AS violations,
       min(row_id) FILTER (@ IS NOT TRUE) AS first_row_id FROM checks""",
    COLUMNS,
)

FILL_INVENTORY_GAPS = f"""
WITH {cleaning_ctes()},
kept AS (
  SELECT DISTINCT src_idx, row_idx, c.code, c.description, c.mese_rif, {strip("lower(c.description)")} AS wording,
         {expand_template(f"{number('s.@')} AS @")}
  FROM cleaned c JOIN stock_lines s USING (src_idx, row_idx)
), agreed AS (
  SELECT wording, min(code) AS only_code FROM kept WHERE code <> '' AND wording <> ''
  GROUP BY wording HAVING count(DISTINCT code) = 1
), completed AS (
  SELECT *, 1 = row_number() OVER (
    PARTITION BY coalesce(only_code, code), description, mese_rif ORDER BY src_idx, row_idx
  ) AS stored
  FROM kept LEFT JOIN agreed USING (wording)
), balances AS (
  SELECT *, 'stock' AS colonna, real AS a, outgoing AS b, a + b AS balance FROM completed WHERE stock IS NULL
  UNION ALL SELECT *, 'real', stock, outgoing, stock - outgoing FROM completed WHERE real IS NULL
  UNION ALL SELECT *, 'outgoing', stock, real, stock - real FROM completed WHERE outgoing IS NULL
)
SELECT src_idx, row_idx, 'code' AS colonna, only_code AS filled_code, NULL::DOUBLE AS filled_quantity, stored
FROM completed WHERE coalesce(code, '') = ''
UNION ALL
SELECT src_idx, row_idx, colonna, NULL, if(least(a, b, balance) >= 0 AND isfinite(balance), balance, NULL), stored
FROM balances
"""
