"""DuckDB statements for the queries in ``jobs`` that do not parse workbooks."""

from stocktake.queries.cleaning_sql import PAIRED_METRICS_CTES
from stocktake.queries.common_sql import cleaning_ctes, expand_template, union, upper
from stocktake.queries.kpis_sql import KPI_CTES
from stocktake.queries.profiles_sql import (
    COLUMN_CARDINALITY,
    COLUMN_EXAMPLES,
    COLUMN_SUMMARIES,
    TOP_VALUES,
)

KPI_JOB = f"""
WITH {KPI_CTES}
SELECT 'DIO' AS result, mese_rif AS label, 'dio' AS measure, dio AS value FROM monthly
UNION ALL {union("SELECT 'turnover', mese_rif, '@', @ FROM monthly", ("turnover_m", "turnover_annuo"))}
UNION ALL {union("SELECT 'over_understock', classe, '@', @ FROM levels", ("conteggio", "percentuale"))}
UNION ALL {union("SELECT 'rotazione_classi', classe_rot, '@', @ FROM rotation", ("conteggio", "percentuale"))}
UNION ALL {union("SELECT 'headline', 'ALL', '@', @ FROM headline", ("turnover_periodo_annuo", "dio_medio"))}
"""

# DuckDB and Spark switch to scientific notation at different magnitudes, so this formatting only matches
# for typical quantities and floating-point residuals.
_EXAMPLE_TEXT_EXPR = """
CASE tipo WHEN 'integer' THEN number_value::BIGINT::VARCHAR WHEN 'boolean' THEN (number_value = 1)::VARCHAR
          WHEN 'float' THEN upper((number_value + 0)::VARCHAR) ELSE coalesce(text_value, time_value::VARCHAR) END"""

DICTIONARY_JOB = f"""
WITH summaries AS ({COLUMN_SUMMARIES}), cardinalities AS ({COLUMN_CARDINALITY}),
examples AS (
  SELECT colonna, string_agg({_EXAMPLE_TEXT_EXPR}, ', ' ORDER BY first_row_id) AS esempi
  FROM ({COLUMN_EXAMPLES}) JOIN summaries USING (colonna) GROUP BY colonna
), units AS (
  SELECT 'uom' AS colonna, coalesce(string_agg(value, ', ' ORDER BY position), '') AS valori_top10
  FROM ({TOP_VALUES}) top WHERE top.colonna = 'uom'
), months AS (
  SELECT 'mese_rif' AS colonna, coalesce(string_agg(mese_rif, ', ' ORDER BY mese_n), '') AS valori_ordine
  FROM report_months WHERE mese_rif IN (SELECT {upper("mese_rif")} FROM stored_inventory)
)
SELECT position, colonna, coalesce(descrizione, '') AS descrizione, tipo, coalesce(unita, '') AS unita,
       coalesce(cardinalita, 0) AS cardinalita, null_n, null_pct, coalesce(esempi, '') AS esempi,
       coalesce(regole, '') AS regole, '' AS note, min, max, valori_top10, valori_ordine
FROM summaries
{expand_template("LEFT JOIN @ USING (colonna)", ("column_catalogue", "cardinalities", "examples", "units", "months"), " ")}
"""

DATASET_HANDOVER = f"""
WITH {cleaning_ctes()},
loaded AS (SELECT * REPLACE (CASE WHEN code NOT IN ('', 'NA', 'NULL') THEN code END AS code) FROM cleaned)
SELECT mese_rif, count(*) AS righe, count(*) - count(code) AS null_codes, count(DISTINCT code) AS codici_unici,
       {expand_template("sum(@) AS @_tot")}, {expand_template("first(@ ORDER BY src_idx, row_idx) AS first_@", ("src_idx", "row_idx"))}
FROM loaded GROUP BY mese_rif
"""

QA_SUMMARY_CSV = f"""
WITH {PAIRED_METRICS_CTES}
SELECT row_number() OVER (ORDER BY metric)::INT AS position, metric, NULL::BIGINT AS "before", "after", "after" AS delta
FROM later
UNION ALL SELECT 8 + row_number() OVER (ORDER BY metric)::INT, metric, "before", NULL, -"before" FROM earlier
"""
