"""DuckDB statements for the queries in ``kpis``."""

from stocktake.queries.common_sql import (
    ITEMS_CTES,
    cleaning_ctes,
    level,
    nan_to_null,
    percent,
    kpi_base_cte,
    normalize_text,
    unit,
)
from stocktake.queries.ingest_sql import INTEGRATED_SHEETS_CTES

_MONTHLY_CTE = """
monthly AS (
  SELECT mese_rif, mese_n, sum(outgoing) AS consumo_tot, avg((stock + real) / 2) AS stock_med,
         if(stock_med > 0, consumo_tot / stock_med, 0) AS turnover_m, 12 * turnover_m AS turnover_annuo,
         CASE WHEN turnover_annuo > 0 THEN 365 / turnover_annuo END AS dio, count(*) AS righe
  FROM base GROUP BY mese_rif, mese_n
)"""

KPI_CTES = f"""{kpi_base_cte()}, {_MONTHLY_CTE}, {ITEMS_CTES},
headline AS (
  SELECT count(DISTINCT mese_n)::INT AS n_months,
         if(avg((stock + real) / 2) > 0, sum(outgoing) / avg((stock + real) / 2) * (12 / n_months), 0)
           AS turnover_periodo_annuo,
         (SELECT avg(dio) FROM monthly) AS dio_medio
  FROM base
), levels AS (
  SELECT row_number() OVER (ORDER BY count(*) DESC, classe)::INT AS position, classe, count(*) AS conteggio,
         {percent("count(*)", "sum(count(*)) OVER ()")} AS percentuale
  FROM items GROUP BY classe
), rotation AS (
  SELECT position, classe_rot, count(code) AS conteggio,
         {percent("count(code)", "sum(count(code)) OVER ()")} AS percentuale
  FROM (VALUES (1, 'ALTA'), (2, 'MEDIA'), (3, 'BASSA'), (4, 'NULLA')) classes(position, classe_rot)
  LEFT JOIN items USING (classe_rot) GROUP BY position, classe_rot
)"""

DERIVE_MEASURES = f"""
WITH {kpi_base_cte()}
SELECT row_id, code, mese_rif, mese_n, stock, real, outgoing, (stock + real) / 2 AS stock_avg, outgoing AS consumo
FROM base
"""

TURNOVER_BY_MONTH = f"WITH {KPI_CTES} SELECT * EXCLUDE (righe) FROM monthly"

RAW_TO_MONTHLY_KPIS = f"WITH {cleaning_ctes()}, {kpi_base_cte('cleaned')}, {_MONTHLY_CTE} SELECT * FROM monthly"

KPI_HEADLINE = f"""
WITH {KPI_CTES}
SELECT *, round_even(turnover_periodo_annuo * 100, 0) / 100 AS turnover_shown, round_even(dio_medio, 0) AS dio_shown
FROM headline
"""

TURNOVER_BY_UNIT = f"""
WITH {kpi_base_cte()}
SELECT uom, coalesce(mese_rif, 'ALL') AS mese_rif, count(*) AS righe, sum(outgoing) AS consumo_tot,
       sum((stock + real) / 2) AS stock_tot, if(stock_tot > 0, 12 * consumo_tot / stock_tot, 0) AS turnover_annuo,
       CASE WHEN turnover_annuo > 0 THEN 365 / turnover_annuo END AS dio
FROM (SELECT * REPLACE ({unit("uom")} AS uom) FROM base) GROUP BY uom, ROLLUP (mese_rif)
"""

KPI_EXCLUSIONS = f"""
WITH marked AS (SELECT *, coalesce({normalize_text("mese_rif")}, '') AS mese FROM stored_inventory)
SELECT mese, CASE WHEN mese_n IS NULL THEN 'none' WHEN code IS NULL THEN 'monthly' ELSE 'all' END AS counted_in,
       count(*) AS righe, sum(coalesce({nan_to_null("outgoing")}, 0)) AS consumo_tot,
       count(*) / sum(count(*)) OVER () AS row_share
FROM marked LEFT JOIN report_months m ON m.mese_rif = mese GROUP BY 1, 2
"""

ITEM_STOCK_LEVELS = f"""
WITH {KPI_CTES}
SELECT code, domanda_media, giacenza_media, 0.5 * domanda_media AS safety, 1.5 * domanda_media AS target, classe
FROM items
"""

ITEM_ROTATION = f"WITH {KPI_CTES} SELECT code, domanda_media, giacenza_media, tasso_mensile, classe_rot FROM items"

SHEETS_TO_ITEM_CLASSES = f"""
WITH {INTEGRATED_SHEETS_CTES}, {cleaning_ctes("(SELECT sheet_id AS src_idx, * FROM integrated)")}, {kpi_base_cte("cleaned")}, {ITEMS_CTES}
SELECT * EXCLUDE (tasso_mensile) FROM items WHERE code NOT IN ('', 'NA', 'NULL')
"""

STOCK_LEVEL_DISTRIBUTION = f"WITH {KPI_CTES} SELECT * FROM levels"

ROTATION_DISTRIBUTION = f"WITH {KPI_CTES} SELECT * FROM rotation"

CLASS_MATRIX = f"""
WITH {KPI_CTES}
SELECT coalesce(classe, 'ALL') AS classe, coalesce(classe_rot, 'ALL') AS classe_rot, count(*) AS conteggio,
       sum(giacenza_media) AS giacenza_tot, sum(domanda_media) AS domanda_tot
FROM items GROUP BY CUBE (items.classe, items.classe_rot) HAVING conteggio > 0
"""

THRESHOLD_SENSITIVITY = f"""
WITH {KPI_CTES},
factors AS (SELECT *, unnest([100, 150, 200, 300]) AS target_pct FROM unnest([25, 50, 75, 100]) s(safety_pct)),
trials AS (
  SELECT *, {level("giacenza_media", "domanda_media", "(safety_pct / 100)", "(target_pct / 100)")} AS trial
  FROM factors LEFT JOIN items ON code IS NOT NULL
)
SELECT safety_pct, target_pct, count(code) FILTER (trial = 'SOTTO-SCORTA') AS understock,
       count(code) FILTER (trial = 'SCORTA OTTIMALE') AS optimal, count(code) FILTER (trial = 'OVERSTOCK') AS overstock,
       count(code) FILTER (trial <> classe) AS reclassified
FROM trials GROUP BY ALL
"""

KPI_SERIES = f"""
WITH {KPI_CTES},
trend AS (SELECT *, row_number() OVER (ORDER BY mese_n)::INT AS position FROM monthly)
SELECT 'turnover' AS chart, position, mese_rif AS label, turnover_annuo AS value FROM trend
UNION ALL SELECT 'dio', position, mese_rif, dio FROM trend
UNION ALL SELECT 'stock_levels', position, classe, conteggio FROM levels
UNION ALL SELECT 'rotation', position, classe_rot, conteggio FROM rotation
"""
