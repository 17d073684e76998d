"""DuckDB statements for the queries in ``streams``. A stream's final output must match the equivalent batch query."""

from stocktake.queries.cleaning_sql import CLEAN_INVENTORY
from stocktake.queries.common_sql import (
    ITEM_MONTHS_CTE,
    expand_template,
    number,
    kpi_base_cte,
)
from stocktake.queries.kpis_sql import RAW_TO_MONTHLY_KPIS

STREAM_CLEAN_INVENTORY = CLEAN_INVENTORY

STREAM_MONTHLY_KPIS = RAW_TO_MONTHLY_KPIS

STREAM_DAILY_QUALITY = f"""
SELECT entered_at::DATE AS entry_day, count(*) AS righe,
       {expand_template(f"count(*) FILTER ({number('@')} IS NULL) AS null_@")},
       {expand_template(f"count(*) FILTER ({number('@')} < 0) AS neg_@")}
FROM (SELECT DISTINCT * FROM stock_lines) WHERE entered_at IS NOT NULL GROUP BY 1
"""

STREAM_STOCK_ALERTS = f"""
WITH {kpi_base_cte()}, {ITEM_MONTHS_CTE}
SELECT code, mese_n, classe, lag(classe) OVER (PARTITION BY code ORDER BY mese_n) AS previous_class, domanda, giacenza
FROM item_months QUALIFY classe <> 'SCORTA OTTIMALE' AND classe IS DISTINCT FROM previous_class
"""
