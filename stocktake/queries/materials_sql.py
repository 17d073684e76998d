"""DuckDB statements for the queries in ``materials``."""

from stocktake.queries.common_sql import (
    ITEM_MONTHS_CTE,
    ITEMS_CTES,
    kpi_base_cte,
    strip,
)

_BASE_CTES = f"{kpi_base_cte()}, {ITEMS_CTES}, {ITEM_MONTHS_CTE}"

ITEM_MONTHLY_TREND = f"""
WITH {_BASE_CTES}
SELECT t.code, t.mese_n, t.consumo, t.stock_tot, t.real_tot, p.consumo AS consumo_prev,
       avg(t.consumo) OVER (w RANGE 2 PRECEDING) AS consumo_avg3, sum(t.consumo) OVER w AS consumo_cum,
       round(t.stock_tot - p.real_tot, 6) + 0 AS receipts
FROM item_months t LEFT JOIN item_months p ON p.code = t.code AND p.mese_n = t.mese_n - 1
WINDOW w AS (PARTITION BY t.code ORDER BY t.mese_n)
"""

MISSING_MONTHS = f"""
WITH {_BASE_CTES},
steps AS (
  SELECT code, mese_n AS previous_n, lead(mese_n) OVER w AS next_n, real_tot AS last_real,
         lead(stock_tot) OVER w AS next_stock
  FROM item_months WINDOW w AS (PARTITION BY code ORDER BY mese_n)
)
SELECT code, mese_rif, mese_n, previous_n, next_n, last_real, next_stock
FROM steps JOIN report_months ON mese_n > previous_n AND mese_n < next_n
"""

CLASS_TRANSITIONS = f"""
WITH {_BASE_CTES},
moves AS (
  SELECT coalesce(t.mese_n, p.mese_n + 1) AS mese_n, coalesce(p.classe, 'ASSENTE') AS from_class,
         coalesce(t.classe, 'ASSENTE') AS to_class
  FROM item_months t FULL JOIN item_months p ON p.code = t.code AND p.mese_n + 1 = t.mese_n
)
SELECT mese_rif, from_class, to_class, count(*) AS conteggio,
       count(*) / sum(count(*)) OVER (PARTITION BY mese_rif, from_class) AS share
FROM moves JOIN report_months USING (mese_n)
WHERE mese_n IN (SELECT mese_n FROM item_months) AND mese_n - 1 IN (SELECT mese_n FROM item_months)
GROUP BY mese_rif, from_class, to_class
"""

DEAD_STOCK = f"""
WITH {_BASE_CTES},
idle AS (
  SELECT *, mese_n - row_number() OVER (PARTITION BY code ORDER BY mese_n) AS run
  FROM item_months WHERE consumo < 0.001 AND held >= 0.001
)
SELECT code, min(mese_n) AS from_n, max(mese_n) AS to_n, count(*)::INT AS n_months, arg_max(held, mese_n) AS held,
       max(mese_n) = (SELECT max(mese_n) FROM base) AS ongoing
FROM idle GROUP BY code, run HAVING count(*) >= 3
"""

DEMAND_SMOOTHING = f"""
WITH RECURSIVE {_BASE_CTES},
series AS (SELECT code, consumo, row_number() OVER (PARTITION BY code ORDER BY mese_n) AS step FROM item_months),
smoothed AS (
  SELECT code, step, consumo AS level, NULL::DOUBLE AS error FROM series WHERE step = 1
  UNION ALL
  SELECT s.code, s.step, 0.3 * consumo + 0.7 * level, abs(consumo - level)
  FROM series s JOIN smoothed p ON p.code = s.code AND p.step + 1 = s.step
)
SELECT code, count(*)::INT AS n_months, arg_max(level, step) AS forecast, round(avg(error), 6) AS mae
FROM smoothed GROUP BY code
"""

TOP_OVERSTOCK = f"""
WITH {_BASE_CTES},
overstocked AS (
  SELECT code, domanda_media, giacenza_media, giacenza_media - 1.5 * domanda_media AS excess
  FROM items WHERE classe = 'OVERSTOCK'
)
SELECT row_number() OVER (ORDER BY round(excess, 6) DESC, code)::INT AS position, *,
       excess / sum(excess) OVER () AS excess_share
FROM overstocked QUALIFY position <= 100
"""

REPLENISHMENT_LIST = f"""
WITH {_BASE_CTES},
latest AS (
  SELECT *, sum(real) OVER (PARTITION BY code, mese_n) AS on_hand FROM base
  QUALIFY row_number() OVER (PARTITION BY code ORDER BY mese_n DESC, row_id) = 1
)
SELECT code, description, uom, mese_rif AS last_month, domanda_media, on_hand, 1.5 * domanda_media AS target,
       round(greatest(target - on_hand, 0), 6) AS order_qty
FROM items JOIN latest USING (code) WHERE classe = 'SOTTO-SCORTA'
"""

ABC_CLASSES = f"""
WITH {_BASE_CTES},
totals AS (SELECT code, round(sum(outgoing), 3) AS consumo_tot FROM base WHERE code IS NOT NULL GROUP BY code),
ranked AS (
  SELECT row_number() OVER w AS position, *, sum(consumo_tot) OVER w / sum(consumo_tot) OVER () AS cum_share
  FROM totals WHERE consumo_tot > 0 WINDOW w AS (ORDER BY consumo_tot DESC, code)
)
SELECT *, CASE WHEN lag(cum_share, 1, 0) OVER w < 0.8 THEN 'A' WHEN lag(cum_share) OVER w < 0.95 THEN 'B'
               ELSE 'C' END AS abc
FROM ranked WINDOW w AS (ORDER BY position)
"""

MATERIAL_MASTER = """
WITH voted AS (
  SELECT *, count(description) OVER (PARTITION BY code, description) AS description_votes,
         count(uom) OVER (PARTITION BY code, uom) AS unit_votes
  FROM stored_inventory WHERE code IS NOT NULL
)
SELECT code, count(*) AS righe, first(description ORDER BY description_votes DESC, row_id) AS description,
       count(DISTINCT description) AS n_descriptions, first(uom ORDER BY unit_votes DESC, row_id) AS uom,
       count(DISTINCT uom) AS n_units
FROM voted GROUP BY code
"""

SIMILAR_DESCRIPTIONS = r"""
WITH texts AS (
  SELECT min(row_id) AS row_id, list_distinct(regexp_extract_all(lower(description), '[\pL\p{Nd}]+')) AS words
  FROM stored_inventory GROUP BY description
), uses AS (SELECT row_id, len(words) AS size, unnest(words) AS word FROM texts)
SELECT a.row_id AS row_id_a, b.row_id AS row_id_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM uses a JOIN uses b ON a.word = b.word AND a.row_id < b.row_id
GROUP BY a.row_id, b.row_id, a.size, b.size HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
"""

MATERIAL_IDENTITY_GROUPS = f"""
WITH RECURSIVE uses AS (
  SELECT DISTINCT code, {strip("lower(description)")} AS wording FROM stored_inventory WHERE code IS NOT NULL
), links AS (
  SELECT DISTINCT a.code, b.code AS other FROM uses a JOIN uses b USING (wording) WHERE wording <> ''
), reached AS (
  SELECT code, code AS origin FROM uses
  UNION SELECT other, origin FROM reached JOIN links USING (code) WHERE origin < other
)
SELECT code, min(origin) AS group_code, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY code
"""
