"""DuckDB statements for the queries in ``maintenance``."""

from stocktake.queries.common_sql import (
    COLUMNS,
    MEASURES,
    cleaning_ctes,
    expand_template,
    nan_to_null,
    kpi_base_cte,
    normalize_text,
)

_COLUMN_LIST = expand_template("@", COLUMNS)
_KEY_COLUMNS = ("code", "description", "mese_rif")
_JOIN_CONDITION = expand_template(
    "stored.@ IS NOT DISTINCT FROM cleaned.@", _KEY_COLUMNS, " AND "
)

_SOURCE_TARGET_CTES = f"""{cleaning_ctes(month=normalize_text("mese_rif"))},
stored AS (SELECT * REPLACE ({normalize_text("mese_rif")} AS mese_rif, {expand_template(f"{nan_to_null('@')} AS @")}) FROM stored_inventory)"""

APPEND_NEW_MONTHS = f"""
WITH {_SOURCE_TARGET_CTES}
SELECT {_COLUMN_LIST}, 'stored' AS origin FROM stored
UNION ALL SELECT {_COLUMN_LIST}, 'appended' FROM cleaned ANTI JOIN stored USING (mese_rif)
"""

RELOAD_MONTH = f"""
WITH {_SOURCE_TARGET_CTES}, incoming AS (FROM cleaned WHERE mese_rif = 'LUGLIO')
SELECT {_COLUMN_LIST}, 'stored' AS origin FROM stored ANTI JOIN incoming USING (mese_rif)
UNION ALL SELECT {_COLUMN_LIST}, 'reloaded' FROM incoming
"""

UPSERT_INVENTORY = f"""
WITH {_SOURCE_TARGET_CTES}
SELECT {_COLUMN_LIST}, 'kept' AS action FROM stored ANTI JOIN cleaned ON {_JOIN_CONDITION}
UNION ALL SELECT {_COLUMN_LIST}, 'updated' FROM cleaned SEMI JOIN stored ON {_JOIN_CONDITION}
UNION ALL SELECT {_COLUMN_LIST}, 'inserted' FROM cleaned ANTI JOIN stored ON {_JOIN_CONDITION}
"""

DATASET_DIFF = f"""
WITH {_SOURCE_TARGET_CTES},
firsts AS (FROM stored QUALIFY row_id = min(row_id) OVER (PARTITION BY code, description, mese_rif)),
paired AS (
  SELECT {expand_template("coalesce(stored.@, cleaned.@) AS @", _KEY_COLUMNS)},
         CASE WHEN row_id IS NULL THEN 'added' WHEN src_idx IS NULL THEN 'removed' ELSE 'changed' END AS status,
         CASE WHEN status = 'changed'
           THEN concat_ws(',', {expand_template("if(stored.@ IS DISTINCT FROM cleaned.@, '@', NULL)", ("uom", *MEASURES))})
         END AS changed_columns,
         stored.outgoing AS outgoing_old, cleaned.outgoing AS outgoing_new
  FROM firsts stored FULL JOIN cleaned ON {_JOIN_CONDITION}
)
SELECT * FROM paired WHERE changed_columns IS DISTINCT FROM ''
"""

DESCRIPTION_HISTORY = f"""
WITH {kpi_base_cte()},
states AS (FROM base WHERE code IS NOT NULL QUALIFY row_id = min(row_id) OVER (PARTITION BY code, mese_n)),
starts AS (
  FROM states WINDOW w AS (PARTITION BY code ORDER BY mese_n)
  QUALIFY row_number() OVER w = 1 OR {expand_template("@ IS DISTINCT FROM lag(@) OVER w", ("description", "uom"), " OR ")}
)
SELECT code, row_number() OVER w::INT AS version, description, uom, mese_n AS valid_from,
       lead(mese_n) OVER w AS valid_to
FROM starts WINDOW w AS (PARTITION BY code ORDER BY mese_n)
"""
