"""Compare the workbook-parsing queries with reference SQL over the same sheets stored as one row per cell."""

import logging

import pytest

from stocktake.queries import ingest, jobs, streams
from stocktake.queries.common_sql import ITEMS_CTES, cleaning_ctes, kpi_base_cte
from stocktake.queries.comparison_sql import COMPARE_FILE_STATS, FILE_STATS
from stocktake.queries.ingest_sql import INTEGRATED_SHEETS_CTES, RESOLVED_HEADERS_CTES
from tests.comparing import assert_matches_sql

LINES_CTE = f"{INTEGRATED_SHEETS_CTES}, lines AS (SELECT * RENAME (sheet_id AS src_idx) FROM integrated)"
GRIDS_CTE = """
grids AS (
  SELECT sheet_id, folder, file, mese_rif, folder || '/' || file || '.xlsx' AS path,
         coalesce(max(row_idx), 0) AS righe, coalesce(max(col_idx) + 1, 0)::INT AS colonne
  FROM sheets LEFT JOIN sheet_cells USING (sheet_id) GROUP BY ALL
)"""

EXPECTED_SQL = {
    ingest.scan_workbooks: f"""
        WITH {GRIDS_CTE},
        lines AS (SELECT *, unnest(range(1, righe + 1)) AS row_idx FROM grids),
        places AS (SELECT *, unnest(range(colonne)) AS col_idx FROM lines),
        headers AS (SELECT sheet_id, col_idx, value AS header FROM sheet_cells WHERE row_idx = 0)
        SELECT path, row_idx, col_idx, header, coalesce(kind, 'blank') AS kind, value
        FROM places LEFT JOIN headers USING (sheet_id, col_idx) LEFT JOIN sheet_cells USING (sheet_id, row_idx, col_idx)
    """,
    ingest.scan_folder: f"""
        WITH {GRIDS_CTE}
        SELECT folder, file, row_number() OVER (PARTITION BY folder ORDER BY path) AS position,
               octet_length(content) AS size_bytes, righe, colonne
        FROM grids JOIN workbooks USING (path) WHERE folder IN ('raw', 'clean')
    """,
    ingest.scan_manifest: f"""
        WITH {GRIDS_CTE} SELECT m.*, righe, colonne FROM load_manifest m JOIN grids ON sheet_id = src_idx
    """,
    ingest.workbook_validation: f"""
        WITH {GRIDS_CTE}, {RESOLVED_HEADERS_CTES},
        gaps AS (
          SELECT sheet_id, string_agg(target, ',' ORDER BY strpos('code stock real outgoing', target)) AS missing
          FROM resolved WHERE col_idx IS NULL AND target NOT IN ('description', 'uom') GROUP BY sheet_id
        )
        SELECT path, CASE WHEN path NOT LIKE '%.xlsx' THEN 'ignored' WHEN path LIKE 'inbox/%' THEN 'unreadable'
                          WHEN righe = 0 THEN 'empty' WHEN missing IS NOT NULL THEN 'unmapped' ELSE 'ok' END AS status,
               righe, if(status = 'unmapped', missing, NULL) AS missing_targets
        FROM workbooks LEFT JOIN grids USING (path) LEFT JOIN gaps USING (sheet_id)
    """,
    ingest.standardize_columns: f"WITH {LINES_CTE} SELECT * FROM lines",
    streams.stream_workbook_ingest: f"WITH {LINES_CTE} SELECT * FROM lines",
    jobs.quality_job: f"WITH {LINES_CTE}, {cleaning_ctes('lines')} SELECT * FROM cleaned",
    jobs.comparison_job: COMPARE_FILE_STATS,
    jobs.comparison_without_raw: f"""
        SELECT file, 0 * COLUMNS('^(righe|valori_nulli|duplicati|negativi)$') AS '\\1_raw',
               COLUMNS('^(righe|valori_nulli|duplicati|negativi)$') AS '\\1_clean'
        FROM ({FILE_STATS}) WHERE folder = 'clean'
    """,
    jobs.full_refresh: f"""
        WITH {LINES_CTE}, {cleaning_ctes("lines")}, {kpi_base_cte("cleaned")}, {ITEMS_CTES},
        materials AS (FROM items WHERE code NOT IN ('', 'NA', 'NULL')),
        turns AS (SELECT 12 * sum(outgoing) / nullif(avg((stock + real) / 2), 0) AS annual FROM base GROUP BY mese_n)
        SELECT (SELECT count(*) FROM load_manifest) AS files_loaded, (SELECT count(*) FROM lines) AS rows_before,
               (SELECT count(*) FROM cleaned) AS rows_after,
               (SELECT sum(outgoing) / avg((stock + real) / 2) * 12 / count(DISTINCT mese_n) FROM base)
                 AS turnover_periodo_annuo,
               (SELECT avg(365 / annual) FROM turns WHERE annual > 0) AS dio_medio, count(*) AS materials,
               count(*) FILTER (classe = 'OVERSTOCK') AS overstock,
               count(*) FILTER (classe = 'SOTTO-SCORTA') AS understock,
               (SELECT count(DISTINCT description) FROM cleaned) AS distinct_descriptions,
               (SELECT count(DISTINCT file) FROM sheets) AS files_compared
        FROM materials
    """,
}


@pytest.mark.parametrize("query", EXPECTED_SQL, ids=lambda query: query.__name__)
def test_workbook_query_matches_reference_sql(spark, odd_dir, query):
    assert_matches_sql(query(spark, odd_dir), EXPECTED_SQL[query], odd_dir)


def test_scan_logs_unreadable_files(spark, odd_dir, caplog):
    with caplog.at_level(logging.WARNING, "stocktake"):
        ingest.scan_workbooks(spark, odd_dir)
    assert (
        "inbox/cut.xlsx: unreadable" in caplog.text
        and "inbox/nothing.xlsx: unreadable" in caplog.text
    )
