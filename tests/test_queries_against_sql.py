"""Test that queries return the same columns, types and rows as their DuckDB reference SQL."""

from importlib import import_module
from importlib.util import find_spec

import pytest
from stocktake.queries.catalog import all_queries
from stocktake.queries.common_sql import cleaning_ctes, number, union
from tests.comparing import assert_matches_sql

QUERIES = all_queries()


def get_reference_sql(query_name: str) -> str | None:
    module_name = f"{QUERIES[query_name].__module__}_sql"
    return (
        getattr(import_module(module_name), query_name.upper(), None)
        if find_spec(module_name)
        else None
    )


def test_recoverable_quantities_match_repair_lookup_table(spark, odd_dir):
    unpivot_sql = union("SELECT mese_rif, '@' AS colonna, @ AS text FROM kept")
    reference_sql = f"""
        WITH {cleaning_ctes()}, kept AS (SELECT DISTINCT * FROM stock_lines SEMI JOIN cleaned USING (src_idx, row_idx)),
        repairs(text, amount) AS (VALUES ('1,5', 1.5::DOUBLE), ('12,50', 12.5), ('1_000', 1000), (chr(160) || '1', 1))
        SELECT mese_rif, colonna, count(text) - count({number("text")}) AS n_zeroed, count(amount) AS n_recoverable,
               sum(greatest({number("text")}, 0)) AS cleaned_tot, coalesce(sum(amount), 0) AS recoverable_tot
        FROM ({unpivot_sql}) LEFT JOIN repairs USING (text) GROUP BY ALL
    """
    assert_matches_sql(
        QUERIES["recoverable_quantities"](spark, odd_dir), reference_sql, odd_dir
    )


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if not get_reference_sql(name)]
)
def test_queries_without_reference_sql_accept_empty_tables(spark, empty_dir, name):
    expected_counts = {
        "full_refresh": 1,
        "approx_column_cardinality": 7,
        "approx_month_coverage": 7,
    }
    # One row per value reported for the QA summary, the four turnover classes and the ten data dictionary columns.
    expected_counts["export_reports"] = 16 * 3 + 4 * 2 + 10 * 5
    assert len(QUERIES[name](spark, empty_dir).collect()) == expected_counts.get(
        name, 0
    )
