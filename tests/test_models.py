"""Test model accuracy on holdout data and check for data leakage from the holdout month."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from stocktake.models.forecast import forecast_demand
from stocktake.models.risk import predict_understock_risk
from stocktake.models.segments import segment_items
from stocktake.models.synonyms import suggest_synonyms
from stocktake.models.units import predict_units
from stocktake.queries import inputs, models
from stocktake.queries.common_sql import (
    ITEM_MONTHS_CTE,
    kpi_base_cte,
    is_missing_unit,
    normalize_text,
)
from stocktake.settings import HEADER_SYNONYMS
from tests.comparing import assert_matches_sql, assert_rows_equal, collect_sorted_rows

HOLDOUT_SQL = f"""
WITH {kpi_base_cte()}, {ITEM_MONTHS_CTE}
SELECT code, greatest(consumo, 0) AS actual, lag(actual) OVER (PARTITION BY code ORDER BY mese_n) AS naive,
       classe = 'SOTTO-SCORTA' AS understocked
FROM item_months QUALIFY naive IS NOT NULL AND mese_n = (SELECT max(mese_n) FROM base)
"""

STATED_UNITS_SQL = f"""
WITH votes AS (
  SELECT description, mese_rif = 'AGOSTO' AS is_test, if({is_missing_unit("uom")}, NULL, {normalize_text("uom")}) AS unit,
         count(*) AS n
  FROM stock_lines WHERE description IS NOT NULL GROUP BY ALL
)
SELECT description, first(unit ORDER BY n DESC, unit) FILTER (is_test AND unit NOTNULL) AS stated_uom,
       bool_or(NOT is_test AND unit NOTNULL) AS seen
FROM votes GROUP BY description HAVING bool_or(is_test)
"""


@pytest.fixture
def rows(spark, larger_sample_dir):
    return inputs.read_stored_kpi_rows(spark, larger_sample_dir)


def perturb_latest_month(df):
    latest_month = df.agg(F.max("mese_n")).first()[0]
    quantity_columns = ("stock", "real", "stock_avg", "consumo")
    return df.withColumns(
        {
            name: when(col("mese_n") == latest_month, 77.0).otherwise(col(name))
            for name in quantity_columns
        }
    )


def test_forecast_beats_naive_baseline_without_leakage(rows):
    predictions_df, scores_df = forecast_demand(rows)
    actual, naive, forecast = np.log1p(
        collect_sorted_rows(predictions_df, "actual", "naive", "forecast")
    ).T
    msle = np.mean((forecast - actual) ** 2)
    naive_msle = np.mean((naive - actual) ** 2)
    assert msle < 0.8 * naive_msle
    assert_rows_equal(scores_df, [(len(actual), msle, naive_msle)])
    perturbed_df = forecast_demand(perturb_latest_month(rows)).predictions
    assert_rows_equal(
        perturbed_df.select("code", "forecast"),
        collect_sorted_rows(predictions_df, "code", "forecast"),
    )


def test_risk_model_meets_auc_threshold_without_leakage(rows):
    predictions_df, scores_df = predict_understock_risk(rows)
    positives, negatives = (
        np.array(collect_sorted_rows(predictions_df.filter(condition), "risk"))
        for condition in ("understocked", "NOT understocked")
    )
    auc = np.mean((np.sign(positives - negatives.T) + 1) / 2)
    assert auc > 0.85
    assert_rows_equal(scores_df, [(len(positives), len(negatives), auc)])
    perturbed_df = predict_understock_risk(perturb_latest_month(rows)).predictions
    assert_rows_equal(
        perturbed_df.select("code", "risk"),
        collect_sorted_rows(predictions_df, "code", "risk"),
    )


def test_predictions_on_edge_case_rows_cover_expected_codes(spark, odd_dir):
    forecast_df = models.demand_forecast(spark, odd_dir)
    risk_df = models.understock_risk(spark, odd_dir)
    assert_matches_sql(
        forecast_df.join(risk_df, "code", "full").drop("forecast", "risk"),
        HOLDOUT_SQL,
        odd_dir,
    )
    assert all(
        0 <= forecast < math.inf
        for (forecast,) in collect_sorted_rows(forecast_df, "forecast")
    )
    assert all(0 <= risk <= 1 for (risk,) in collect_sorted_rows(risk_df, "risk"))


@pytest.mark.parametrize("months", [2, 3])
def test_models_handle_zero_or_one_training_example(spark, months):
    constant_df = spark.range(1, months + 1).selectExpr(
        "'A' code", "id mese_n", "4D stock", "4D real", "4D stock_avg", "4D consumo"
    )
    assert_rows_equal(forecast_demand(constant_df).predictions, [("A", 4, 4, 4)])
    assert_rows_equal(
        predict_understock_risk(constant_df).predictions, [("A", False, 0)]
    )


@pytest.mark.parametrize("folder", ["odd_dir", "larger_sample_dir"])
def test_segments_are_compact_and_numbered_by_demand(spark, request, folder):
    results = np.array(
        collect_sorted_rows(
            models.item_segments(spark, request.getfixturevalue(folder)),
            "log_demand",
            "log_stock",
            "segment",
        )
    )
    points = results[:, :2]
    segments = results[:, 2].astype(int) - 1
    assert set(segments) == set(range(6))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(6)]
    )
    assert centroids.tolist() == sorted(centroids.tolist())
    assert ((points - centroids[segments]) ** 2).sum() <= 0.3 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()
    assert (
        np.mean(
            ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == segments
        )
        >= 0.95
    )


@pytest.mark.parametrize("distinct", [1, 4, 6])
def test_low_cardinality_input_gets_one_segment_per_distinct_point(spark, distinct):
    stock_levels = [0.0, 1e-11, 2e-11, 5.0, 5.0 + 1e-9, 900.0][:distinct]
    items = [
        (f"{index}/{copy}", -1.0, level)
        for index, level in enumerate(stock_levels)
        for copy in range(3)
    ]
    segmented_df = segment_items(
        spark.createDataFrame(items, ["code", "domanda_media", "giacenza_media"])
    )
    assert collect_sorted_rows(segmented_df, "code", "segment") == [
        (code, int(code[0]) + 1) for code, _, _ in items
    ]


def test_unit_prediction_beats_default_unit_without_leakage(spark, larger_sample_dir):
    lines_df = inputs.stock_lines(spark, larger_sample_dir)
    predictions_df, scores_df = predict_units(lines_df, "AGOSTO")
    actual, predicted = np.array(
        collect_sorted_rows(
            predictions_df.filter("NOT seen").dropna(), "stated_uom", "predicted_uom"
        )
    ).T
    assert np.mean(actual == predicted) > np.mean(actual == "KG") + 0.2
    assert_rows_equal(
        scores_df,
        [(len(actual), np.mean(actual == predicted), np.mean(actual == "KG"))],
    )
    perturbed_df = predict_units(
        lines_df.withColumn("uom", expr("if(mese_rif = 'AGOSTO', 'XX', uom)")), "AGOSTO"
    ).predictions
    assert collect_sorted_rows(
        perturbed_df, "description", "predicted_uom"
    ) == collect_sorted_rows(predictions_df, "description", "predicted_uom")


def test_predicts_unit_for_all_edge_case_descriptions_unless_untrained(spark, odd_dir):
    predictions_df = models.unit_prediction(spark, odd_dir)
    assert_matches_sql(
        predictions_df.dropna(subset="predicted_uom").drop("predicted_uom"),
        STATED_UNITS_SQL,
        odd_dir,
    )
    untrained_df = predict_units(
        inputs.stock_lines(spark, odd_dir).filter("mese_rif = 'AGOSTO'"), "AGOSTO"
    ).predictions
    assert collect_sorted_rows(
        untrained_df.select("seen", "predicted_uom").distinct()
    ) == [(False, None)]


def test_suggests_held_out_synonyms_and_ignores_unrelated_headers(
    spark, larger_sample_dir
):
    held_out = {
        "stock_level": "stock",
        "actual_quantity": "real",
        "to_download": "outgoing",
        "unit_of_measure": "uom",
    }
    synonyms = {
        target: [name for name in names if name not in held_out]
        for target, names in HEADER_SYNONYMS.items()
    }
    suggestions_df, scores_df = suggest_synonyms(
        *inputs.read_sheets_and_cells(spark, larger_sample_dir), synonyms
    )
    suggested_targets = dict(collect_sorted_rows(suggestions_df, "candidate", "target"))
    assert held_out.items() <= suggested_targets.items()
    assert not suggested_targets.keys() & {
        "codice",
        "note",
        "firma",
        "variance",
        "checked",
        "barcode",
        "numero",
    }
    assert scores_df.first().accuracy > 0.85


def test_edge_case_sheets_yield_at_most_one_suggestion_per_header(spark, odd_dir):
    suggestions = models.header_target_suggestions(spark, odd_dir).collect()
    assert len({row.candidate for row in suggestions}) == len(suggestions)
    assert all(
        row.target in HEADER_SYNONYMS and 0.5 < row.confidence <= 1
        for row in suggestions
    )
