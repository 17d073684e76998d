"""Predict the probability that a material is understocked next month."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, exp, lit, tanh, try_divide

from stocktake.models.holdout import Evaluation, log_quantity, split_by_month
from stocktake.operators.items import (
    classify_stock_level,
    demand_and_stock_aggs,
    with_stock_thresholds,
)
from stocktake.operators.ranking import with_running_totals
from stocktake.operators.series import latest_month, aggregate_by_code_and_month
from stocktake.schema import OVERSTOCK, UNDERSTOCK
from stocktake.settings import Thresholds


def predict_understock_risk(
    kpi_rows: DataFrame, thresholds: Thresholds = Thresholds()
) -> Evaluation:
    """Fit a logistic regression on all but the latest month of ``prepare_kpi_rows``, and predict that month's risk.

    If the training set is empty, fall back to the fraction of earlier months in which the code was understocked.
    """
    monthly_means = with_stock_thresholds(
        aggregate_by_code_and_month(kpi_rows, *demand_and_stock_aggs()), thresholds
    )
    is_understocked = col("classe") == UNDERSTOCK
    monthly = classify_stock_level(monthly_means, thresholds).withColumn(
        "label", is_understocked.cast("double")
    )
    base_features = {
        "under": col("label"),
        "over": (col("classe") == OVERSTOCK).cast("double"),
        "margin": tanh(log_quantity("giacenza_media") - log_quantity("safety")),
    }
    train_df, test_df = split_by_month(monthly, base_features, latest_month(kpi_rows))
    if train_df.isEmpty():
        scored = test_df.withColumn("risk", col("mean_under"))
    else:
        model = LogisticRegression(
            family="binomial", regParam=1e-3, maxIter=20, tol=1e-4
        ).fit(train_df)
        # Score manually: the model references its session, which is not serialisable after using an ``Observation``.
        features = vector_to_array(col("features"))
        terms = (
            features[index] * weight
            for index, weight in enumerate(model.coefficients.toArray().tolist())
        )
        scored = test_df.withColumn(
            "risk", 1 / (1 + exp(-sum(terms, lit(model.intercept))))
        )
    predictions = scored.select("code", is_understocked.alias("understocked"), "risk")
    return Evaluation(predictions, area_under_roc(predictions, "risk", "understocked"))


def area_under_roc(predictions: DataFrame, score_col: str, label_col: str) -> DataFrame:
    """Return one row with the exact ``auc``: the probability that a positive outscores a negative (ties count half)."""
    positives = col("positives")
    negatives = col("negatives")
    counts_by_score = predictions.groupBy(score_col).agg(
        count_if(label_col).alias("positives"),
        count_if(~col(label_col)).alias("negatives"),
    )
    ranked = with_running_totals(counts_by_score, [score_col], {"not_above": negatives})
    u_statistic = F.sum(positives * (col("not_above") - negatives / 2))
    return ranked.agg(
        F.sum(positives).alias("positives"),
        F.sum(negatives).alias("negatives"),
        try_divide(try_divide(u_statistic, F.sum(positives)), F.sum(negatives)).alias(
            "auc"
        ),
    )
