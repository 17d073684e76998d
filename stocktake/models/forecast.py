"""Forecast next month's demand per material with a single regression across all materials."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expm1,
    greatest,
    lag,
    least,
    lit,
    log1p,
)

from stocktake.models.holdout import Evaluation, log_quantity, split_by_month
from stocktake.operators.series import (
    latest_month,
    aggregate_by_code_and_month,
    code_month_window,
)

# The largest integer exponent for which exp() does not overflow a double.
_MAX_LOG = 709.0


def forecast_demand(kpi_rows: DataFrame) -> Evaluation:
    """Forecast the latest month of ``prepare_kpi_rows`` from earlier months and compare with a last-value baseline.

    The model is fitted on a log scale, so the weights of the previous month and the historical level apply to
    high- and low-volume materials alike. The normal equation solver needs only one pass over the training data.
    """
    monthly = aggregate_by_code_and_month(
        kpi_rows,
        greatest(lit(0.0), F.sum("consumo")).alias("actual"),
        F.sum("stock").alias("booked"),
        F.sum("real").alias("counted"),
    ).withColumns(
        {
            "naive": lag("actual").over(code_month_window()),
            "label": log_quantity("actual"),
        }
    )
    base_features = {
        "demand": col("label"),
        "idle": (col("actual") == 0).cast("double"),
        "booked": log_quantity("booked"),
        "counted": log_quantity("counted"),
    }
    train_df, test_df = split_by_month(monthly, base_features, latest_month(kpi_rows))
    if train_df.isEmpty():
        scored = test_df.withColumn("forecast", col("naive"))
    else:
        predicted = (
            LinearRegression(solver="normal", regParam=1e-3)
            .fit(train_df)
            .transform(test_df)
        )
        clamped_prediction = least(greatest("prediction", lit(0.0)), lit(_MAX_LOG))
        scored = predicted.withColumn("forecast", expm1(clamped_prediction))

    def mean_squared_log_error(name: str) -> Column:
        return avg((log1p(name) - log1p("actual")) ** 2).alias(f"{name}_msle")

    predictions = scored.select("code", "actual", "naive", "forecast")
    return Evaluation(
        predictions,
        predictions.agg(
            count("*").alias("codes"),
            mean_squared_log_error("forecast"),
            mean_squared_log_error("naive"),
        ),
    )
