"""Time-based train/test splits with historical features, and the evaluation result shared by the models."""

import logging
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, last, lit, log1p

from stocktake.operators.series import code_month_window
from stocktake.sources.published import sink_result_tables
from stocktake.sources.scratch import materialize

log = logging.getLogger(__name__)


class Evaluation(NamedTuple):
    """A model's predictions and a single row of holdout metrics."""

    predictions: DataFrame
    scores: DataFrame

    def publish(self, output_dir: str) -> "Evaluation":
        """Publish both tables, log the scores, and return the tables read back from storage."""
        published = Evaluation(**sink_result_tables(self._asdict(), output_dir))
        log.info("Held-out scores: %s", published.scores.first().asDict())
        return published


def split_by_month(
    monthly: DataFrame, base_features: Mapping[str, Column], test_month: Column
) -> tuple[DataFrame, DataFrame]:
    """Build training and test sets from one row per code and month, excluding each code's first month.

    ``features`` holds the last, mean, min and max of each base feature over the code's earlier months only,
    which prevents target leakage. Rows in ``test_month`` form the test set.
    """
    history_window = code_month_window().rowsBetween(Window.unboundedPreceding, -1)
    agg_funcs = {"last": last, "mean": avg, "min": F.min, "max": F.max}
    features = {
        f"{agg_name}_{name}": agg_func(feature).over(history_window)
        for name, feature in base_features.items()
        for agg_name, agg_func in agg_funcs.items()
    }
    with_features = monthly.withColumns(
        {
            **features,
            "earlier_months": count("*").over(history_window),
            "is_test": col("mese_n") == test_month,
        }
    )
    materialized = materialize(
        with_features.filter(col("earlier_months") > 0), "examples"
    )
    examples = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(materialized)
    return examples.filter(~col("is_test")), examples.filter("is_test")


def log_quantity(name: str) -> Column:
    """Return ``ln(1 + x)`` with negatives clamped to 0, since quantities span many orders of magnitude."""
    return log1p(greatest(lit(0.0), name))
