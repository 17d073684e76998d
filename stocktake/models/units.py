"""Predict a material's unit from its description, to impute missing units more accurately than a fixed default."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    isnotnull,
    min_by,
    struct,
    when,
)

from stocktake.functions.text import DEFAULT_UNIT, stated_uom, words
from stocktake.models import naive_bayes
from stocktake.models.holdout import Evaluation
from stocktake.sources.scratch import materialize


def predict_units(lines: DataFrame, test_month: str) -> Evaluation:
    """Predict a unit for each description in ``test_month``, training on rows from other months that have a unit.

    A description ``seen`` in training gets its most frequent unit; the others are classified by their tokens.
    Metrics cover only unseen descriptions and include the baseline accuracy of always predicting the default unit.
    """
    is_test = col("is_test")
    unit = col("unit")
    row_count = col("count")
    with_description = lines.filter(isnotnull("description"))
    counts = with_description.groupBy(
        "description",
        (col("mese_rif") == test_month).alias("is_test"),
        stated_uom("uom").alias("unit"),
    ).count()
    descriptions = materialize(
        counts.groupBy("description").agg(
            min_by(
                unit, when(~is_test & unit.isNotNull(), struct(-row_count, unit))
            ).alias("label"),
            min_by(
                unit, when(is_test & unit.isNotNull(), struct(-row_count, unit))
            ).alias("stated_uom"),
            bool_or(is_test).alias("is_test"),
        ),
        "descriptions",
    ).withColumns({"tokens": words("description"), "seen": isnotnull("label")})

    # Train on distinct descriptions so that the few with thousands of rows do not dominate the model.
    model = naive_bayes.train(descriptions.filter("seen"))
    unseen_predictions = naive_bayes.classify(
        model, descriptions.filter(is_test & ~col("seen")), ["description"]
    )
    scored = descriptions.filter(is_test).join(
        unseen_predictions, "description", "left"
    )
    predictions = scored.select(
        "description",
        "stated_uom",
        "seen",
        coalesce("label", "guess").alias("predicted_uom"),
    )

    actual_uom = col("stated_uom")
    scores = predictions.filter(~col("seen") & actual_uom.isNotNull()).agg(
        count("*").alias("unseen_descriptions"),
        avg((actual_uom == col("predicted_uom")).cast("double")).alias("accuracy"),
        avg((actual_uom == DEFAULT_UNIT).cast("double")).alias("default_accuracy"),
    )
    return Evaluation(predictions, scores)
