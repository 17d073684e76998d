"""Naive Bayes over token sets, implemented with joins and aggregations.

The vocabulary grows with the data, and the labels are free text. MLlib would store a dense label-by-vocabulary
matrix; here the model is a sparse table of the observed (token, label) pairs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    desc,
    explode,
    log,
    log1p,
    min_by,
    struct,
    when,
)

from stocktake.functions.numbers import round_half_even
from stocktake.operators.skew import deterministic_salt, salted_join, collect_used_salts
from stocktake.sources.scratch import materialize

# Sentinel token added to every example. Its counts give the class priors.
_PRIOR_TOKEN = ""


def train(examples: DataFrame, smoothing: float = 1.0) -> DataFrame:
    """Fit a ``token, label, evidence, log_prior`` model from examples with distinct ``tokens`` and a ``label``.

    Counts are smoothed towards the priors, so an unobserved pair has evidence 0 and needs no row. A label without
    evidence cannot outscore the majority class, so only the majority class has to be scored for every example.
    """
    counts = materialize(
        _explode_tokens(examples).groupBy("token", "label").count(), "token-counts"
    )
    is_prior = col("token") == _PRIOR_TOKEN
    salt = deterministic_salt("token")
    num_examples = counts.filter(is_prior).agg(F.sum("count")).scalar()
    label_counts = counts.groupBy("label").agg(
        F.sum(when(is_prior, col("count"))).alias("examples"), collect_used_salts(salt)
    )
    prior = col("examples") / num_examples
    evidence = when(is_prior, 0.0).otherwise(log1p(col("count") / (smoothing * prior)))
    majority_class = counts.filter(is_prior).orderBy(desc("count"), "label").limit(1)
    pairs = salted_join(
        counts.filter(~is_prior).union(majority_class), label_counts, ["label"], salt
    )
    return pairs.select(
        "token", "label", evidence.alias("evidence"), log(prior).alias("log_prior")
    )


def classify(model: DataFrame, examples: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each example's most likely label as ``guess`` and its unnormalised log-probability as ``score``."""
    example_tokens = _explode_tokens(examples.select(*keys, "tokens"))
    salt = deterministic_salt(*keys)
    token_weights = (
        example_tokens.groupBy("token")
        .agg(collect_used_salts(salt))
        .join(model, "token")
    )
    # Round so that floating-point summation order does not affect tie-breaking.
    score = round_half_even(F.max("log_prior") + F.sum("evidence"), 9).alias("score")
    scores = (
        salted_join(example_tokens, token_weights, ["token"], salt)
        .groupBy(*keys, "label")
        .agg(score)
    )
    predicted_label = min_by("label", struct(-col("score"), "label"))
    return scores.groupBy(*keys).agg(
        predicted_label.alias("guess"), F.max("score").alias("score")
    )


def _explode_tokens(df: DataFrame) -> DataFrame:
    return df.withColumn("token", explode(array_append("tokens", _PRIOR_TOKEN)))
