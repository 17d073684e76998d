"""Test jobs that run sequentially in a shared SparkSession."""

from pyspark.sql import Observation
from pyspark.sql.functions import count

from stocktake.queries.models import understock_risk


def test_risk_scoring_succeeds_after_job_with_observation(spark, sample_dir):
    spark.range(1).observe(Observation(), count("*")).collect()
    predictions = understock_risk(spark, sample_dir).collect()
    assert predictions and all(0 <= row.risk <= 1 for row in predictions)
