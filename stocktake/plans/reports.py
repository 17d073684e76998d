"""Export job: write the published reports as plain CSV files for external consumers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, struct
from pyspark.sql.types import StructType

from stocktake.plans.comparison import COMPARISON
from stocktake.plans.dictionary import DICTIONARY
from stocktake.plans.quality import QA_FILE, QA_SUMMARY
from stocktake.sources.delimited import write_reports
from stocktake.sources.published import read_result


def run_export(
    spark: SparkSession, results_dir: str, export_dir: str
) -> dict[str, StructType]:
    """Write each report under a fixed file name, overwriting the previous export, and return their schemas.

    ``results_dir`` must contain the outputs of the four jobs in directories named after them, as written by a
    refresh. If any output is missing, nothing is written.
    """

    def read_job_output(job: str, table: str) -> DataFrame:
        return read_result(spark, f"{results_dir}/{job}", table)

    month_order_df = (
        read_job_output("kpi", "charts")
        .filter(col("chart") == "turnover")
        .select(col("label").alias("mese_rif"), "position")
    )
    reports = {
        # Sort metrics that have a post-cleaning value first.
        QA_FILE: read_job_output("quality", QA_SUMMARY).withColumn(
            "position", struct(isnull("after"), "metric")
        ),
        "turnover.csv": read_job_output("kpi", "turnover").join(
            month_order_df, "mese_rif"
        ),
        "DIO.csv": read_job_output("kpi", "DIO")
        .withColumnRenamed("dio", "DIO")
        .join(month_order_df, "mese_rif"),
        "over_understock.csv": read_job_output("kpi", "over_understock"),
        "rotazione_classi.csv": read_job_output("kpi", "rotazione_classi"),
        "Data_Dictionary.csv": read_job_output("dictionary", DICTIONARY),
        "confronto_pre_post.csv": read_job_output("comparison", COMPARISON).withColumn(
            "position", col("file")
        ),
    }
    write_reports(reports, export_dir)
    return {name: df.drop("position").schema for name, df in reports.items()}
