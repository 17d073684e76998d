"""Incrementally maintain the cleaned inventory, handling late, duplicate and out-of-order rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stocktake.operators.cleaning import clean_inventory
from stocktake.schema import KEY_COLUMNS
from stocktake.streaming.changelog import ChangeLog
from stocktake.streaming.runner import start


def start_clean_inventory(
    lines: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Run ``clean_inventory`` as a stream; a late row that is earlier in load order replaces the stored row.

    Late rows must never be dropped, so there is no watermark and the state holds one row per key.
    """
    spark = lines.sparkSession
    writer = clean_inventory(lines).writeStream.outputMode("update")
    return start(
        spark,
        writer.foreachBatch(_get_changelog(spark, output_dir).record),
        output_dir,
        interval,
    )


def read_clean_inventory(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the cleaned inventory as of the latest batch."""
    return _get_changelog(spark, output_dir).read()


def _get_changelog(spark: SparkSession, output_dir: str) -> ChangeLog:
    return ChangeLog(spark, f"{output_dir}/inventory_changes", KEY_COLUMNS)
