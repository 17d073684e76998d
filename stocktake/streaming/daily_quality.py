"""Streaming data quality metrics, aggregated by the day on which the rows were entered."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull
from pyspark.sql.streaming import StreamingQuery

from stocktake.operators.cleaning import parse_measures
from stocktake.operators.quality import measure_negative_counts, measure_null_counts
from stocktake.schema import LOAD_ORDER, MEASURES
from stocktake.sources.published import Table
from stocktake.streaming.runner import (
    get_batch_commit_tag,
    get_batch_timestamp,
    drain_batch,
    start,
)


def start_daily_quality(
    lines: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that publishes counts of rows, nulls and negative quantities per ``entry_day``.

    Redelivered rows are counted once. Each batch adds its new rows to the published totals, so a late row
    updates its day no matter how old that day is.
    """
    table = _table(lines.sparkSession, output_dir)

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_stamp(get_batch_commit_tag(batch_id)):
            drain_batch(batch_df)
            return
        daily_counts = batch_df.groupBy("entry_day").agg(
            count("*").alias("righe"),
            *measure_null_counts(),
            *measure_negative_counts(),
        )
        if table.current():
            daily_counts = (
                daily_counts.union(table.read())
                .groupBy("entry_day")
                .sum()
                .toDF(*daily_counts.columns)
            )
        # One row per day fits in a single file, regardless of the number of state partitions.
        table.replace(
            daily_counts.repartition(1).sortWithinPartitions("entry_day"),
            get_batch_commit_tag(batch_id),
        )

    writer = (
        _deduplicate_lines(lines)
        .writeStream.outputMode("update")
        .foreachBatch(publish_batch)
    )
    return start(lines.sparkSession, writer, output_dir, interval)


def read_daily_quality(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the daily quality metrics as of the latest batch."""
    return _table(spark, output_dir).read()


def _deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Emit each row only in the first batch that contains it.

    Unlike ``dropDuplicates``, this combines duplicates before the shuffle.
    """
    entry_day = col("entered_at").cast("date").alias("entry_day")
    dated_lines = lines.filter(isnotnull("entered_at")).select(
        *LOAD_ORDER, *MEASURES, entry_day, get_batch_timestamp().alias("arrival")
    )
    deduplicated = (
        parse_measures(dated_lines)
        .groupBy(*LOAD_ORDER)
        .agg(
            *(F.max(name).alias(name) for name in ("entry_day", *MEASURES)),
            (F.min("arrival") == F.max("arrival")).alias("is_new"),
        )
    )
    return deduplicated.filter("is_new")


def _table(spark: SparkSession, output_dir: str) -> Table:
    return Table(spark, f"{output_dir}/daily_quality")
