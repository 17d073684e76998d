"""Alerts for materials that become understocked or overstocked, retracted if late data invalidates them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    get,
    inline,
    isnotnull,
    lit,
    struct,
    transform,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from stocktake.functions.kpi import stock_level
from stocktake.operators.turnover import prepare_kpi_rows
from stocktake.schema import OPTIMAL_STOCK
from stocktake.settings import REPORT_MONTHS, Months, Thresholds
from stocktake.streaming.changelog import ChangeLog
from stocktake.streaming.runner import start

_CALENDAR_TYPE = "array<struct<mese_n: bigint, domanda: double, giacenza: double>>"


def compute_alerts_per_code(
    inventory: DataFrame,
    months: Months = REPORT_MONTHS,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Return each code with all its ``alerts``: the months in which it enters a non-optimal stock class.

    The state per code is two running averages per calendar month, regardless of row count. A late row can change
    the alert for both its own month and the next, so all alerts for a code are recomputed together.
    """

    def build_month_averages(month_number: int) -> Column:
        in_month = col("mese_n") == month_number
        return struct(
            lit(month_number),
            *(avg(when(in_month, col(name))) for name in ("consumo", "stock_avg")),
        )

    def classify(month: Column) -> Column:
        return stock_level(
            month["giacenza"], month["domanda"], thresholds.safety, thresholds.target
        )

    def add_class_fields(month: Column, index: Column) -> Column:
        classified = month.withField("classe", get("classes", index))
        return classified.withField("previous_class", get("classes", index - 1))

    def is_alert(month: Column) -> Column:
        return (month["classe"] != OPTIMAL_STOCK) & ~month["classe"].eqNullSafe(
            month["previous_class"]
        )

    calendar = array(*map(build_month_averages, sorted(months.values()))).cast(
        _CALENDAR_TYPE
    )
    series = (
        prepare_kpi_rows(inventory, months)
        .filter(isnotnull("code"))
        .groupBy("code")
        .agg(calendar.alias("calendar"))
    )
    return (
        series.withColumn(
            "present", F.filter("calendar", lambda month: month["domanda"].isNotNull())
        )
        .withColumn("classes", transform("present", classify))
        .select(
            "code",
            F.filter(transform("present", add_class_fields), is_alert).alias("alerts"),
        )
    )


def start_stock_alerts(
    inventory: DataFrame,
    output_dir: str,
    months: Months = REPORT_MONTHS,
    thresholds: Thresholds = Thresholds(),
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that upserts the alerts of the codes affected by each batch.

    ``months`` determines the state schema and cannot change for an existing checkpoint, so include future months.
    """
    spark = inventory.sparkSession
    writer = compute_alerts_per_code(
        inventory, months, thresholds
    ).writeStream.outputMode("update")
    return start(
        spark,
        writer.foreachBatch(_get_changelog(spark, output_dir).record),
        output_dir,
        interval,
    )


def read_stock_alerts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the alerts that are valid as of the latest batch, one per row."""
    alerts = _get_changelog(spark, output_dir).read().select("code", inline("alerts"))
    return alerts.select(
        "code", "mese_n", "classe", "previous_class", "domanda", "giacenza"
    )


def _get_changelog(spark: SparkSession, output_dir: str) -> ChangeLog:
    return ChangeLog(spark, f"{output_dir}/alert_changes", ["code"])
