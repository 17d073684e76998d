"""Incrementally maintain monthly turnover and DIO from a stream of raw rows.

A late row can supersede the row already counted for its key. Instead of re-aggregating whole months, each batch
adds its rows to a small ledger and retracts the superseded ones. The ledger stores one integer sum per power of
two, so retracting a value leaves no rounding error, regardless of its magnitude.

For each key, the state holds both the currently counted row and the row counted in the key's first batch, so the
first replacement needs no lookup in earlier batches. Only replacement rows are written to the changelog, for
the rare case where a key's row is replaced again.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    floor,
    greatest,
    isnotnull,
    lit,
    log2,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from stocktake.functions.text import month_name, month_ordinal
from stocktake.operators.cleaning import clean_values, first_row
from stocktake.operators.skew import join_null_safe
from stocktake.operators.turnover import compute_turnover_by_month
from stocktake.schema import KEY_COLUMNS, LOAD_ORDER, MEASURES
from stocktake.settings import REPORT_MONTHS, Months
from stocktake.sources.published import Table
from stocktake.sources.scratch import new_scratch_path
from stocktake.streaming.changelog import ChangeLog
from stocktake.streaming.runner import get_batch_commit_tag, get_batch_timestamp, start

_KEYS = (*KEY_COLUMNS, "mese_n")

# A double is an integer multiple of 2 ** (exponent - 52), and the smallest possible step is 2 ** -1074.
_FRACTION_BITS = 52
_MIN_EXPONENT = -1074


def start_monthly_kpis(
    lines: DataFrame,
    output_dir: str,
    months: Months = REPORT_MONTHS,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that publishes ``compute_turnover_by_month`` for all cleaned rows after each batch.

    Rows outside ``months`` are dropped, so include future months in advance. Batches are identified by their
    start time, so the clock must not move backwards between batches.
    """
    spark = lines.sparkSession
    replacement_log = ChangeLog(spark, f"{output_dir}/displacing_rows", _KEYS)
    ledger = Table(spark, f"{output_dir}/ledger")
    kpi_table = _get_kpi_table(spark, output_dir)
    staging_table = Table(spark, new_scratch_path(spark, "batch"))

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        staging_table.replace(batch_df)
        changes = staging_table.read()
        replacements = changes.filter("displaces")
        replacement_log.record(replacements.select(*_KEYS, "counted"), batch_id)
        if not ledger.has_stamp(get_batch_commit_tag(batch_id)):
            entries = _build_ledger_entries(changes.select("mese_n", "counted.*"), 1)
            if ledger.current():
                entries = entries.union(
                    _build_ledger_entries(
                        _get_superseded_rows(replacements, replacement_log), -1
                    )
                ).union(ledger.read())
            totals = entries.groupBy("mese_n", "figure", "power").agg(
                F.sum("units").alias("units")
            )
            ledger.replace(totals, get_batch_commit_tag(batch_id))
        kpi_table.replace(
            compute_turnover_by_month(_aggregate_monthly_totals(ledger.read(), months)),
            get_batch_commit_tag(batch_id),
        )

    return start(
        spark,
        _get_changed_keys(lines, months)
        .writeStream.outputMode("update")
        .foreachBatch(publish_batch),
        output_dir,
        interval,
    )


def read_monthly_kpis(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the monthly KPIs as of the latest batch."""
    return _get_kpi_table(spark, output_dir).read()


def _get_changed_keys(lines: DataFrame, months: Months) -> DataFrame:
    """Return the keys whose ``counted`` row arrived in the current batch."""
    enriched = lines.withColumns(
        {"mese_n": month_ordinal("mese_rif", months), "arrival": get_batch_timestamp()}
    )
    key_state = (
        clean_values(enriched.filter(isnotnull("mese_n")))
        .groupBy(*_KEYS)
        .agg(
            first_row(MEASURES, [*LOAD_ORDER, "arrival"]).alias("counted"),
            first_row(MEASURES, ["arrival", *LOAD_ORDER]).alias("counted_first"),
            F.max("arrival").alias("last_arrival"),
            count("*").alias("seen"),
        )
    )
    changed_keys = key_state.filter(col("counted.arrival") == col("last_arrival"))
    return changed_keys.withColumn(
        "displaces", col("counted_first.arrival") < col("last_arrival")
    )


def _get_superseded_rows(
    replacements: DataFrame, replacement_log: ChangeLog
) -> DataFrame:
    """Return the previously counted measures for each key in ``replacements``."""
    previous_values = [col(f"counted_first.{name}") for name in MEASURES]
    lookup_candidates = replacements.filter(col("seen") > 2)
    # The collected list is bounded by the number of months. A literal filter lets Parquet skip the other months.
    if affected_months := lookup_candidates.agg(collect_set("mese_n")).first()[0]:
        logged_rows = replacement_log.before_last_batch(lookup_candidates).filter(
            col("mese_n").isin(affected_months)
        )
        replacements = join_null_safe(
            replacements,
            logged_rows.withColumnRenamed("counted", "logged"),
            _KEYS,
            "left",
        )
        previous_values = [
            coalesce(f"logged.{name}", initial)
            for name, initial in zip(MEASURES, previous_values)
        ]
    return replacements.select("mese_n", *previous_values).toDF("mese_n", *MEASURES)


def _build_ledger_entries(df: DataFrame, sign: int) -> DataFrame:
    """Encode each cleaned row's measures, plus a row count of 1, as ``sign * units * 2 ** power``."""
    with_row_count = df.withColumn("righe", lit(1.0))
    value = col("value")
    # Keep one extra bit, since ``log2`` of a value just below a power of two can round up to an integer.
    power = greatest(floor(log2(value)) - _FRACTION_BITS - 1, lit(_MIN_EXPONENT))
    units = ((value / F.pow(2.0, power)).cast("bigint") * sign).cast("decimal(38, 0)")
    metrics = with_row_count.unpivot("mese_n", ["righe", *MEASURES], "figure", "value")
    return metrics.select(
        "mese_n", "figure", power.alias("power"), units.alias("units")
    )


def _aggregate_monthly_totals(ledger: DataFrame, months: Months) -> DataFrame:
    def sum_metric(metric: str) -> Column:
        return F.sum(
            when(
                col("figure") == metric,
                col("units").cast("double") * F.pow(2.0, "power"),
            )
        )

    return ledger.groupBy(month_name("mese_n", months).alias("mese_rif"), "mese_n").agg(
        sum_metric("righe").cast("bigint").alias("righe"),
        sum_metric("outgoing").alias("consumo_tot"),
        ((sum_metric("stock") + sum_metric("real")) / 2).alias("stock_tot"),
    )


def _get_kpi_table(spark: SparkSession, output_dir: str) -> Table:
    return Table(spark, f"{output_dir}/monthly_kpis")
