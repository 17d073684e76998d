"""Median-based outlier detection for mistyped quantities and incorrectly loaded months."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    first,
    inline,
    lit,
    median,
    struct,
    try_divide,
    when,
)

from stocktake.functions.order import row_order_key
from stocktake.operators.cleaning import parse_measures
from stocktake.operators.months import filter_known_months
from stocktake.operators.ranking import exact_median
from stocktake.schema import MEASURES
from stocktake.settings import REPORT_MONTHS, Months
from stocktake.sources.scratch import materialize

# Scale factor and conventional threshold for the modified z-score (Iglewicz and Hoaglin).
MAD_TO_Z = 0.6745
Z_SCORE_THRESHOLD = 3.5
# A series with fewer values or a smaller MAD has no reliable spread to score against.
MIN_VALUES = 5
MIN_MAD = 0.001

_SERIES_KEYS = ["code", "colonna"]
# Above this many hot codes, use shuffle joins and let adaptive query execution split the skewed partitions.
_MAX_BROADCAST_CODES = 50_000


def find_quantity_outliers(
    inventory: DataFrame, rows_per_task: int = 100_000
) -> DataFrame:
    """Return quantities that are far from their code's median, relative to its median absolute deviation (MAD).

    Codes with up to ``rows_per_task`` rows are scored in a single shuffle. The few hot codes above that limit,
    such as catch-all codes, get the same exact statistics from a distributed ranking.
    """
    rows_with_code = parse_measures(inventory).filter(col("code").isNotNull())
    rows = rows_with_code.select(
        row_order_key(inventory).alias("row_id"), "code", *MEASURES
    )
    hot_codes = materialize(
        rows.groupBy("code").count().filter(col("count") > rows_per_task), "large-codes"
    )
    hot_code_count = hot_codes.count()
    if hot_code_count == 0:
        with_mad = _with_mad_by_window(rows)
    else:
        join_strategy = (
            "broadcast" if hot_code_count <= _MAX_BROADCAST_CODES else "merge"
        )
        regular_rows, hot_rows = (
            rows.join(hot_codes.hint(join_strategy), "code", how)
            for how in ("left_anti", "left_semi")
        )
        with_mad = _with_mad_by_window(regular_rows).unionByName(
            _with_mad_by_ranking(hot_rows, join_strategy)
        )

    z_score = try_divide(MAD_TO_Z * (col("value") - col("median")), "mad")
    outliers = with_mad.filter(
        (col("count") >= MIN_VALUES)
        & (col("mad") >= MIN_MAD)
        & (F.abs(z_score) > Z_SCORE_THRESHOLD)
    )
    return outliers.select(
        "row_id", "colonna", "code", "value", "median", "mad", z_score.alias("score")
    )


def profile_measures_by_month(
    inventory: DataFrame, months: Months = REPORT_MONTHS
) -> DataFrame:
    """Compute counts, range, mean, exact median and month-over-month median ratio per measure and month."""
    rows = parse_measures(filter_known_months(inventory, months))
    values = rows.unpivot(["mese_rif", "mese_n"], list(MEASURES), "colonna", "value")
    value = col("value")
    profile = values.groupBy("mese_rif", "mese_n", "colonna").agg(
        count_if(value.isNull()).alias("null_n"),
        count_if(value == 0).alias("zeros"),
        count_if(value < 0).alias("negatives"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
        avg(value).alias("mean"),
    )
    medians = exact_median(values, ["mese_n", "colonna"], value)
    previous_median = first("median").over(
        Window.partitionBy("colonna").orderBy("mese_n").rangeBetween(-1, -1)
    )
    ratio = when(previous_median > 0, col("median") / previous_median)
    with_medians = profile.join(medians, ["mese_n", "colonna"], "left")
    return with_medians.select(
        *profile.columns, "median", ratio.alias("median_ratio")
    ).drop("mese_n")


def _unpivot_measures(rows: DataFrame) -> DataFrame:
    # Unlike ``unpivot``, ``inline`` preserves the partitioning of its input.
    measures = array(
        *(
            struct(lit(name).alias("colonna"), col(name).alias("value"))
            for name in MEASURES
        )
    )
    return rows.select("row_id", "code", inline(measures)).filter(
        col("value").isNotNull()
    )


def _with_mad_by_window(rows: DataFrame) -> DataFrame:
    series_window = Window.partitionBy(*_SERIES_KEYS)
    with_medians = _unpivot_measures(rows.repartition("code")).withColumns(
        {
            "count": count("*").over(series_window),
            "median": median("value").over(series_window),
        }
    )
    return with_medians.withColumn(
        "mad", median(F.abs(col("value") - col("median"))).over(series_window)
    )


def _with_mad_by_ranking(rows: DataFrame, join_strategy: str) -> DataFrame:
    def join_stats(values: DataFrame, series_stats: DataFrame) -> DataFrame:
        return values.join(
            materialize(series_stats, "medians").hint(join_strategy), _SERIES_KEYS
        )

    values = materialize(_unpivot_measures(rows), "large-series")
    series_counts = values.groupBy(*_SERIES_KEYS).count()
    with_medians = join_stats(
        values,
        exact_median(values, _SERIES_KEYS, col("value")).join(
            series_counts, _SERIES_KEYS
        ),
    )
    return join_stats(
        with_medians,
        exact_median(
            with_medians, _SERIES_KEYS, F.abs(col("value") - col("median")), "mad"
        ),
    )
