"""Audit the values and rows that cleaning silently changes or drops."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    first,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    rank,
    regexp_replace,
    row_number,
    struct,
    when,
)

from stocktake.functions.kpi import MONTHS_PER_YEAR
from stocktake.functions.numbers import ratio_or_zero, repair_number, to_num
from stocktake.functions.text import normalize_code, normalize_uom, stated_uom
from stocktake.operators.cleaning import (
    clean_values,
    dedup_keep_first,
    first_row,
    parse_measures,
)
from stocktake.operators.months import filter_known_months
from stocktake.operators.skew import (
    is_in_hot_bucket,
    deterministic_salt,
    with_group_aggregates,
)
from stocktake.operators.turnover import derive_measures
from stocktake.schema import KEY_COLUMNS, LOAD_ORDER, MEASURES
from stocktake.settings import REPORT_MONTHS, Months

# Differences within this tolerance are rounding errors from spreadsheet formulas.
BALANCE_TOLERANCE = 0.001


def find_dropped_duplicates(lines: DataFrame) -> DataFrame:
    """Return the rows dropped by deduplication, each with the position of the row kept for its key.

    ``conflicting`` flags differing cleaned quantities, and ``respelled`` flags differing raw codes.
    Non-skewed keys use a window with a single shuffle. Only hot keys incur the cost of a salted join.
    """
    value_cols = ("spelling", *MEASURES)
    cleaned = clean_values(lines.withColumn("spelling", col("code"))).select(
        *LOAD_ORDER, *KEY_COLUMNS, *value_cols
    )
    is_skewed = is_in_hot_bucket(cleaned, KEY_COLUMNS)
    non_skewed = _with_first_row_by_window(
        cleaned.filter(~is_skewed), (*LOAD_ORDER, *value_cols)
    )
    skewed = with_group_aggregates(
        # A hot key has one kept row per salt, so a hash join uses less memory than sorting all its rows.
        cleaned.filter(is_skewed).distinct().hint("shuffle_hash"),
        KEY_COLUMNS,
        [first_row(value_cols).alias("kept"), count("*").alias("copies")],
        deterministic_salt(*LOAD_ORDER),
        having=col("copies") > 1,
    ).drop("copies")

    def differs_from_kept(names: tuple[str, ...]) -> Column:
        return struct(*names) != struct(*(f"kept.{name}" for name in names))

    return (
        non_skewed.unionByName(skewed)
        .filter(differs_from_kept(LOAD_ORDER))
        .select(
            *LOAD_ORDER,
            "code",
            "mese_rif",
            *MEASURES,
            *(col(f"kept.{name}").alias(f"kept_{name}") for name in LOAD_ORDER),
            differs_from_kept(MEASURES).alias("conflicting"),
            (~col("spelling").eqNullSafe(col("kept.spelling"))).alias("respelled"),
        )
    )


def count_cleaning_changes(lines: DataFrame) -> DataFrame:
    """Count the values changed by cleaning and the sheets affected, by month, column and reason."""
    cleaned = lines.withColumns(
        {
            "new_code": normalize_code("code"),
            "new_uom": stated_uom("uom"),
            **{f"new_{name}": to_num(name) for name in MEASURES},
        }
    )
    code, new_code = col("code"), col("new_code")
    reasons = {
        "code": when(code.isNotNull() & new_code.isNull(), "nulled")
        .when((code != "") & (new_code == ""), "emptied")
        .when(code != new_code, "respelled"),
        "uom": when(isnull("new_uom"), "defaulted").when(
            col("uom") != col("new_uom"), "respelled"
        ),
    }
    for name in MEASURES:
        parsed = col(f"new_{name}")
        reasons[name] = (
            when(isnull(name), "missing")
            .when(parsed.isNull(), "unparseable")
            .when(parsed < 0, "clamped")
        )

    # Pre-aggregate to reduce the rows to unpivot, since each sheet has few combinations of reasons.
    per_sheet = (
        cleaned.withColumns(reasons).groupBy("mese_rif", "src_idx", *reasons).count()
    )
    return (
        per_sheet.unpivot(
            ["mese_rif", "src_idx", "count"], list(reasons), "colonna", "reason"
        )
        .groupBy("mese_rif", "colonna", "reason")
        .agg(
            F.sum("count").alias("n_values"),
            count_distinct("src_idx").alias("n_sheets"),
        )
        .filter(col("reason").isNotNull())
    )


def find_unparseable_values(lines: DataFrame) -> DataFrame:
    """Summarise unparseable quantities by column and format pattern: '12,50' has the ``shape`` '9,9'."""
    raw_values = lines.unpivot(list(LOAD_ORDER), list(MEASURES), "colonna", "value")
    unparseable = raw_values.filter(col("value").isNotNull() & to_num("value").isNull())
    return unparseable.groupBy(
        "colonna", regexp_replace("value", "[0-9]+", "9").alias("shape")
    ).agg(
        count("*").alias("n_values"),
        count_distinct("value").alias("n_distinct"),
        count_distinct("src_idx").alias("n_sheets"),
        first_row(["value"])["value"].alias("example"),
    )


def recoverable_quantities(lines: DataFrame) -> DataFrame:
    """Compute the quantity lost per month and measure because unparseable values such as '12,5' were set to 0.

    Only rows kept by deduplication are counted, and repaired negatives are still clamped to 0.
    """
    deduplicated = dedup_keep_first(
        lines.withColumn("code", normalize_code("code")).select(
            *KEY_COLUMNS, *LOAD_ORDER, "uom", *MEASURES
        )
    )
    values = deduplicated.unpivot(
        ["mese_rif", "uom"], list(MEASURES), "colonna", "text"
    ).withColumn("number", to_num("text"))
    is_unparseable = isnotnull("text") & isnull("number")
    repaired = values.withColumn(
        "repaired", when(is_unparseable, repair_number("text", normalize_uom("uom")))
    )
    return repaired.groupBy("mese_rif", "colonna").agg(
        count_if(is_unparseable).alias("n_zeroed"),
        count(to_num("repaired")).alias("n_recoverable"),
        F.sum(greatest(lit(0.0), "number")).alias("cleaned_tot"),
        F.sum(greatest(lit(0.0), to_num("repaired"))).alias("recoverable_tot"),
    )


def find_code_collisions(lines: DataFrame) -> DataFrame:
    """Return the normalised codes that have multiple raw spellings, with the most frequent spelling of each."""
    # Aggregate first so that each spelling is normalised once rather than once per row.
    spelling_counts = lines.groupBy(col("code").alias("spelling")).count()
    code_stats = spelling_counts.groupBy(normalize_code("spelling").alias("code")).agg(
        count("*").alias("n_spellings"),
        F.sum("count").alias("righe"),
        min_by("spelling", struct(-col("count"), "spelling")).alias("main_spelling"),
        F.max("count").alias("main_rows"),
    )
    description_counts = lines.groupBy(normalize_code("code").alias("code")).agg(
        count_distinct("description").alias("n_descriptions")
    )
    return code_stats.filter(col("n_spellings") > 1).join(description_counts, "code")


def compare_dedup_policies(
    lines: DataFrame, months: Months = REPORT_MONTHS
) -> DataFrame:
    """Compare monthly consumption and turnover when keeping the ``first``, ``last`` or ``all`` rows per key."""
    metric_cols = ("consumo", "stock_avg")
    rows = (
        derive_measures(clean_values(lines))
        .select(*KEY_COLUMNS, *LOAD_ORDER, *metric_cols)
        .distinct()
    )
    per_key = rows.groupBy(*KEY_COLUMNS).agg(
        first_row(metric_cols).alias("first"),
        F.max(struct(*LOAD_ORDER, *metric_cols)).alias("last"),
        struct(*(F.sum(name).alias(name) for name in metric_cols)).alias("all"),
        count("*").alias("copies"),
    )

    def build_policy_struct(policy: str, row_count: Column) -> Column:
        return struct(
            lit(policy).alias("policy"),
            row_count.alias("righe"),
            *(f"{policy}.{name}" for name in metric_cols),
        )

    policies = array(
        build_policy_struct("first", lit(1)),
        build_policy_struct("last", lit(1)),
        build_policy_struct("all", col("copies")),
    )
    monthly = (
        filter_known_months(per_key, months)
        .select("mese_rif", inline(policies))
        .groupBy("policy", "mese_rif")
        .agg(
            F.sum("righe").alias("righe"),
            F.sum("consumo").alias("consumo_tot"),
            (F.sum("stock_avg") / F.sum("righe")).alias("stock_med"),
        )
    )
    return monthly.withColumn(
        "turnover_annuo",
        ratio_or_zero(col("consumo_tot") * MONTHS_PER_YEAR, "stock_med"),
    )


def find_balance_mismatches(
    lines: DataFrame, tolerance: float = BALANCE_TOLERANCE
) -> DataFrame:
    """Return rows whose issued quantity differs from book stock minus counted stock, with the difference as ``gap``."""
    parsed = parse_measures(lines.select(*LOAD_ORDER, "code", "mese_rif", *MEASURES))
    with_gap = parsed.withColumn("gap", col("stock") - col("real") - col("outgoing"))
    return with_gap.filter(F.abs("gap") > tolerance).distinct()


def _with_first_row_by_window(df: DataFrame, order: tuple[str, ...]) -> DataFrame:
    """Drop exact duplicates and add each key's first row as ``kept``. ``order`` must list all non-key columns."""
    running_window = (
        Window.partitionBy(*KEY_COLUMNS)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # Apply ``first`` per column, because applying it to a struct would shuffle every value twice.
    first_values = struct(
        *(first(name).over(running_window).alias(name) for name in order)
    )
    # Exact duplicates share a rank, so the row number equals the rank only for the first of them.
    is_duplicate = row_number().over(running_window) > rank().over(running_window)
    return (
        df.withColumns({"kept": first_values, "is_copy": is_duplicate})
        .filter(~col("is_copy"))
        .drop("is_copy")
    )
