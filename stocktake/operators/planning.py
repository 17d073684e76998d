"""Purchase planning reports: replenishment, overstock and ABC classification."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, greatest, lit, max_by, rint, when

from stocktake.functions.numbers import round_half_up
from stocktake.functions.order import get_order_columns
from stocktake.operators.cleaning import first_row
from stocktake.operators.ranking import get_top_k_rows, with_running_totals
from stocktake.operators.series import aggregate_by_code_and_month
from stocktake.schema import OVERSTOCK
from stocktake.settings import Thresholds


def top_overstock(items: DataFrame, k: int = 100) -> DataFrame:
    """Return the top ``k`` classified materials by stock above target, with their share of the total excess."""
    excess = (col("giacenza_media") - col("target")).alias("excess")
    overstocked = items.filter(col("classe") == OVERSTOCK).select(
        "code", "domanda_media", "giacenza_media", excess
    )
    total_excess = overstocked.agg(F.sum("excess")).scalar()
    top_items = get_top_k_rows(
        overstocked, [round_half_up("excess", 6).desc(), "code"], k
    )
    return top_items.select(
        "position",
        *overstocked.columns,
        (col("excess") / total_excess).alias("excess_share"),
    )


def build_replenishment_list(
    kpi_rows: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """List understocked codes from ``prepare_kpi_rows``, with the quantity to bring their latest stock to target."""
    monthly = aggregate_by_code_and_month(
        kpi_rows,
        count("*").alias("righe"),
        *(F.sum(name).alias(name) for name in ("consumo", "stock_avg", "real")),
        first_row(
            ["description", "uom", "mese_rif"], get_order_columns(kpi_rows)
        ).alias("label"),
    )
    item_stats = monthly.groupBy("code").agg(
        (F.sum("consumo") / F.sum("righe")).alias("domanda_media"),
        (F.sum("stock_avg") / F.sum("righe")).alias("giacenza_media"),
        max_by("label", "mese_n").alias("label"),
        max_by("real", "mese_n").alias("on_hand"),
    )
    target = col("domanda_media") * thresholds.target
    order_qty = round_half_up(greatest(lit(0.0), target - col("on_hand")), 6)
    return item_stats.filter(
        col("giacenza_media") < col("domanda_media") * thresholds.safety
    ).select(
        "code",
        "label.description",
        "label.uom",
        col("label.mese_rif").alias("last_month"),
        "domanda_media",
        "on_hand",
        target.alias("target"),
        order_qty.alias("order_qty"),
    )


def classify_abc(
    kpi_rows: DataFrame, a_share: float = 0.8, b_share: float = 0.95
) -> DataFrame:
    """Rank codes with positive consumption and assign each an ABC class by the cumulative share preceding it."""
    rows_with_code = kpi_rows.filter(col("code").isNotNull())
    consumption = rows_with_code.groupBy("code").agg(
        round_half_up(F.sum("consumo"), 3).alias("consumo_tot")
    )
    # Scale to whole thousandths so that the floating-point sum does not depend on row order.
    thousandths = rint(col("consumo_tot") * 1000)
    ranked = with_running_totals(
        consumption.filter(col("consumo_tot") > 0),
        [desc("consumo_tot"), "code"],
        {"position": lit(1), "consumed": thousandths},
    )
    preceding_share = (col("consumed") - thousandths) / col("consumed_total")
    return ranked.select(
        "position",
        "code",
        "consumo_tot",
        (col("consumed") / col("consumed_total")).alias("cum_share"),
        when(preceding_share < a_share, "A")
        .when(preceding_share < b_share, "B")
        .otherwise("C")
        .alias("abc"),
    )
