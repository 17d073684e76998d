"""Material-level queries: monthly trends, inventory planning and master data."""

from pyspark.sql import DataFrame, SparkSession

from stocktake.operators import materials, planning, series, similarity
from stocktake.operators.turnover import prepare_kpi_rows
from stocktake.queries import inputs
from stocktake.sources.tables import read_months


def item_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each material's monthly totals, moving-average and cumulative demand, and implied receipts."""
    return series.compute_item_monthly_trend(
        inputs.read_stored_kpi_rows(spark, data_dir)
    )


def missing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the months missing between each material's first and last reported month."""
    months = read_months(spark, data_dir)
    return series.find_missing_months(
        prepare_kpi_rows(inputs.stored_inventory(spark, data_dir), months), months
    )


def class_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count month-over-month transitions between stock-level classes."""
    months = read_months(spark, data_dir)
    return series.count_class_transitions(
        prepare_kpi_rows(inputs.stored_inventory(spark, data_dir), months), months
    )


def dead_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of three or more consecutive months in which a material had stock but no consumption."""
    return series.find_dead_stock(inputs.read_stored_kpi_rows(spark, data_dir))


def demand_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each material's next-month demand using exponential smoothing."""
    return series.forecast_smoothed_demand(inputs.read_stored_kpi_rows(spark, data_dir))


def top_overstock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 materials by stock above target."""
    return planning.top_overstock(inputs.read_stored_items(spark, data_dir))


def replenishment_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List understocked materials with their order quantities."""
    return planning.build_replenishment_list(
        inputs.read_stored_kpi_rows(spark, data_dir)
    )


def abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank consumed materials by total consumption and assign ABC classes."""
    return planning.classify_abc(inputs.read_stored_kpi_rows(spark, data_dir))


def material_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent description and unit per code, with the distinct count of each."""
    return materials.build_material_master(inputs.stored_inventory(spark, data_dir))


def similar_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of near-duplicate descriptions, which deduplication treats as different materials."""
    return similarity.find_similar_descriptions(
        inputs.stored_inventory(spark, data_dir)
    )


def material_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group codes connected by shared descriptions to identify recoded and mislabelled materials."""
    return materials.group_materials_by_description(
        inputs.stored_inventory(spark, data_dir)
    )
