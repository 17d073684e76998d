"""KPI formulas and threshold-based classification. Doubles are compared exactly, with no tolerance."""

from pyspark.sql import Column
from pyspark.sql.functions import when

from stocktake import schema
from stocktake.functions.columns import ColumnLike, column
from stocktake.settings import Thresholds

MONTHS_PER_YEAR = 12
DAYS_PER_YEAR = 365.0


def days_outstanding(
    annual_turnover: ColumnLike, days: float = DAYS_PER_YEAR
) -> Column:
    """Compute days inventory outstanding (DIO). Return null unless turnover is positive."""
    turnover = column(annual_turnover)
    return when(turnover > 0, days / turnover)


def stock_level(
    stock: ColumnLike,
    demand: ColumnLike,
    safety_months: float | Column,
    target_months: float | Column,
) -> Column:
    """Classify stock by months of demand. The optimal range is ``safety_months`` to ``target_months``, inclusive."""
    stock, demand = column(stock), column(demand)
    return (
        when(stock < demand * safety_months, schema.UNDERSTOCK)
        .when(stock > demand * target_months, schema.OVERSTOCK)
        .otherwise(schema.OPTIMAL_STOCK)
    )


def rotation_class(rate: ColumnLike, thresholds: Thresholds = Thresholds()) -> Column:
    """Classify a monthly rotation rate. Negative rates and rates equal to the high threshold are medium."""
    rate = column(rate)
    return (
        when(rate > thresholds.high_rotation, schema.HIGH_ROTATION)
        .when((rate > thresholds.low_rotation) | (rate < 0), schema.MEDIUM_ROTATION)
        .when(rate > 0, schema.LOW_ROTATION)
        .otherwise(schema.NO_ROTATION)
    )
