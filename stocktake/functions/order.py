"""Row ordering helpers. DataFrames are unordered, so datasets store their row order in columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from stocktake.schema import LOAD_ORDER


def get_order_columns(df: DataFrame) -> tuple[str, ...]:
    """Return the columns that define row order: ``LOAD_ORDER`` if present, else ``row_id``, else an empty tuple."""
    return next(
        (
            order_cols
            for order_cols in (LOAD_ORDER, ("row_id",))
            if set(order_cols) <= set(df.columns)
        ),
        (),
    )


def row_order_key(df: DataFrame) -> Column:
    """Build a single sort key from the order columns. The key is constant if there are none."""
    order_cols = get_order_columns(df)
    return col(order_cols[0]) if len(order_cols) == 1 else struct(*order_cols)
