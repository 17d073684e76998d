"""Slowly changing dimension (SCD Type 2) history of each material's description and unit, by month."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    inline,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
    zeroifnull,
)

from stocktake.functions.order import get_order_columns
from stocktake.operators.cleaning import first_row
from stocktake.operators.series import aggregate_by_code_and_month, code_month_window

TRACKED_COLUMNS = ("description", "uom")


def monthly_states(rows: DataFrame) -> DataFrame:
    """Return the tracked columns of the first row per code and ``mese_n`` as a ``state`` struct."""
    first_rows = aggregate_by_code_and_month(
        rows, first_row(TRACKED_COLUMNS, get_order_columns(rows)).alias("first")
    )
    return first_rows.select(
        "code",
        "mese_n",
        struct(*(f"first.{name}" for name in TRACKED_COLUMNS)).alias("state"),
    )


def build_history(states: DataFrame) -> DataFrame:
    """Create a version each time a code's state changes. ``valid_to`` is exclusive, and null for open versions."""
    is_new = ~col("state").eqNullSafe(lag("state").over(code_month_window()))
    return (
        states.withColumn("is_new", is_new)
        .filter("is_new")
        .select(
            "code",
            row_number().over(code_month_window()).alias("version"),
            "state.*",
            col("mese_n").alias("valid_from"),
            lead("mese_n").over(code_month_window()).alias("valid_to"),
        )
    )


def extend_history(history: DataFrame, states: DataFrame) -> DataFrame:
    """Merge the states of one month, which must be later than all of ``history``, and close superseded versions.

    Only open versions are joined. Merging the same month again is idempotent.
    """
    is_open = isnull("valid_to")
    current = history.filter(is_open).select(
        "code", "version", struct(*TRACKED_COLUMNS).alias("known"), "valid_from"
    )
    is_new_code = isnull("version")
    has_changed = (col("mese_n") > col("valid_from")) & (col("state") != col("known"))

    def build_version(
        number: Column, state_column: str, valid_from: str, valid_to: Column
    ) -> Column:
        validity = col(valid_from).alias("valid_from"), valid_to.cast("bigint").alias(
            "valid_to"
        )
        return struct(number.alias("version"), f"{state_column}.*", *validity)

    existing_version = when(
        ~is_new_code,
        build_version(
            col("version"), "known", "valid_from", when(has_changed, col("mese_n"))
        ),
    )
    new_version = when(
        is_new_code | has_changed,
        build_version(zeroifnull("version") + 1, "state", "mese_n", lit(None)),
    )
    merged = current.join(states, "code", "full").select(
        "code", inline(array_compact(array(existing_version, new_version)))
    )
    return history.filter(~is_open).unionByName(merged)
