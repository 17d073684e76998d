"""Validation checks for the column rules in the data dictionary."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from stocktake.functions.numbers import parse_numeric_column
from stocktake.functions.order import row_order_key
from stocktake.functions.text import DEFAULT_UNIT, normalize_code, normalize_uom
from stocktake.schema import INVENTORY_COLUMNS, LOAD_ORDER, MEASURES
from stocktake.settings import REPORT_MONTHS, Months


def build_column_rules(
    df: DataFrame, months: Months = REPORT_MONTHS
) -> dict[str, Column]:
    """Return the validation predicate for each inventory column. Null values never pass."""
    return {
        "code": col("code").rlike(r"\A[A-Z0-9]+\z"),
        "description": col("description").isNotNull(),
        "uom": col("uom") == DEFAULT_UNIT,
        **{name: parse_numeric_column(df, name) >= 0 for name in MEASURES},
        "mese_rif": col("mese_rif").isin(*months),
    }


def count_rule_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Return each rule's checked row count, violation count and first violating row, in one scan."""
    rule_results = (
        struct(
            lit(name).alias("colonna"),
            count("*").alias("checked_rows"),
            count_if(_violates_rule(rule)).alias("violations"),
            F.min(when(_violates_rule(rule), row_order_key(df))).alias("first_row_id"),
        )
        for name, rule in rules.items()
    )
    return df.agg(array(*rule_results).alias("outcomes")).select(inline("outcomes"))


def validate_lines(lines: DataFrame, months: Months = REPORT_MONTHS) -> DataFrame:
    """Return each distinct input row unmodified, listing its invalid columns in ``broken`` (empty if none).

    Codes and units are validated after normalization. Quantities are validated before cleaning, which
    would mask invalid values by replacing them with 0.
    """
    rules = build_column_rules(lines, months) | {
        "code": normalize_code("code") != "",
        "uom": normalize_uom("uom") == DEFAULT_UNIT,
    }
    invalid_columns = concat_ws(
        ",", *(when(_violates_rule(rule), name) for name, rule in rules.items())
    )
    return (
        lines.select(*LOAD_ORDER, *INVENTORY_COLUMNS)
        .distinct()
        .withColumn("broken", invalid_columns)
    )


def _violates_rule(rule: Column) -> Column:
    return ~rule.eqNullSafe(True)
