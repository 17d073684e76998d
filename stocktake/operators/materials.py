"""Build material master data and group codes that refer to the same material."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    min_by,
    struct,
    when,
)

from stocktake.functions.order import row_order_key
from stocktake.functions.text import fold
from stocktake.operators.components import find_connected_components
from stocktake.operators.skew import deterministic_salt, with_group_aggregates


def build_material_master(inventory: DataFrame) -> DataFrame:
    """Return each code's most frequent description and unit (the earliest on a tie) and their distinct counts."""
    rows_with_code = inventory.filter(col("code").isNotNull())
    rows = rows_with_code.select(
        "code", row_order_key(inventory).alias("place"), "description", "uom"
    )
    value_counts = (
        rows.unpivot(["code", "place"], None, "colonna", "value")
        .groupBy("code", "colonna", "value")
        .agg(count("*").alias("votes"), F.min("place").alias("first"))
    )

    def build_mode_aggs(name: str, count_alias: str) -> list[Column]:
        is_candidate = (col("colonna") == name) & isnotnull("value")
        mode = min_by("value", when(is_candidate, struct(-col("votes"), "first")))
        return [mode.alias(name), count_if(is_candidate).alias(count_alias)]

    return value_counts.groupBy("code").agg(
        F.sum(when(col("colonna") == "uom", col("votes"))).alias("righe"),
        *build_mode_aggs("description", "n_descriptions"),
        *build_mode_aggs("uom", "n_units"),
    )


def group_materials_by_description(inventory: DataFrame) -> DataFrame:
    """Group codes connected by shared descriptions, returning each code with its group's minimum code and size.

    Each code is linked only to the minimum code of each description, which yields the same connected components
    as linking every pair.
    """
    rows_with_code = inventory.filter(col("code").isNotNull())
    description_codes = (
        rows_with_code.select(fold("description").alias("text"), "code")
        .distinct()
        .filter(col("text") != "")
    )
    shared_descriptions = with_group_aggregates(
        description_codes,
        ["text"],
        [F.min("code").alias("other"), count("*").alias("codes")],
        deterministic_salt("code"),
        col("codes") > 1,
    )
    components = find_connected_components(
        shared_descriptions.filter(col("code") != col("other")).withColumnRenamed(
            "code", "node"
        )
    )

    non_roots = components.select(
        col("node").alias("code"), col("other").alias("group_code")
    )
    roots = non_roots.select(col("group_code").alias("code"), "group_code").distinct()
    members = non_roots.union(roots)
    grouped = with_group_aggregates(
        members,
        ["group_code"],
        [count("*").alias("group_size")],
        deterministic_salt("code"),
    )
    codes = rows_with_code.select("code").distinct()
    return codes.join(grouped, "code", "left").select(
        "code",
        coalesce("group_code", "code").alias("group_code"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )
