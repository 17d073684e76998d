"""Impute values that cleaning leaves empty or sets to 0: a code from its description, a quantity from the other two."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from stocktake.functions.numbers import finite_or_null
from stocktake.functions.text import fold, normalize_code
from stocktake.operators.cleaning import (
    clean_inventory,
    dedup_keep_first,
    parse_measures,
)
from stocktake.operators.prefilter import bloom_prefilter
from stocktake.operators.skew import deterministic_salt, salted_join, collect_used_salts
from stocktake.schema import INVENTORY_COLUMNS, LOAD_ORDER, MEASURES

HAS_GAP = "has_gap"


def flag_missing_values(raw_rows: DataFrame) -> DataFrame:
    """Normalize codes and deduplicate as cleaning does, but leave missing or non-numeric quantities null.

    ``has_gap`` flags rows with a missing code or quantity.
    """
    normalized = raw_rows.select(*LOAD_ORDER, *INVENTORY_COLUMNS).withColumn(
        "code", normalize_code("code")
    )
    return dedup_keep_first(parse_measures(normalized)).withColumn(
        HAS_GAP, reduce(or_, map(_is_missing, ("code", *MEASURES)))
    )


def infer_missing_values(rows: DataFrame) -> DataFrame:
    """Add ``filled_code`` and ``filled_<measure>`` to the output of ``flag_missing_values``; null unless imputed.

    A code is inferred if the description, ignoring case and padding, maps to exactly one code. A quantity is derived
    from stock = real + outgoing, provided the other two quantities and the result are non-negative.
    """
    is_code_missing = _is_missing("code")
    salt = deterministic_salt(*LOAD_ORDER)
    keyed_rows = rows.withColumn("wording", fold("description"))
    known_code = when(~is_code_missing, col("code"))
    code_lookup = (
        keyed_rows.filter(col("wording") != "")
        .groupBy("wording")
        .agg(
            when(F.min(known_code) == F.max(known_code), F.min(known_code)).alias(
                "filled_code"
            ),
            collect_used_salts(when(is_code_missing, salt)),
        )
    )
    joined = salted_join(
        keyed_rows.filter(is_code_missing), code_lookup, ["wording"], salt, "left"
    ).drop("wording")

    stock, real, outgoing = (when(col(name) >= 0, col(name)) for name in MEASURES)
    derived_measures = {
        "stock": real + outgoing,
        "real": stock - outgoing,
        "outgoing": stock - real,
    }
    return (
        rows.filter(~is_code_missing)
        .unionByName(joined, allowMissingColumns=True)
        .withColumns(
            {
                f"filled_{name}": when(
                    _is_missing(name) & (value >= 0), finite_or_null(value)
                )
                for name, value in derived_measures.items()
            }
        )
    )


def apply_imputations(imputations: DataFrame) -> DataFrame:
    """Apply the values from ``infer_missing_values`` and clean the result. An imputed code can create a duplicate."""
    return clean_inventory(
        imputations.withColumns(
            {name: coalesce(f"filled_{name}", name) for name in ("code", *MEASURES)}
        )
    )


def build_imputation_log(
    imputations: DataFrame, imputed_inventory: DataFrame
) -> DataFrame:
    """Return one row per missing value, imputed or not. ``stored`` is true if its row is in ``imputed_inventory``."""

    def build_entry(name: str, code: Column, quantity: Column) -> Column:
        imputed_fields = code.cast("string").alias("filled_code"), quantity.cast(
            "double"
        ).alias("filled_quantity")
        return when(
            _is_missing(name), struct(lit(name).alias("colonna"), *imputed_fields)
        )

    row_key = struct(*LOAD_ORDER).alias("place")
    null_value = lit(None)
    entries = [
        build_entry("code", col("filled_code"), null_value),
        *(build_entry(name, null_value, col(f"filled_{name}")) for name in MEASURES),
    ]
    missing_values = imputations.select(row_key, inline(array_compact(array(*entries))))
    stored_keys = bloom_prefilter(
        imputed_inventory.select(row_key, lit(True).alias("stored")),
        missing_values,
        "place",
    )
    return missing_values.join(stored_keys, "place", "left").select(
        "place.*", *missing_values.columns[1:], isnotnull("stored").alias("stored")
    )


def _is_missing(name: str) -> Column:
    return isnull(name) if name in MEASURES else coalesce(name, lit("")) == ""
