"""Upsert a new delivery into a stored dataset, or diff the two."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    explode,
    lit,
    posexplode_outer,
    struct,
    when,
)

from stocktake.functions.order import get_order_columns
from stocktake.functions.text import normalize_month
from stocktake.operators.cleaning import clean_inventory, clean_values, parse_measures
from stocktake.operators.prefilter import fits_broadcast
from stocktake.operators.skew import (
    HOT_BUCKET_MIN_ROWS,
    USED_SALTS,
    join_null_safe,
    deterministic_salt,
    salted_join,
    collect_used_salts,
)
from stocktake.schema import KEY_COLUMNS, LOAD_ORDER, MEASURES
from stocktake.sources.scratch import materialize

KEPT = "kept"
UPDATED = "updated"
INSERTED = "inserted"


def normalize_months(df: DataFrame) -> DataFrame:
    """Normalize ``mese_rif`` so that it can be used as a key and as a partition column."""
    return df.withColumn("mese_rif", normalize_month("mese_rif"))


def normalize_dataset(inventory: DataFrame) -> DataFrame:
    """Prepare a hand-edited dataset for merging: normalize months and replace NaN with null. No rows are dropped."""
    return parse_measures(normalize_months(inventory))


def clean_delivery(raw_rows: DataFrame) -> DataFrame:
    """Prepare incoming rows for merging: normalize months, then clean and deduplicate by key."""
    return clean_inventory(normalize_months(raw_rows))


def upsert_delivery(
    stored: DataFrame,
    delivery: DataFrame,
    row_id: Column,
    sorted_by: Sequence[str] = (),
) -> DataFrame:
    """Upsert ``delivery``, replacing all stored rows with a matching key. ``action`` records each row's outcome.

    Both sides are merged in a single shuffle. The delivery has one row per key. The stored side may have any number,
    so its hot keys are salted by ``row_id``, which must distinguish even exact duplicates (e.g. by file position).
    Each output partition is sorted by the ``sorted_by`` columns, which must be functionally dependent on the key.
    """
    salt = deterministic_salt(row_id)
    hot_keys = _find_hot_keys(stored, salt)
    old_rows = salted_join(
        stored.withColumn("_slice", salt), hot_keys, KEY_COLUMNS, col("_slice"), "left"
    )
    old_rows = old_rows.withColumns(
        {"_slice": when(col("_is_hot"), col("_slice")), "action": lit(KEPT)}
    )
    # Replicate each delivered row to every salt bucket of its key to replace the rows there. Only copy 0 is kept.
    new_rows = join_null_safe(delivery.drop("action"), hot_keys, KEY_COLUMNS, "left")
    new_rows = new_rows.select(
        "*", posexplode_outer(USED_SALTS).alias("_copy", "_slice")
    ).fillna({"_copy": 0})

    bucket_window = Window.partitionBy(*sorted_by, *KEY_COLUMNS, "_slice")
    delivered_count = count("_copy").over(bucket_window)
    bucket_size = count("*").over(bucket_window)
    action = (
        when(delivered_count == 0, KEPT)
        .when(delivered_count < bucket_size, UPDATED)
        .otherwise(INSERTED)
    )
    merged = old_rows.unionByName(new_rows, allowMissingColumns=True).withColumn(
        "action", action
    )
    should_keep = (col("action") == KEPT) | (col("_copy") == 0)
    return merged.filter(should_keep).drop("_is_hot", "_slice", "_copy", USED_SALTS)


def diff_dataset(stored: DataFrame, raw_rows: DataFrame) -> DataFrame:
    """Return the keys that a full reload from ``raw_rows`` would add, remove or change in the stored dataset.

    A single aggregation selects and pairs the first row per key from each side, so each row is shuffled at most once.
    """
    compared_columns = ("uom", *MEASURES)
    old_rows = normalize_dataset(stored).select(
        *KEY_COLUMNS, struct(*get_order_columns(stored), *compared_columns).alias("old")
    )
    new_rows = clean_values(normalize_months(raw_rows)).select(
        *KEY_COLUMNS, struct(*LOAD_ORDER, *compared_columns).alias("new")
    )
    combined = old_rows.unionByName(new_rows, allowMissingColumns=True)
    pairs = combined.groupBy(*KEY_COLUMNS).agg(
        F.min("old").alias("old"), F.min("new").alias("new")
    )

    old, new = col("old"), col("new")
    changed_columns = concat_ws(
        ",",
        *(when(~old[name].eqNullSafe(new[name]), name) for name in compared_columns),
    )
    differences = pairs.select(
        *KEY_COLUMNS,
        when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .otherwise("changed")
        .alias("status"),
        when(old.isNotNull() & new.isNotNull(), changed_columns).alias(
            "changed_columns"
        ),
        old["outgoing"].alias("outgoing_old"),
        new["outgoing"].alias("outgoing_new"),
    )
    return differences.filter(~col("changed_columns").eqNullSafe(""))


def _find_hot_keys(stored: DataFrame, salt: Column) -> DataFrame:
    """Return the hot keys and their salts, hinting a broadcast only if they still fit with one row per salt."""
    key_stats = stored.groupBy(*KEY_COLUMNS).agg(
        collect_used_salts(salt), (count("*") > HOT_BUCKET_MIN_ROWS).alias("_is_hot")
    )
    hot_keys = materialize(key_stats.filter("_is_hot"), "hot-keys")
    if hot_keys.isEmpty():
        # The optimizer eliminates joins against a relation that it knows is empty.
        return hot_keys.limit(0)
    return hot_keys.hint(
        "broadcast"
        if fits_broadcast(hot_keys.withColumn(USED_SALTS, explode(USED_SALTS)))
        else "merge"
    )
