"""Incremental updates to a stored dataset, without a full reload.

Each job writes only the month partitions it changes and publishes them atomically. An interrupted job leaves
the old table intact and is always safe to rerun. A ``delivery`` is the result of ``clean_delivery``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from stocktake.functions.columns import column
from stocktake.functions.order import get_order_columns
from stocktake.functions.text import normalize_month
from stocktake.operators.history import build_history, extend_history
from stocktake.operators.merge import upsert_delivery, normalize_dataset
from stocktake.operators.ranking import with_position
from stocktake.schema import KEY_COLUMNS
from stocktake.sources.dataset import write_dataset
from stocktake.sources.published import (
    MONTH_LABEL,
    Table,
    month_label,
    with_month_label,
)
from stocktake.sources.scratch import materialize, new_scratch_path


def import_dataset(inventory: DataFrame, path: str) -> DataFrame:
    """Store an external dataset partitioned by month, so that the jobs below can maintain it."""
    if dict(inventory.dtypes).get("row_id", "bigint") not in ("int", "bigint"):
        # New row IDs continue from the current maximum, so replace the file-order key with an integer.
        inventory = (
            with_position(inventory, ["row_id"])
            .withColumn("row_id", col("position"))
            .drop("position")
        )
    return write_dataset(normalize_dataset(inventory), path)


def append_new_months(delivery: DataFrame, path: str) -> DataFrame:
    """Append the delivered months that are not yet in the table. Finding them does not scan stored rows."""
    table = Table(delivery.sparkSession, path)
    new_months = delivery.filter(~month_label(col("mese_rif")).isin(*table.parts()))
    return _overwrite_month_partitions(table, _assign_next_row_ids(table, new_months))


def reload_month(delivery: DataFrame, path: str, month: str) -> DataFrame:
    """Overwrite one month with its delivered rows. If the delivery has none, the existing rows are kept."""
    table = Table(delivery.sparkSession, path)
    month_rows = delivery.filter(col("mese_rif") == normalize_month(lit(month)))
    return _overwrite_month_partitions(table, _assign_next_row_ids(table, month_rows))


def upsert_inventory(delivery: DataFrame, path: str) -> DataFrame:
    """Upsert the delivered rows by key. Month partitions absent from the delivery are not read for the merge."""
    spark = delivery.sparkSession
    table = Table(spark, path)
    staging = Table(spark, new_scratch_path(spark, "delivery"))
    months = (
        staging.write_months(
            _assign_next_row_ids(table, delivery), keep_others=False
        ).parts.keys()
        & table.parts()
    )
    file_position = (
        struct("_metadata.file_path", "_metadata.row_index") if months else lit(0)
    )
    existing = with_month_label(table.read(months))
    incoming = with_month_label(staging.read())
    # The merge and the partitioned write share a single sort.
    return _overwrite_month_partitions(
        table,
        upsert_delivery(existing, incoming, file_position, sorted_by=[MONTH_LABEL]),
        labelled=True,
    )


def store_history(states: DataFrame, path: str) -> DataFrame:
    """Publish the description and unit history built from ``monthly_states``, and store the states alongside it."""
    history, states_table = _get_history_tables(states.sparkSession, path)
    snapshot = states_table.write_months(
        _with_month_partition_column(states), keep_others=False
    )
    history.replace(build_history(states_table.read()), snapshot.name)
    return history.read()


def merge_history_month(states: DataFrame, path: str) -> DataFrame:
    """Upsert a month's ``monthly_states`` by code and month, and update the published history.

    A newer month only extends the open versions. A late or redelivered month can change any version, so it
    triggers a full rebuild from the stored states, as does a previously interrupted merge.
    """
    history, states_table = _get_history_tables(states.sparkSession, path)
    existing = history.read()
    previous_snapshot = states_table.current()
    states = materialize(_with_month_partition_column(states), "states")
    months = [month for (month,) in states.select("mese_rif").distinct().collect()]
    unchanged = states_table.read(months).join(states, ["code", "mese_n"], "left_anti")
    snapshot = states_table.write_months(
        unchanged.unionByName(states), keep_others=True
    )

    is_newer_month = len(months) == 1 and all(
        int(month) < int(months[0]) for month in previous_snapshot.parts
    )
    can_extend = is_newer_month and history.has_stamp(previous_snapshot.name)
    history.replace(
        (
            extend_history(existing, states)
            if can_extend
            else build_history(states_table.read())
        ),
        snapshot.name,
    )
    return history.read()


def _get_history_tables(spark: SparkSession, path: str) -> tuple[Table, Table]:
    """Return the history and states tables. The history is stamped with the states snapshot it was built from."""
    return Table(spark, path), Table(spark, f"{path}/monthly_states")


def _with_month_partition_column(states: DataFrame) -> DataFrame:
    return states.withColumn("mese_rif", col("mese_n").cast("string"))


def _assign_next_row_ids(table: Table, delivery: DataFrame) -> DataFrame:
    """If the table has a ``row_id``, give delivered rows sequential IDs after its maximum, preserving their order."""
    existing = table.read()
    if "row_id" not in existing.columns:
        return delivery
    max_row_id = existing.agg(F.max("row_id")).first()[0] or 0
    numbered = with_position(delivery, get_order_columns(delivery) or KEY_COLUMNS)
    return numbered.withColumn("row_id", col("position") + max_row_id).drop("position")


def _overwrite_month_partitions(
    table: Table, df: DataFrame, labelled: bool = False
) -> DataFrame:
    """Overwrite the months present in ``df``, casting to the table's schema and filling missing columns with null."""
    columns = (
        (column(field.name) if field.name in df.columns else lit(None))
        .cast(field.dataType)
        .alias(field.name)
        for field in table.read().schema
    )
    if labelled:
        table.write_labelled(df.select(*columns, MONTH_LABEL), keep_others=True)
    else:
        table.write_months(df.select(*columns), keep_others=True)
    return table.read()
