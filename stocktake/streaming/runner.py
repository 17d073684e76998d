"""Shared source, checkpoint, state store and trigger setup for the streaming jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, unix_millis
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from stocktake.errors import InputError
from stocktake.session import defaults_applied
from stocktake.sources.storage import escape_glob

# The streams keep one state row per key indefinitely, so store state on disk rather than on the heap.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Return a streaming DataFrame over the Parquet files in ``folder`` and its subfolders.

    If ``batch_bytes`` is set, a backlog is processed in batches of roughly that size instead of all at once.
    """
    if escape_glob(folder) != folder:
        raise InputError(
            f"Cannot watch {folder}: Spark repeats the files of a path with brackets, braces or stars"
        )
    rate_limit_options = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
    # By default, Spark ignores files that are a week older than the newest one. Sheets can be months late.
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFileAge="36500d", **rate_limit_options
    )
    return reader.schema(schema).parquet(folder)


def start(
    spark: SparkSession, writer: DataStreamWriter, output_dir: str, interval: str | None
) -> StreamingQuery:
    """Start or resume a stream, checkpointing under ``output_dir`` and using the RocksDB state store by default.

    With an ``interval`` such as ``"5 minutes"`` it keeps running; otherwise it processes available data and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with defaults_applied(spark, ROCKSDB_STATE_STORE_CONF):
        return (
            writer.option("checkpointLocation", f"{output_dir}/checkpoint")
            .trigger(**trigger)
            .start()
        )


def get_batch_timestamp() -> Column:
    """Return the batch start time in epoch milliseconds. Spark checkpoints it, so it is stable across retries."""
    return unix_millis(current_timestamp())


def get_batch_commit_tag(batch_id: int) -> str:
    """Return the tag attached to a batch's commits, used to detect completed writes after a restart."""
    return f"batch-{batch_id}"


def drain_batch(batch_df: DataFrame) -> None:
    """Write an already stored batch to the no-op sink. Spark commits state only if the batch is fully evaluated."""
    batch_df.write.format("noop").mode("append").save()
