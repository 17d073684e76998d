"""Replay an archived table through a stream in several deliveries, for backfills or testing.

The stream restarts from its checkpoint for each delivery, as it would under a scheduler.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, unix_seconds, xxhash64
from pyspark.sql.streaming import StreamingQuery

from stocktake.sources.files import restore_files
from stocktake.sources.scratch import new_scratch_path
from stocktake.sources.storage import Location
from stocktake.streaming.runner import read_parquet_stream

DEFAULT_NUM_DELIVERIES = 3


def replay_rows(
    df: DataFrame,
    start_stream: Callable[[DataFrame], StreamingQuery],
    num_deliveries: int = DEFAULT_NUM_DELIVERIES,
) -> None:
    """Replay all rows of ``df``, hash-partitioned into deliveries regardless of row order."""
    spark = df.sparkSession
    replay_dir = Location(spark, new_scratch_path(spark, "replay"))
    delivery_idx = pmod(xxhash64(*df.columns), lit(num_deliveries))
    df.withColumn("delivery", delivery_idx).write.partitionBy("delivery").parquet(
        f"{replay_dir.uri}/waiting"
    )
    Location(spark, f"{replay_dir.uri}/inbox").make_folder()
    stream = read_parquet_stream(spark, f"{replay_dir.uri}/inbox", df.schema)

    pending_partitions = replay_dir.names("waiting/delivery=*")
    for partition in pending_partitions:
        replay_dir.rename(f"waiting/{partition}", f"inbox/{partition}")
        start_stream(stream).awaitTermination()
    if not pending_partitions:
        # Deliver an empty file so that the stream still publishes its tables.
        df.write.parquet(f"{replay_dir.uri}/inbox/empty")
        start_stream(stream).awaitTermination()


def replay_files(
    archive: DataFrame,
    folder: str,
    start_stream: Callable[[], StreamingQuery],
    num_deliveries: int = DEFAULT_NUM_DELIVERIES,
) -> None:
    """Restore an archive table into ``folder`` in deliveries ordered by ``modified_at``; run the stream after each."""
    arrival_time = unix_seconds(col("modified_at").cast("timestamp"))
    probabilities = [index / num_deliveries for index in range(1, num_deliveries)]
    boundaries = archive.select(arrival_time.alias("arrival")).approxQuantile(
        "arrival", probabilities, 0.01
    )
    delivery_idx = sum(
        ((arrival_time > boundary).cast("int") for boundary in boundaries), lit(0)
    )
    for index in range(len(boundaries) + 1):
        restore_files(archive.filter(delivery_idx == index), folder)
        start_stream().awaitTermination()
