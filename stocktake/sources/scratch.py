"""Store intermediate data in the cluster's shared checkpoint directory, where it survives executor loss."""

import re
import tempfile
import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from stocktake.session import defaults_applied
from stocktake.sources.storage import Location, escape_glob

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Spark falls back to sorting once a task has this many files open, so two partitions are written without a sort.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique temporary path accessible to all executors. It is deleted when the application exits."""
    return f"{_get_app_scratch_dir(spark, get_checkpoint_dir(spark))}/{purpose}-{uuid.uuid4().hex}"


def new_persistent_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique shared path that outlives the application, for reports not tied to a job output."""
    return f"{get_checkpoint_dir(spark)}/stocktake-reports/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a temporary Parquet table and read it back.

    This truncates the lineage, freezes non-deterministic values, and gives downstream joins accurate
    size statistics. Upstream shuffle files are cleaned up immediately.
    """
    path = new_scratch_path(df.sparkSession, purpose)
    with defaults_applied(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))


def materialize_partitioned(
    df: DataFrame, purpose: str, partition_col: str
) -> DataFrame:
    """Like ``materialize``, but partitioned by a boolean column to enable partition pruning."""
    path = new_scratch_path(df.sparkSession, purpose)
    with defaults_applied(
        df.sparkSession, _SHUFFLE_CLEANUP_CONF | _CONCURRENT_WRITERS_CONF
    ):
        df.write.partitionBy(partition_col).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Falls back to the system temp directory in local mode only."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError(
        f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
    )


@cache
def _get_app_scratch_dir(spark: SparkSession, parent: str) -> str:
    scratch_dir = Location(spark, f"{parent}/stocktake-{uuid.uuid4().hex}")
    scratch_dir.make_folder()
    scratch_dir.remove_on_exit()
    return scratch_dir.uri
