"""A keyed table for streaming upserts, whose write cost scales with batch size rather than table size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct

from stocktake.operators.skew import join_null_safe
from stocktake.sources.published import Table
from stocktake.streaming.runner import get_batch_commit_tag, drain_batch


class ChangeLog:
    """A merge-on-read table: each batch appends its changed rows, and reads return the latest row per key.

    Once the log has ``max_parts`` parts, they are compacted into one to keep reads cheap.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], max_parts: int = 64
    ):
        self._table = Table(spark, path)
        self._keys = keys
        self._max_parts = max_parts

    def record(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a batch, which must have at most one row per key. An already committed batch is skipped."""
        version = self._table.current()
        if version and version.stamp == get_batch_commit_tag(batch_id):
            drain_batch(batch_df)
            return
        if version and len(version.parts) >= self._max_parts:
            self._table.replace(self._newest(self._table.read()), version.stamp)
        self._table.append(
            batch_df.withColumn("_batch", lit(batch_id).cast("bigint")),
            get_batch_commit_tag(batch_id),
        )

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._newest(self._table.read()).drop("_batch")

    def last_batch(self) -> DataFrame:
        """Return the rows written by the latest batch."""
        return self._table.read(sorted(self._table.parts())[-1:]).drop("_batch")

    def before_last_batch(self, keys_df: DataFrame) -> DataFrame:
        """Return the row, if any, that each key in ``keys_df`` had before the latest batch."""
        history = self._table.read(sorted(self._table.parts())[:-1])
        return self._newest(
            join_null_safe(
                history, keys_df.select(*self._keys), self._keys, "left_semi"
            )
        ).drop("_batch")

    def _newest(self, entries: DataFrame) -> DataFrame:
        value_cols = [name for name in entries.columns if name not in self._keys]
        latest = entries.groupBy(*self._keys).agg(
            max_by(struct(*value_cols), "_batch").alias("_row")
        )
        return latest.select(*self._keys, "_row.*").select(*entries.columns)
