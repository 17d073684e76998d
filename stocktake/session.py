"""SparkSession setup for the CLI. The library itself works with any session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Static configs that must be set before the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Applied unless already set by the cluster or the caller.
DEFAULTS = {
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def get_session(options: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session with the settings above and ``options``; master and resources come from spark-submit."""
    spark = (
        SparkSession.builder.appName("stocktake")
        .config(map={**STARTUP_SETTINGS, **(options or {})})
        .getOrCreate()
    )
    for key, value in DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the larger of the configured shuffle partition count and the default parallelism."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


@contextmanager
def defaults_applied(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` for config keys not already set by the cluster or the caller."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
