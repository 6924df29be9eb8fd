"""Spark session setup and the configuration the jobs are tuned for."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

# These settings do not affect results. Joins use no broadcast hints: Spark broadcasts a side only when
# its measured size is below the threshold, and otherwise shuffles and splits skewed partitions.
# Listings compress about 10x, so the planner needs that factor to estimate table sizes from files.
SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.sources.fileCompressionFactor": "10",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Streaming queries never drop late rows, so state grows with key cardinality. RocksDB keeps it on disk.
STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_SMALL_SPLIT_BYTES = 16 << 20


def start_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session. The master and resources come from ``spark-submit`` or ``settings``."""
    return (
        SparkSession.builder.appName("rentroll")
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply session config overrides and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def limit_split_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that caps input splits at 16 MB, or at the session's limit if that is lower.

    Listings are over 10x larger in memory than in Parquet, so grouping a default-sized split spills to disk.
    """
    return temporary_settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(get_max_split_bytes(spark))}
    )


def get_max_split_bytes(spark: SparkSession) -> int:
    """Return the maximum input split size, in bytes, that one task can sort or group in memory."""
    return min(
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes(),
        _SMALL_SPLIT_BYTES,
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether the session is running in local mode."""
    return spark.sparkContext.master.startswith("local")
