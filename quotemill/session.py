"""SparkSession setup and configuration tuned for these jobs.

The library works with any session; none of these settings affect results.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import SparkConf
from pyspark.sql import SparkSession

# Streaming state grows with the dataset, so keep it on disk instead of on the JVM heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

DEFAULT_SETTINGS = {
    "spark.app.name": "quotemill",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Word rows compress well, so even a small shuffle partition is expensive to process.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Only ASCII text is lowercased, and loading the ICU case tables takes seconds per JVM.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Iterations and micro-batches repeat the same plans, so they can reuse the codegen cache.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session, or create one if there is none.

    ``settings`` take precedence over ``spark-submit`` options and ``spark-defaults.conf``, which
    in turn take precedence over ``DEFAULT_SETTINGS``.
    """
    if active_session := SparkSession.getActiveSession():
        return active_session
    overrides = [
        *(settings or {}).items(),
        *([("spark.master", master)] if master else []),
    ]
    conf = SparkConf().setAll(overrides)
    for name, value in DEFAULT_SETTINGS.items():
        conf.setIfMissing(name, value)
    return SparkSession.builder.config(conf=conf).getOrCreate()


def is_explicitly_set(spark: SparkSession, name: str) -> bool:
    """Return whether a config key was set explicitly rather than left at its default."""
    return spark.conf.get(name, None) is not None


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings``, restoring the previous session config on exit."""
    previous = {
        name: spark.conf.get(name)
        for name in settings
        if is_explicitly_set(spark, name)
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            if name in previous:
                spark.conf.set(name, previous[name])
            else:
                spark.conf.unset(name)
