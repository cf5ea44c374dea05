"""Spark session configuration tuned for these jobs. Results do not depend on any of these settings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Avoid recompilation: a rebuild generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the call site of every Column costs several JVM round trips per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Streaming counts keep one state row per user or user-slot pair, which exceeds the JVM heap for large mailing lists.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "mailclock", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The master, resources and checkpoint directory come from the cluster config."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )
