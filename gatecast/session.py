"""Spark session setup for the CLI and tests. The library works with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column costs milliseconds per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A study has more stages than the default codegen cache holds, and evicted entries must be recompiled.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def start_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. ``settings`` overrides the defaults; unset options come from ``spark-submit``."""
    return (
        SparkSession.builder.appName("gatecast")
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )
