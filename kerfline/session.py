"""Spark session setup for CLI jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if the next stage then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording a Python call site per expression slows the planning of every micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    name: str, settings: Mapping[str, str] | None = None, hive: bool = False
) -> SparkSession:
    """Get or create a session, using cluster defaults for master, memory and shared directories."""
    builder = SparkSession.builder.appName(name).config(
        map={**SETTINGS, **(settings or {})}
    )
    if hive:
        builder = builder.enableHiveSupport()
    return builder.getOrCreate()
