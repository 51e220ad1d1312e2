"""SparkSession creation and default configuration for the jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    # Split skewed join partitions even if this adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge join when all partitions on one side fit this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Sketches for every genre and year fit in memory. More groups trigger sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
    # Send long strings to Python in small Arrow batches, since the buffers are allocated off-heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

# These can only be set at startup. They reduce the planning overhead of many short queries.
STARTUP_SETTINGS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply the default settings to the session without overriding explicitly set values."""
    for name, value in DEFAULT_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. The master and resource settings come from ``spark-submit``."""
    builder = SparkSession.builder.config(map={**STARTUP_SETTINGS, **(settings or {})})
    return apply_defaults(builder.appName("reelmart").getOrCreate())
