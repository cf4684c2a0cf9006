"""Builds a SparkSession tuned for these jobs. The jobs also run on any other session."""

from __future__ import annotations

from pyspark.sql import SparkSession

SETTINGS = {
    # Split skewed join partitions even if this introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Window functions are expensive per shuffled byte, so small inputs should still use every core.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Clean up unreferenced checkpoints; streaming jobs create new ones in every micro-batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Compile generated code once: iterations and micro-batches rerun the same plans.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With the Spark UI disabled, nothing reads the verbose plan that each stage would render.
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}


def build_session(
    app_name: str = "touchledger", settings: dict | None = None
) -> SparkSession:
    """Get or create a session with ``SETTINGS``, overridden by ``settings``."""
    options = SETTINGS | (settings or {})
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()
