"""SparkSession configuration for the library's jobs. Every job also accepts a caller-provided session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs share most of their plans, so cache generated code to reuse its JIT-compiled form, including in streams.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every column expression takes longer than planning most jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Use RocksDB on a cluster, where streaming state exceeds executor heap memory.
CLUSTER_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended configuration, overridden by ``config``."""
    is_local = master is not None and master.startswith("local")
    settings = {
        **RECOMMENDED_CONFIG,
        **({} if is_local else CLUSTER_CONFIG),
        **(config or {}),
    }
    builder = SparkSession.builder.appName("tripgauge").config(map=settings)
    return (builder.master(master) if master else builder).getOrCreate()
