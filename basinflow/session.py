"""SparkSession factory for the CLI, tests and notebooks. Every job also accepts an existing session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# The JVM does not JIT-compile methods over 8000 bytes, which codegen exceeds for a stage with about 50 columns.
METHOD_LIMIT = ("spark.sql.codegen.hugeMethodLimit", "8000")

_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming and iterative jobs reuse a few hundred generated classes; cache them to avoid recompilation.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the value passed to `spark-submit`."""
    builder = (
        SparkSession.builder.appName("basinflow")
        .config(*METHOD_LIMIT)
        .config(map={**_OPTIONS, **(options or {})})
    )
    return (builder.master(master) if master else builder).getOrCreate()
