"""Recommended Spark settings. They do not affect results."""

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join to avoid sorting when a lookup table is too large to broadcast but small per partition.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Sketch and short-list aggregations have far more than the default 128 groups per task.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "8192",
    # The JVM won't JIT-compile longer methods; for wide rows, skipping whole-stage codegen beats interpreting it.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def session_builder(app_name: str = "hearthline") -> SparkSession.Builder:
    """Return a session builder with the recommended settings. The caller configures the master and resources."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
