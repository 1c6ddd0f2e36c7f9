"""A SparkSession configured the way the warehouse's jobs expect.

* Adaptive execution re-plans joins and aggregations at run time, coalesces
  small shuffle partitions and splits skewed join partitions.
* The RocksDB state store keeps streaming state (the unbounded history join,
  running counts) off the JVM heap and spills to local disk.
* Times are read and shown in UTC; no result depends on the session zone.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.multipleWatermarkPolicy": "min",
    "spark.ui.showConsoleProgress": "false",
    # Intermediate rows of a query go once its result is no longer used.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Batch jobs report through their event log; no web server is started.
    "spark.ui.enabled": "false",
}


def builder(app_name: str = "clickflow", **overrides: str) -> SparkSession.Builder:
    """A session builder with the recommended settings; ``overrides`` win."""
    b = SparkSession.builder.appName(app_name)
    for key, value in {**RECOMMENDED, **overrides}.items():
        b = b.config(key, value)
    return b
