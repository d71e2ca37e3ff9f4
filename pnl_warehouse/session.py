"""A Spark session configured for the warehouse jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs rely on: exact ANSI arithmetic; adaptive re-planning
# (a join side is broadcast only once its measured size is under the
# threshold, skewed partitions are split, small ones coalesced toward the
# advisory size); scan splits sized for large files; stream state in RocksDB
# so de-duplication state can outgrow memory; UTC dates.
DEFAULT_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def get_session(app_name: str = "pnl-warehouse", conf: dict[str, str] | None = None) -> SparkSession:
    """The active session, or a new one with the warehouse defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
