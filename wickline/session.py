"""Spark session builder with recommended settings for these jobs. Results do not depend on these settings."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Candles compress to a few bytes but are expensive to process, so avoid coalescing small shuffle partitions.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Capturing the Python call site of every column costs more than building the query plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "wickline", overrides: Mapping[str, object] | None = None
) -> SparkSession:
    """Get or create a session. The master and resource settings come from ``spark-submit`` or ``overrides``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**RECOMMENDED_CONF, **(overrides or {})})
        .getOrCreate()
    )
