"""Spark session builder with recommended settings. The jobs also work with any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike the legacy INT96 default, this type has statistics, so time filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Keeping one writer open per role lets export tasks avoid sorting their rows by role.
    "spark.sql.maxConcurrentOutputFileWriters": "32",
    # Capturing the Python call site of every column expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "veilhouse", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master and cluster size come from ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(
        map={**RECOMMENDED_SPARK_CONF, **(settings or {})}
    ).getOrCreate()
