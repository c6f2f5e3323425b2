"""SparkSession factory with the recommended configuration for these jobs."""

from pyspark.sql import SparkSession

RECOMMENDED_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A load has more stages than the default codegen cache holds, and a stream repeats them every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording the call site of every Column operation costs several JVM round trips each.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. Job results do not depend on this configuration."""
    conf = {**RECOMMENDED_SPARK_CONF, **(settings or {})}
    return SparkSession.builder.appName("tallyhouse").config(map=conf).getOrCreate()
