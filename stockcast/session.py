"""SparkSession builder with recommended defaults. The jobs also work with any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SPARK_CONF = {
    "spark.ui.enabled": "false",
    # Clean up checkpoints that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every expression makes plan construction much slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended Spark configuration and any ``overrides``."""
    config = {**RECOMMENDED_SPARK_CONF, **(overrides or {})}
    return SparkSession.builder.appName("stockcast").config(map=config).getOrCreate()
