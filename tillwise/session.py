"""SparkSession factory with defaults tuned for this library. Any other session also works."""

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A job that trains several models exceeds Spark's default codegen cache size.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column costs more than running a small query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    name: str = "tillwise", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and checkpoint directory come from the cluster."""
    return (
        SparkSession.builder.appName(name)
        .config(map=DEFAULTS | (settings or {}))
        .getOrCreate()
    )
