"""Create and configure a Spark session with the settings that the jobs expect."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Limit memory and disk usage for jobs with large rows. These can be set on a running session.
_RESOURCE_SETTINGS = {
    # Each task buffers several batches' worth of data off-heap, and Spark's default is 64 MB.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 << 20),
    # Delete shuffle files once a step is materialized instead of waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

SETTINGS = {
    **_RESOURCE_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # One guest team plays in every league, so each join on a team has a hot key to split.
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs run similar plans many times: cache the generated code, and avoid the remote class
    # lookups that a per-session class loader makes during compilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of each column operation makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_or_create_session(
    master: str | None = None, extra: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session or create one. ``master`` defaults to the spark-submit setting."""
    builder = SparkSession.builder.appName("courtcast").config(
        map={**SETTINGS, **(extra or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def apply_resource_settings(spark: SparkSession) -> SparkSession:
    """Apply the memory and disk limits to an existing session for the rest of its lifetime.

    Settings that are already configured on the session are not overridden.
    """
    for name, value in _RESOURCE_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark
