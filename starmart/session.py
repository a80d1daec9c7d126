"""The Spark settings that the jobs are tuned for.

Results do not depend on these settings: every job also runs in an externally configured session.
"""

from pyspark.sql import SparkSession

_FORCE_SKEW_JOIN_SETTING = "spark.sql.adaptive.forceOptimizeSkewedJoin"

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Let AQE split skewed join partitions at runtime, even if that adds a shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    _FORCE_SKEW_JOIN_SETTING: "true",
    # Unlike the default INT96, this type has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Iterative and streaming jobs reuse more generated classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(app_name: str = "starmart") -> SparkSession.Builder:
    """Return a builder with the recommended settings; resource sizing is left to the cluster."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)


def enable_skew_join_optimization(spark: SparkSession) -> None:
    """Force skew join optimization even if it adds a shuffle, unless the option is already set.

    By default, Spark processes a skewed key in one task if the next step groups by the same key.
    """
    if spark.conf.get(_FORCE_SKEW_JOIN_SETTING, None) is None:
        spark.conf.set(_FORCE_SKEW_JOIN_SETTING, "true")
