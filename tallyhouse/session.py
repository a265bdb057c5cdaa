"""SparkSession setup with defaults tuned for this library's jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Joins rely on adaptive query execution to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Most statement files are only a few KB, so pack more of them into each task than the default allows.
    "spark.sql.files.openCostInBytes": "1m",
    # One statement run generates more classes than the default codegen cache holds, and streams reuse theirs.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf_overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit ``master`` when running under ``spark-submit``."""
    builder = SparkSession.builder.appName("tallyhouse").config(
        map={**DEFAULT_SPARK_CONF, **(conf_overrides or {})}
    )
    if master is not None:
        builder = builder.master(master)
    return builder.getOrCreate()
