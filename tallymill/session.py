"""SparkSession factory with default configuration for tallymill jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column operation slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "tallymill", config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, leaving master, memory and partition counts to the cluster config.

    This helper is optional: every library function works with any classic (non-Connect) session.
    """
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**DEFAULTS, **(config or {})}).getOrCreate()
