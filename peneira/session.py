"""Spark session setup for the CLI and local development.

The library itself runs in any session and preserves that session's SQL settings.
"""

from pyspark.sql import SparkSession


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If `master` is omitted, the one passed to ``spark-submit`` applies."""
    builder = SparkSession.builder.appName("peneira").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.session.timeZone": "UTC",
            # Recording the Python call site of every expression triples the time to build a plan.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            # One load generates a few hundred classes, and a watcher reuses them in every micro-batch.
            "spark.sql.codegen.cache.maxEntries": "2000",
            **(settings or {}),
        }
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
