"""Helpers for reading scan metrics of completed queries from Spark's SQL status store."""

import re
from collections import defaultdict
from contextlib import contextmanager

_MAX_METADATA_LENGTH_KEY = "spark.sql.maxMetadataStringLength"


@contextmanager
def rows_scanned(spark):
    """Yield a dict, populated on exit, that maps each Parquet directory to its output row count per scan."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def get_latest_execution_id():
        listener_bus.waitUntilEmpty()
        executions = as_java(
            status_store.executionsList(max(status_store.executionsCount() - 1, 0), 1)
        )
        return max((execution.executionId() for execution in executions), default=-1)

    scans = defaultdict(list)
    previous_execution_id = get_latest_execution_id()
    spark.conf.set(_MAX_METADATA_LENGTH_KEY, 2000)
    try:
        yield scans
    finally:
        spark.conf.unset(_MAX_METADATA_LENGTH_KEY)
    for execution_id in range(previous_execution_id + 1, get_latest_execution_id() + 1):
        metrics_text = status_store.executionMetrics(execution_id).mkString("\n")
        metric_values = dict(
            re.findall(r"^(\d+) -> ([\d,]+)$", metrics_text, re.MULTILINE)
        )
        for node in as_java(status_store.planGraph(execution_id).allNodes()):
            if node.name().startswith("Scan parquet"):
                output_rows_metric = next(
                    metric
                    for metric in as_java(node.metrics())
                    if metric.name() == "number of output rows"
                )
                if n_rows := int(
                    metric_values.pop(
                        str(output_rows_metric.accumulatorId()), "0"
                    ).replace(",", "")
                ):
                    scans[re.search(r"\[file:([^,\]]+)", node.desc())[1]].append(n_rows)


def get_scan_row_counts(scans, path_substring):
    return [
        n_rows
        for path, row_counts in scans.items()
        if path_substring in path
        for n_rows in row_counts
    ]
