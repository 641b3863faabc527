"""Audit reports over the control table and the anomaly log.

The large side of each join is pre-aggregated per file, so files with many rows or anomalies do not
skew the join.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnull,
    lit,
    row_number,
    struct,
    when,
)

from peneira.operators.scaling import join_file_metadata
from peneira.operators.versions import is_loaded, get_latest_attempts


def reconcile_rows(table: DataFrame, control: DataFrame) -> DataFrame:
    """Reconcile a target table's row count and file version against the control table, per file path."""
    loaded_version = col("arquivo_atualizado_em")
    target_stats = table.groupBy("file_path").agg(
        count("*").alias("rows_found"),
        when(
            (count(loaded_version) == count("*"))
            & (F.min(loaded_version) == F.max(loaded_version)),
            F.min(loaded_version),
        ).alias("only_version"),
    )
    finding = (
        when(isnull("load_status"), "unrecorded")
        .when(~is_loaded(), "failed")
        .when(col("rows_found") == 0, "missing")
        .when(~col("only_version").eqNullSafe(col("modified_at")), "other_version")
        .when(~col("rows_loaded").eqNullSafe(col("rows_found")), "count_differs")
        .otherwise("ok")
    )
    joined = target_stats.join(
        get_latest_attempts(control), "file_path", "full"
    ).fillna({"rows_found": 0})
    return joined.select(
        "file_path",
        "rows_found",
        col("rows_loaded").cast("bigint").alias("rows_recorded"),
        finding.alias("finding"),
    )


def status_by_table(control: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Summarise files, failures, row counts, freshness and logged anomalies per target table."""

    def sum_or_zero(column: Column) -> Column:
        return coalesce(F.sum(column), lit(0))

    def if_loaded(name: str) -> Column:
        return when(is_loaded(), col(name))

    file_stats = control.groupBy("file_path", "target_table").agg(
        count("*").alias("n_files"),
        count_if(~is_loaded()).alias("n_failed"),
        F.sum(if_loaded("rows_loaded")).alias("rows_loaded"),
        F.sum(if_loaded("rows_ignored")).alias("rows_ignored"),
        F.max(if_loaded("modified_at")).alias("newest_loaded"),
    )
    anomaly_counts = anomalies.groupBy("file_path").agg(count("*").alias("n_anomalies"))
    return (
        file_stats.join(anomaly_counts, "file_path", "left")
        .groupBy("target_table")
        .agg(
            *(
                sum_or_zero(col(name)).alias(name)
                for name in ("n_files", "n_failed", "rows_loaded", "rows_ignored")
            ),
            F.max("newest_loaded").alias("newest_loaded"),
            sum_or_zero(col("n_anomalies")).alias("n_anomalies"),
            count("n_anomalies").alias("n_files_with_anomalies"),
        )
    )


def anomaly_hotspots(control: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Rank each table's columns by anomaly count and report the most frequent bad value of each."""
    key = ["target_table", "col_name"]
    file_counts = anomalies.groupBy("file_path", "col_name", "bad_value").agg(
        count("*").alias("n")
    )
    target_tables = get_latest_attempts(control).select("file_path", "target_table")
    joined = join_file_metadata(file_counts, target_tables, ["file_path"], "bad_value")

    totals = joined.groupBy(*key).agg(
        F.sum("n").alias("n_anomalies"), count_distinct("file_path").alias("n_files")
    )
    top_values = (
        joined.groupBy(*key, "bad_value")
        .agg(F.sum("n").alias("n"))
        .groupBy(*key)
        .agg(
            F.min(struct(-col("n"), "bad_value")).bad_value.alias("top_value"),
            F.max("n").alias("top_count"),
        )
    )
    rank_window = Window.partitionBy("target_table").orderBy(
        desc("n_anomalies"), "col_name"
    )
    return totals.join(top_values, key).withColumn(
        "hotspot_rank", row_number().over(rank_window)
    )
