"""Plan and audit loads using the control table and the anomaly log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from peneira.operators import audit
from peneira.operators.versions import explain_pending, pending_files
from peneira.queries.common import INVOICE_TABLE, create_warehouse
from peneira.sinks.stored_table import StoredTable
from peneira.sources.files import FileTable
from peneira.sources.tables import read_table
from peneira.workspace import run_concurrently


def _read_file_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return FileTable(read_table(spark, data_dir, "export_files")).listing()


def _read_load_history(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "load_control"), read_table(
        spark, data_dir, "anomaly_log"
    )


def find_changed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files that need loading and why, using only the file listing and the control table."""
    control = read_table(spark, data_dir, "load_control")
    pending = explain_pending(
        pending_files(_read_file_listing(spark, data_dir), control), control
    )
    return pending.select(
        "file_path", "file_id", "modified_at", "recorded_at", "pending_reason"
    )


def purge_before_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge pending files from the control table and anomaly log, and return the remaining rows."""
    warehouse = create_warehouse(spark, data_dir, "control", "anomalies")
    warehouse.purge(
        pending_files(_read_file_listing(spark, data_dir), warehouse.control.read())
    )
    run_concurrently(spark, [warehouse.control.compact, warehouse.anomalies.compact])

    def read_remaining_rows(
        table: StoredTable, table_name: str, id_col: str
    ) -> DataFrame:
        return table.read().select(
            lit(table_name).alias("kept_in"), col(id_col).alias("row_id"), "file_path"
        )

    control = read_remaining_rows(warehouse.control, "load_control", "control_id")
    return control.unionByName(
        read_remaining_rows(warehouse.anomalies, "anomaly_log", "anomaly_id")
    )


def reconcile_loaded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each file's rows in the invoice table against the control table."""
    control = read_table(spark, data_dir, "load_control").where(
        col("target_table") == INVOICE_TABLE
    )
    return audit.reconcile_rows(read_table(spark, data_dir, "invoice_target"), control)


def load_status_by_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize files, failures, rows, nulled values and freshness per target table."""
    return audit.status_by_table(*_read_load_history(spark, data_dir))


def rank_anomaly_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each table's columns by anomaly count to show which locks or exports need fixing."""
    return audit.anomaly_hotspots(*_read_load_history(spark, data_dir))
