"""Streaming jobs that process all data currently available in a data folder's tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, count, size

from peneira.operators.versions import VERSION_KEY
from peneira.queries.common import invoice_types, create_table
from peneira.queries.loads import CONTROL_COLUMNS, folder_loader
from peneira.sources.tables import SCHEMAS, stream_table
from peneira.streaming.landing import land_csv_files, read_landing
from peneira.streaming.newest_lines import sync_latest_lines
from peneira.streaming.verdicts import VERDICT_SCHEMA, sync_verdicts
from peneira.streaming.watcher import watch_events
from peneira.streaming.work_queue import QUEUE_SCHEMA, sync_work_queue
from peneira.workspace import new_temp_path


def watch_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each file referenced by a watcher event and return the control table."""
    loader = folder_loader(spark, data_dir)
    events = stream_table(spark, data_dir, "file_events")
    watch_events(loader, events, new_temp_path(spark, "checkpoint")).awaitTermination()
    return loader.control().select(*CONTROL_COLUMNS)


def stream_file_work_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate bursts of repeated and late events into one work item per file version."""
    queue = create_table(spark, "work_queue", VERSION_KEY, QUEUE_SCHEMA)
    events = stream_table(spark, data_dir, "file_events")
    sync_work_queue(
        events, queue, new_temp_path(spark, "checkpoint")
    ).awaitTermination()
    return queue.read()


def stream_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest incoming CSV files into the landing zone and return record and cell counts per file."""
    landing_path = new_temp_path(spark, "landing")
    incoming_files = stream_table(spark, data_dir, "export_files")
    land_csv_files(
        incoming_files, landing_path, new_temp_path(spark, "checkpoint")
    ).awaitTermination()
    return (
        read_landing(spark, landing_path)
        .groupBy("file_id", "target_table")
        .agg(
            count("*").alias("n_records"),
            F.sum(size(array_compact("cells"))).alias("n_cells"),
        )
    )


def stream_replace_modified_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all invoice lines and return only those from the latest version of each file."""
    table = create_table(
        spark, "newest_lines", ["file_path"], SCHEMAS["invoice_export"]
    )
    lines = stream_table(spark, data_dir, "invoice_export")
    sync_latest_lines(
        lines, table, new_temp_path(spark, "checkpoint")
    ).awaitTermination()
    return table.read().select(
        "line_id", "file_path", "modified_at", "row_no", "nota", "valor_total"
    )


def stream_export_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all invoice lines and return cumulative quality verdicts for each file's text, date and boolean fields."""
    verdicts = create_table(spark, "verdicts", VERSION_KEY, VERDICT_SCHEMA)
    schema = invoice_types("produto", "emissao", "entrega_em", "bonificado")
    lines = stream_table(spark, data_dir, "invoice_export")
    sync_verdicts(
        lines, schema, verdicts, new_temp_path(spark, "checkpoint")
    ).awaitTermination()
    return verdicts.read()
