"""Readers for the Parquet tables in a data directory. Explicit schemas avoid a schema inference job."""

from pyspark.sql import DataFrame, SparkSession

from peneira.functions.types import TYPE_SCHEMA

SCHEMAS = {
    "export_files": "file_id bigint, file_path string, modified_at timestamp_ntz, file_bytes binary",
    "file_events": """event_id bigint, file_path string, event_kind string, is_directory boolean,
        modified_at timestamp_ntz, observed_at timestamp_ntz""",
    "raw_sheets": "sheet_id bigint, file_path string, modified_at timestamp_ntz, headers array<string>",
    "raw_rows": "sheet_id bigint, row_no bigint, cells array<string>",
    "invoice_export": """line_id bigint, file_path string, modified_at timestamp_ntz, row_no bigint,
        nota string, cod_cliente string, cnpj_cliente string, cpf_motorista string, ean string,
        produto string, quantidade string, valor_total string, peso_kg string, emissao string,
        entrega_em string, bonificado string, observacao string""",
    "invoice_target": """file_path string, arquivo_origem string, arquivo_atualizado_em timestamp_ntz,
        nota int, cod_cliente string, cnpj_cliente string, ean string, produto string,
        quantidade smallint, valor_total decimal(8,2), emissao date, bonificado boolean""",
    "load_control": """control_id bigint, file_path string, file_name string, target_table string,
        modified_at timestamp_ntz, processed_at timestamp_ntz, load_status string, rows_loaded int,
        rows_ignored int, columns_removed int, elapsed_seconds double, error_message string""",
    "anomaly_log": """anomaly_id bigint, file_path string, line_no bigint, col_name string,
        bad_value string, expected_type string, action_taken string, reason string""",
    "locked_columns": f"target_table string, col_name string, {TYPE_SCHEMA}",
    "column_registry": f"col_name string, {TYPE_SCHEMA}, last_table string, updated_at timestamp_ntz",
    "target_catalog": "target_table string, col_name string, col_order int, stored_type string",
    "unit_codes": "unit_no bigint, unit_code string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream that picks up new Parquet files.

    The entire backlog is processed as one micro-batch unless `files_per_batch` is set, in which case
    files are batched in modification time order.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming file source accepts a single file only through a glob pattern.
    return reader.parquet(f"{data_dir}/{{{name}}}.parquet")
