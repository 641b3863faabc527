"""Convert strings to typed values and audit conversion failures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, try_divide

from peneira.functions.types import to_ddl_type
from peneira.operators import quality
from peneira.operators.conversion import FAILURE_SUFFIX, convert_table
from peneira.queries.common import (
    invoice_types,
    create_table,
    publish_report,
    build_sheet_typing,
)
from peneira.sources.tables import read_table


def _convert_invoice_columns(
    spark: SparkSession, data_dir: str, *col_names: str
) -> DataFrame:
    return convert_table(
        read_table(spark, data_dir, "invoice_export"), invoice_types(*col_names)
    )


def _convert_with_failure_flags(
    spark: SparkSession, data_dir: str, *col_names: str
) -> DataFrame:
    failure_flags = (
        isnotnull(name + FAILURE_SUFFIX).alias(f"{name}_failed") for name in col_names
    )
    return _convert_invoice_columns(spark, data_dir, *col_names).select(
        "line_id", *col_names, *failure_flags
    )


def convert_booleans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the invoice yes/no field to a boolean, flagging unrecognized values."""
    return _convert_with_failure_flags(spark, data_dir, "bonificado")


def convert_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the invoice integer fields to their locked types, flagging invalid or out-of-range values."""
    return _convert_with_failure_flags(spark, data_dir, "nota", "quantidade")


def convert_decimals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert amounts and weights to exact decimals, distinguishing parse failures from out-of-range values."""
    col_names = ("valor_total", "peso_kg")
    return _convert_invoice_columns(spark, data_dir, *col_names).select(
        "line_id", *col_names, *(name + FAILURE_SUFFIX for name in col_names)
    )


def convert_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim the invoice text fields; values that exceed the locked length become null and are never truncated."""
    return _convert_with_failure_flags(spark, data_dir, "produto", "observacao").drop(
        "observacao_failed"
    )


def convert_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the invoice dates and timestamps using the best-matching format for each file."""
    return _convert_with_failure_flags(spark, data_dir, "emissao", "entrega_em")


def type_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the cleaned cells of all sheets to typed values; invalid values become null."""
    return build_sheet_typing(spark, data_dir).values().drop("failure")


def collect_conversion_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each value that would be loaded as null, with its raw text, position and failure reason."""
    return build_sheet_typing(spark, data_dir).issues()


def log_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the anomaly log, replacing any existing entries for each sheet."""
    sheet_typing = build_sheet_typing(spark, data_dir)
    entries = quality.build_anomaly_entries(sheet_typing.issues(), ["sheet_id"]).join(
        sheet_typing.sheets, "sheet_id"
    )
    columns = (
        "sheet_id",
        "line_no",
        "col_name",
        "file_path",
        "bad_value",
        "expected_type",
        "failure",
        "action_taken",
    )
    anomaly_log = create_table(spark, "anomaly_log", ["sheet_id"])
    anomaly_log.delete_and_append(sheet_typing.sheets, entries.select(*columns))
    return anomaly_log.read()


def column_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each column by its conversion failure rate."""
    return build_sheet_typing(spark, data_dir).column_verdicts.select(
        "sheet_id", "col_name", "n_values", "n_bad", "verdict"
    )


def sheet_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each sheet by its worst column verdict."""
    verdicts = build_sheet_typing(spark, data_dir).sheet_verdicts()
    return verdicts.select(
        "sheet_id", "verdict", "report_status", "n_bad", "worst_column"
    )


def column_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a report of each column's inferred type, loaded type, null rate and validity rate."""
    n_rows = col("n_kept_rows")
    n_values = col("n_values")
    report = build_sheet_typing(spark, data_dir).column_verdicts.select(
        "sheet_id",
        "col_name",
        "target_table",
        to_ddl_type(col("inferred")).alias("inferred_type"),
        to_ddl_type(col("loaded")).alias("loaded_type"),
        "inferred.identifier_kind",
        "convention",
        ((n_rows - n_values) / n_rows).alias("null_share"),
        try_divide(n_values - col("n_bad"), n_values).alias("valid_share"),
        "confidence",
    )
    return publish_report(report, "column_quality", ["sheet_id"])


def find_outgrown_locks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the locked types that well-formed values overflow, and the sizes those values require."""
    return build_sheet_typing(spark, data_dir).outgrown_locks()


def find_silent_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns where conversion rounds values, drops times or strips letters without logging an anomaly."""
    return build_sheet_typing(spark, data_dir).silent_losses()
