"""Discover files and read them as text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, isnotnull, length, posexplode

from peneira.functions.encodings import count_invalid_chars
from peneira.functions.paths import extension, file_name
from peneira.functions.verdicts import safe_ratio
from peneira.operators.scaling import join_file_metadata
from peneira.operators.versions import get_latest_versions, filter_supported_files
from peneira.plans.screening import file_quality, rejected_files
from peneira.queries.common import publish_report, read_locks_and_registry
from peneira.sources import csv_files, files
from peneira.sources.tables import read_table
from peneira.sources.workbooks import read_workbook_records
from peneira.workspace import materialize


def _read_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "export_files")


def _parse_all_files(spark: SparkSession, data_dir: str) -> files.ParsedFiles:
    versions = _read_export_files(spark, data_dir)
    return files.parse_files(versions, files.read_records(versions))


def list_supported_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the latest version of each file with a supported extension, including its name and size."""
    listing = filter_supported_files(_read_export_files(spark, data_dir)).select(
        "file_path",
        "file_id",
        "modified_at",
        length("file_bytes").cast("bigint").alias("size_bytes"),
    )
    path = col("file_path")
    return get_latest_versions(listing).select(
        "file_path",
        "file_id",
        "modified_at",
        file_name(path).alias("file_name"),
        extension(path).alias("extension"),
        "size_bytes",
    )


def detect_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the encoding of each CSV file from its full contents."""
    decoded = csv_files.decode_files(_read_export_files(spark, data_dir))
    return decoded.select(
        "file_id", "encoding", col("encoding_confidence").alias("confidence")
    )


def score_text_coherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each CSV file by the fraction of valid characters in its decoded text."""
    char_counts = csv_files.decode_files(_read_export_files(spark, data_dir)).select(
        "file_id",
        length("text").cast("bigint").alias("n_chars"),
        count_invalid_chars(col("text")).cast("bigint").alias("n_noise"),
    )
    return char_counts.withColumn(
        "coherence", 1 - safe_ratio(col("n_noise"), col("n_chars"))
    )


def detect_delimiter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the delimiter and column count of each CSV file."""
    formats = csv_files.detect_csv_formats(_read_export_files(spark, data_dir))
    return formats.select(
        "file_id",
        "delimiter",
        "delimiter_choice.confidence",
        "delimiter_choice.n_columns",
    )


def read_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each readable CSV file into numbered rows of strings; the header is row -1."""
    records = csv_files.read_csv_records(_read_export_files(spark, data_dir))
    return records.where(isnotnull("row_no")).select("file_id", "row_no", "cells")


def _read_worksheet_rows(
    spark: SparkSession, data_dir: str, sheet_name: str | None
) -> DataFrame:
    records = read_workbook_records(
        _read_export_files(spark, data_dir).drop("modified_at"), sheet_name
    )
    return records.where(isnotnull("row_no")).select("file_id", "row_no", "cells")


def read_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each workbook's first worksheet as numbered rows of strings; the header is row -1."""
    return _read_worksheet_rows(spark, data_dir, None)


def read_named_worksheet(
    spark: SparkSession, data_dir: str, sheet_name: str = "Dados"
) -> DataFrame:
    """Read the named worksheet from each workbook as one row per non-null cell, with its column header."""
    rows = materialize(_read_worksheet_rows(spark, data_dir, sheet_name), "worksheets")
    is_header = col("row_no") == csv_files.HEADER_ROW
    headers = rows.where(is_header).select("file_id", col("cells").alias("headers"))
    return (
        join_file_metadata(rows.where(~is_header), headers, ["file_id"], "row_no")
        .select("*", posexplode("cells").alias("pos", "cell_text"))
        .where(isnotnull("cell_text"))
        .select(
            "file_id",
            "row_no",
            "pos",
            get("headers", "pos").alias("header_text"),
            "cell_text",
        )
    )


def read_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return read diagnostics for each file: reader, encoding, delimiter, confidence scores and detected size."""
    return files.build_read_diagnostics(_read_export_files(spark, data_dir))


def reject_unusable_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the list of files that cannot be loaded, with the rejection reason."""
    return publish_report(
        rejected_files(_parse_all_files(spark, data_dir)), "rejected_files", ["file_id"]
    ).drop("problem")


def file_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the pipeline from parsing through quality checks and write one report row per file."""
    report = file_quality(
        _parse_all_files(spark, data_dir), *read_locks_and_registry(spark, data_dir)
    )
    return publish_report(report, "file_quality", ["file_id"]).drop("file_path")
