"""Column profiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from peneira.functions.dates import get_format_name, to_year_month
from peneira.functions.fields import derive_columns
from peneira.operators import findings, measures, profiling
from peneira.operators.cells import filter_non_blank_cells, with_values
from peneira.operators.structure import name_columns
from peneira.queries.common import (
    COLUMN_KEY,
    INVOICE_FIELDS,
    invoice_lines,
    read_raw_cells,
    build_sheet_typing,
)
from peneira.sources.tables import read_table


def profile_column_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute completeness, exact cardinality and text lengths for each column of each sheet."""
    cells = with_values(read_raw_cells(spark, data_dir))
    metrics = measures.aggregate_metrics_with_distinct(
        cells, COLUMN_KEY, measures.VALUES | measures.LENGTHS
    )
    return derive_columns(metrics, profiling.COUNT_FIELDS).select(
        *COLUMN_KEY, *profiling.COUNT_COLUMNS
    )


def profile_column_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag columns that contain leading zeros, letters, currency symbols or percent signs."""
    metrics = measures.aggregate_metrics(
        with_values(read_raw_cells(spark, data_dir)), COLUMN_KEY, measures.FLAGS
    )
    return derive_columns(metrics, profiling.FLAG_FIELDS).select(
        *COLUMN_KEY, *profiling.FLAG_COLUMNS
    )


def profile_number_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile how much of each column is numeric and which separators it uses."""
    metrics = measures.aggregate_metrics(
        with_values(read_raw_cells(spark, data_dir)), COLUMN_KEY, measures.SHAPES
    )
    return derive_columns(metrics, profiling.SHAPE_FIELDS).select(
        *COLUMN_KEY, *profiling.SHAPE_COLUMNS
    )


def detect_boolean_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect boolean columns: yes/no columns by their values and 0/1 flags by their names."""
    metrics = measures.aggregate_metrics(
        filter_non_blank_cells(read_raw_cells(spark, data_dir)),
        COLUMN_KEY,
        measures.WORDS,
    )
    detections = derive_columns(
        name_columns(metrics, read_table(spark, data_dir, "raw_sheets")),
        findings.BOOLEAN_FIELDS,
    )
    return detections.where(isnotnull("boolean_evidence")).select(
        *COLUMN_KEY,
        "col_name",
        col("boolean_evidence").alias("evidence"),
        col("boolean_confidence").alias("confidence"),
    )


def detect_date_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each column's best-matching date format and whether it holds dates or timestamps."""
    metrics = measures.aggregate_metrics(
        filter_non_blank_cells(read_raw_cells(spark, data_dir)),
        COLUMN_KEY,
        measures.DATES,
    )
    detections = derive_columns(metrics, findings.date_type_fields()).where(
        "n_dates > 0"
    )
    return detections.select(
        *COLUMN_KEY,
        get_format_name(col("date_format")).alias("best_format"),
        "n_values",
        col("n_dates").alias("n_parsed"),
        "date_type",
    )


def sample_column_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first six values of each column of each sheet."""
    samples = profiling.first_values(
        read_raw_cells(spark, data_dir), COLUMN_KEY, "row_no"
    )
    return samples.select(
        *COLUMN_KEY,
        col("rank").alias("sample_no"),
        "row_no",
        col("value").alias("sample_value"),
    )


def profile_wide_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full, exact profile of each field of the invoice report."""
    return profiling.profile_table(
        invoice_lines(spark, data_dir), INVOICE_FIELDS, "line_id"
    ).drop("n_values")


def profile_cleaned_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full, exact profile that type inference uses for each named column of each cleaned sheet."""
    return build_sheet_typing(spark, data_dir).profiles()


def estimate_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each invoice field, per month and overall."""
    lines = read_table(spark, data_dir, "invoice_export").withColumn(
        "file_month", to_year_month(col("modified_at"))
    )
    return profiling.estimate_distinct(lines, INVOICE_FIELDS, "file_month")
