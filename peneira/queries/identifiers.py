"""Detect, validate and normalize tax IDs, barcodes and other identifiers."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    isnotnull,
    length,
    substring,
    when,
)

from peneira.functions import identifiers
from peneira.functions.fields import derive_columns
from peneira.functions.text import extract_digits, has_content
from peneira.operators import findings, measures, profiling, structure
from peneira.operators.cells import column_values, filter_non_blank_cells
from peneira.operators.conversion import convert_table
from peneira.operators.inference import CODE_INPUTS, with_code_evidence
from peneira.operators.scaling import filter_without_pushdown
from peneira.queries.common import (
    COLUMN_KEY,
    INVOICE_SCHEMA,
    invoice_types,
    read_raw_cells,
    read_sheets_and_rows,
)
from peneira.sources.tables import read_table


def _with_digits(df: DataFrame, col_name: str) -> DataFrame:
    return df.withColumn("digits", extract_digits(col(col_name))).withColumn(
        "packed", identifiers.pack_digits(col("digits"))
    )


def validate_cpf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the CPF (individual tax ID) on each invoice line, reporting the reason for any failure."""
    packed = col("packed")
    outcome = (
        when(~has_content(col("cpf_motorista")), "blank")
        .when(length("digits") != identifiers.CPF_LENGTH, "wrong_length")
        .when(
            identifiers.is_repeated_digit(packed, identifiers.CPF_LENGTH),
            "repeated_digit",
        )
        .when(identifiers.is_cpf(packed), "valid")
        .otherwise("bad_check")
    )
    lines = _with_digits(read_table(spark, data_dir, "invoice_export"), "cpf_motorista")
    return lines.select("line_id", "digits", outcome.alias("outcome"))


def validate_cnpj(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each distinct CNPJ (company tax ID) on the invoices and report its usage counts.

    Lines are pre-aggregated by raw value and file to mitigate data skew from the largest customer.
    """
    usage_counts = (
        read_table(spark, data_dir, "invoice_export")
        .groupBy("cnpj_cliente", "file_path")
        .count()
    )
    cnpj_stats = (
        usage_counts.where(col("cnpj_cliente").rlike("[0-9]"))
        .groupBy(extract_digits(col("cnpj_cliente")).alias("digits"))
        .agg(
            F.sum("count").alias("n_lines"),
            count_distinct("file_path").alias("n_files"),
            count_distinct("cnpj_cliente").alias("n_spellings"),
        )
        .withColumn("packed", identifiers.pack_digits(col("digits")))
    )
    is_valid = (length("digits") == identifiers.CNPJ_LENGTH) & identifiers.is_cnpj(
        col("packed")
    )
    return cnpj_stats.select(
        "digits", is_valid.alias("is_valid"), "n_lines", "n_files", "n_spellings"
    )


def validate_ean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the EAN barcode on each invoice line that has one, reporting the expected check digit."""
    lines = _with_digits(
        read_table(spark, data_dir, "invoice_export").where(has_content(col("ean"))),
        "ean",
    )
    expected_digit = when(
        length("digits").isin(*identifiers.EAN_LENGTHS),
        identifiers.ean_check_digit(col("packed")),
    )
    is_valid = (
        col("expected_digit").cast("string").eqNullSafe(substring("digits", -1, 1))
    )
    return lines.withColumn("expected_digit", expected_digit.cast("int")).select(
        "line_id", "digits", "expected_digit", is_valid.alias("is_valid")
    )


def normalize_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip non-digits from invoice identifiers so that they match across files with different formatting."""
    col_names = [
        name
        for name, column_type in INVOICE_SCHEMA.items()
        if column_type.is_identifier
    ]
    return convert_table(
        read_table(spark, data_dir, "invoice_export"), invoice_types(*col_names)
    ).select("line_id", *col_names)


def detect_identifier_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect tax ID and barcode columns using only value lengths and check digits."""
    metrics = measures.aggregate_metrics(
        filter_non_blank_cells(read_raw_cells(spark, data_dir)),
        COLUMN_KEY,
        measures.CHECK_DIGITS,
    )
    classified_columns = derive_columns(metrics, findings.IDENTIFIER_FIELDS)
    return filter_without_pushdown(classified_columns, isnotnull("identifier")).select(
        *COLUMN_KEY, "identifier.*"
    )


def estimate_checksum_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the checksum pass rate of each identifier-like column from a sample of at most 5,000 values."""
    return profiling.estimate_checksum_rates(read_table(spark, data_dir, "raw_rows"))


def detect_code_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect integer-like columns that hold codes and must remain strings to preserve leading zeros."""
    sheets, rows = read_sheets_and_rows(spark, data_dir)
    metrics = measures.aggregate_metrics(
        filter_non_blank_cells(read_raw_cells(spark, data_dir)),
        COLUMN_KEY,
        measures.SIZES | measures.PADDING,
    )
    integer_columns = filter_without_pushdown(
        derive_columns(metrics, findings.number_fields()), col("is_integer")
    )
    named_columns = structure.name_columns(integer_columns, sheets)
    classified_columns = with_code_evidence(
        named_columns.select(*COLUMN_KEY, "col_name", "n_values", *CODE_INPUTS),
        COLUMN_KEY,
        partial(column_values, rows),
    )
    return classified_columns.where(isnotnull("code_evidence")).select(
        *COLUMN_KEY, "col_name", col("code_evidence").alias("evidence")
    )
