"""Detect and parse Brazilian and dot-decimal number formats."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from peneira.functions.fields import derive_columns
from peneira.functions.numbers import shape_name
from peneira.operators import findings, measures, number_parsing
from peneira.operators.cells import (
    filter_non_blank_cells,
    explode_sheet_cells,
    repartition_sheet_rows,
    unpivot_table,
    with_values,
)
from peneira.operators.scaling import join_file_metadata, filter_without_pushdown
from peneira.operators.versions import VERSION_KEY
from peneira.options import Thresholds
from peneira.queries.common import COLUMN_KEY, read_raw_cells
from peneira.sources.tables import read_table

AMOUNT_FIELDS = ("quantidade", "valor_total", "peso_kg")


def classify_number_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cell's sign, stripped text and numeric pattern, before a separator convention is chosen."""
    cells = derive_columns(
        read_raw_cells(spark, data_dir), number_parsing.CLASSIFYING_FIELDS
    )
    return cells.select(
        "sheet_id",
        "row_no",
        "pos",
        "core",
        "is_negative",
        shape_name(col("shape")).alias("shape"),
    )


def detect_number_convention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect whether each column uses dots as thousands or decimal separators, with supporting counts."""
    metrics = measures.aggregate_metrics(
        with_values(read_raw_cells(spark, data_dir)), COLUMN_KEY, measures.SHAPES
    )
    conventions = derive_columns(metrics, findings.convention_fields())
    return conventions.select(*COLUMN_KEY, "n_br", "n_iso", "n_undecided", "convention")


def parse_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each numeric cell into an exact decimal string."""
    rows = repartition_sheet_rows(read_table(spark, data_dir, "raw_rows"))
    conventions = number_parsing.find_convention_overrides(
        explode_sheet_cells(rows), ["sheet_id"], "pos"
    )
    cells = filter_non_blank_cells(
        explode_sheet_cells(
            join_file_metadata(rows, conventions, ["sheet_id"], "row_no", "left")
        )
    )
    cells = cells.withColumn("convention", number_parsing.lookup_convention(col("pos")))
    parsed = filter_without_pushdown(
        derive_columns(cells, number_parsing.PARSING_FIELDS), isnotnull("number_text")
    )
    return parsed.select("sheet_id", "row_no", "pos", "number_text")


def parse_states_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse invoice amounts without assuming a locale, marking each as normalized, ambiguous, invalid or empty."""
    lines = read_table(spark, data_dir, "invoice_export")
    conventions = number_parsing.find_convention_overrides(
        unpivot_table(lines, VERSION_KEY, AMOUNT_FIELDS),
        VERSION_KEY,
        "col_name",
        Thresholds(assume_brazilian=False),
    )
    lines = join_file_metadata(lines, conventions, VERSION_KEY, "line_id", "left")
    cells = unpivot_table(lines, ["line_id", "conventions"], AMOUNT_FIELDS)
    cells = cells.withColumn(
        "convention", number_parsing.lookup_convention(col("col_name"))
    )
    return derive_columns(cells, number_parsing.PARSE_STATE_FIELDS).select(
        "line_id", "col_name", "parse_state", "number_text"
    )


def size_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the narrowest integer or exact decimal type that fits all numeric values in each column."""
    metrics = measures.aggregate_metrics(
        filter_non_blank_cells(read_raw_cells(spark, data_dir)),
        COLUMN_KEY,
        measures.SIZES,
    )
    numeric_types = derive_columns(
        metrics, findings.convention_fields() | findings.NUMBER_TYPE_FIELDS
    )
    return numeric_types.where("n_numbers > 0").select(
        *COLUMN_KEY,
        "n_numbers",
        "number_type.type_name",
        "number_type.num_precision",
        "number_type.num_scale",
        col("number_confidence").alias("confidence"),
    )
