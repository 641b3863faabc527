"""Anomaly logging and data quality verdicts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    expr,
    inline,
    isnotnull,
    length,
    lit,
    struct,
    substring,
    when,
)

from peneira.functions import numbers
from peneira.functions.conversion import LOSS_FIELDS, failure_reason
from peneira.functions.fields import derive_columns, derive_columns_in_steps
from peneira.functions.types import NUMBER_TYPES
from peneira.functions.verdicts import report_status, verdict
from peneira.operators.scaling import top_n_per_group, filter_without_pushdown
from peneira.options import Thresholds

# Maximum log entries per file, column and failure type. Verdicts still count every failure.
MAX_LOGGED_PER_FAILURE = 500
MAX_LOGGED_VALUE_LENGTH = 2000
ACTION_TAKEN = "Convertido para NULL"
# The header is line 1 of a spreadsheet, so row 0 is line 2.
FIRST_DATA_LINE = 2

ANOMALY_COLUMNS = (
    "file_path",
    "line_no",
    "col_name",
    "bad_value",
    "expected_type",
    "action_taken",
    "reason",
)


def build_anomaly_entries(issues: DataFrame, file_keys: Sequence[str]) -> DataFrame:
    """Build log entries for the first `MAX_LOGGED_PER_FAILURE` issues per file, column and failure type.

    `issues` must have `row_no`, `col_name`, `raw_value`, `expected_type` and `failure`.
    """
    truncated = issues.withColumn(
        "bad_value", substring("raw_value", 1, MAX_LOGGED_VALUE_LENGTH)
    ).drop("raw_value")
    entries = top_n_per_group(
        truncated,
        [*file_keys, "col_name", "failure"],
        ["row_no"],
        MAX_LOGGED_PER_FAILURE,
    )
    return entries.withColumns(
        {
            "line_no": col("row_no") + FIRST_DATA_LINE,
            "action_taken": lit(ACTION_TAKEN),
            "reason": failure_reason(col("failure")),
        }
    ).drop("row_no", "rank")


def extract_row_anomalies(rows: DataFrame) -> DataFrame:
    """Extract anomaly log entries from converted rows with `file_path`, `row_no` and an `issues` array."""
    issues = rows.select("file_path", "row_no", inline("issues")).where(
        isnotnull("failure")
    )
    return build_anomaly_entries(issues, ["file_path"]).select(*ANOMALY_COLUMNS)


def grade_columns(
    columns: DataFrame,
    issues: DataFrame,
    thresholds: Thresholds,
    file_key: str = "sheet_id",
) -> DataFrame:
    """Add the issue count `n_bad` and the resulting `verdict` for each column of each file."""
    join_keys = [file_key, "col_name"]
    with_counts = columns.join(
        issues.groupBy(*join_keys).agg(count("*").alias("n_bad")), join_keys, "left"
    ).fillna({"n_bad": 0})
    return with_counts.withColumn(
        "verdict", verdict(col("n_values"), col("n_bad"), thresholds)
    )


def _file_totals() -> list[Column]:
    count_type = "decimal(19,0)"
    failure_rate = col("n_bad").cast(count_type) / col("n_values").cast(count_type)
    worst_column = F.min(
        when(col("n_bad") > 0, struct(-failure_rate, "col_name", "verdict"))
    )
    return [
        worst_column.verdict.alias("verdict"),
        worst_column.col_name.alias("worst_column"),
        F.sum("n_values").alias("n_values"),
        F.sum("n_bad").alias("n_bad"),
    ]


def _with_status(files: DataFrame) -> DataFrame:
    graded = files.fillna({"verdict": "STRICT_OK", "n_values": 0, "n_bad": 0})
    return graded.withColumn("report_status", report_status(col("verdict")))


def grade_sheets(sheets: DataFrame, graded_columns: DataFrame) -> DataFrame:
    """Assign each sheet the `verdict` of its `worst_column`, and add `report_status`, `n_values` and `n_bad`."""
    return _with_status(
        sheets.join(
            graded_columns.groupBy("sheet_id").agg(*_file_totals()), "sheet_id", "left"
        )
    )


def grade_loaded_files(
    column_stats: DataFrame, rows: DataFrame, thresholds: Thresholds
) -> DataFrame:
    """Grade files from their `column_stats`, which must include `lock`, and their converted `rows`.

    `n_invalid` counts all failures, logged or not. For numbers like ``4.250``, `n_guessed` counts those whose
    column has no evidence for a decimal or thousands dot, and `n_ambiguous` those with evidence for both.
    """

    def sum_ambiguous(condition: str) -> Column:
        is_counted = col("lock.type_name").isin(*NUMBER_TYPES) & expr(condition)
        return F.sum(when(is_counted, col("n_ambiguous")).otherwise(0))

    issues = rows.select("file_path", explode("issues.col_name").alias("col_name"))
    graded = grade_columns(column_stats, issues, thresholds, "file_path")
    files = graded.groupBy("file_path", "target_table", "modified_at").agg(
        *_file_totals(),
        sum_ambiguous("n_br = 0 AND n_iso = 0").alias("n_guessed"),
        sum_ambiguous("n_br > 0 AND n_iso > 0").alias("n_ambiguous"),
    )
    return _with_status(files).withColumnRenamed("n_bad", "n_invalid")


def is_recoverable() -> Column:
    """Check whether a converted cell is well formed and failed only because it overflowed its type."""
    return (col("failure") == "too_long") | (
        isnotnull("failure") & isnotnull("magnitude")
    )


def silent_losses(converted: DataFrame) -> DataFrame:
    """Count successful but lossy conversions per table, column and `loss_kind`, with the first as an example."""
    lossy = filter_without_pushdown(
        derive_columns_in_steps(converted, LOSS_FIELDS), isnotnull("loss_kind")
    )
    group_keys = ["target_table", "col_name", "loss_kind"]
    per_sheet = (
        derive_columns(lossy, numbers.ROUNDING_ERROR_FIELDS)
        .groupBy(*group_keys, "sheet_id")
        .agg(
            count("*").alias("n_cells"),
            F.min(struct("sheet_id", "row_no", "raw", "typed_value")).alias("example"),
            F.sum("rounding_error").alias("rounding_total"),
        )
    )
    return per_sheet.groupBy(*group_keys).agg(
        F.sum("n_cells").alias("n_cells"),
        count("*").alias("n_sheets"),
        F.min("example").raw.alias("example_raw"),
        F.min("example").typed_value.alias("example_typed"),
        F.sum("rounding_total").alias("rounding_total"),
    )


def summarize_type_overflows(converted: DataFrame) -> DataFrame:
    """Report the count and maximum size of well-formed values that overflowed their type, per table and column."""
    is_too_long = col("failure") == "too_long"
    number = col("number")
    return (
        filter_without_pushdown(converted, is_recoverable())
        .withColumn("number", numbers.strip_redundant_zeros(col("magnitude")))
        .groupBy("target_table", "col_name", "type_name")
        .agg(
            count("*").alias("n_lost"),
            count_distinct("sheet_id").alias("n_sheets"),
            F.max(numbers.integer_digits(number)).alias("max_integer_digits"),
            F.max(numbers.count_fraction_digits(number)).alias("max_scale"),
            F.max(when(is_too_long, length("value"))).alias("max_length"),
        )
    )
