"""Assess and apply type lock corrections to stored rows.

Stored text is converted as it would be during a load, using its source file's number convention and
date format. Typed values are converted by value, so a stored 4.25 is never parsed as 4250.
"""

from collections.abc import Mapping, Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    inline,
    isnotnull,
    length,
    lit,
    map_from_arrays,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import DateType, StringType, StructField

from peneira.functions.conversion import (
    LOSS_FIELDS,
    to_canonical_text,
    fits_integer_type,
)
from peneira.functions.dates import DATE_FORMATS
from peneira.functions.fields import derive_columns_in_steps
from peneira.functions.numbers import (
    count_fraction_digits,
    integer_digits,
    strip_redundant_zeros,
)
from peneira.functions.text import first_match
from peneira.functions.types import (
    INTEGER_DIGITS,
    INTEGER_TYPES,
    TEXT_TYPES,
    ColumnType,
    to_ddl_type,
    type_struct,
)
from peneira.operators.cells import filter_non_blank_cells
from peneira.operators.conversion import (
    format_dependent_columns,
    convert_cells,
    convert_table,
    infer_parsing_rules,
)
from peneira.operators.locking import LOCK_KEY, lock_types
from peneira.operators.quality import is_recoverable
from peneira.operators.scaling import join_file_metadata
from peneira.options import DEFAULT_THRESHOLDS, Thresholds

# Metadata marking a string column that stores numbers exceeding Spark's decimal precision.
EXACT_NUMBER_METADATA = {"holds": "exact numbers"}


def is_text_column(field: StructField) -> bool:
    return field.dataType == StringType() and field.metadata != EXACT_NUMBER_METADATA


def assess_corrections(
    df: DataFrame,
    proposals: Mapping[str, ColumnType],
    file_key: Sequence[str] = ("file_path",),
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Dry-run the proposed locks against all stored rows and return one summary row per proposal.

    Of a column's `n_values`, `n_lost` would fail to convert and `n_altered` would be rounded or lose their
    time of day or letters. `n_files` counts the files affected by either, and `is_safe` is true if there are none.
    """
    original_names = dict(zip(_safe_names(proposals), proposals))
    text_df, target_types = _cast_to_text(df, proposals, file_key, thresholds)
    cell_structs = (
        struct(
            lit(original_names[name]).alias("col_name"),
            col(name).alias("raw"),
            _type_literal(column_type).alias("target"),
            col("reading")[name].alias("rules"),
        )
        for name, column_type in target_types.items()
    )
    cells = text_df.select(*file_key, inline(array(*cell_structs))).select(
        "*", "target.*", "rules.*"
    )
    count_columns = {"n_values": "value", "n_lost": "failure", "n_altered": "loss_kind"}
    file_counts = (
        derive_columns_in_steps(
            convert_cells(filter_non_blank_cells(cells)), LOSS_FIELDS
        )
        .groupBy("col_name", *file_key)
        .agg(*(count(column).alias(name) for name, column in count_columns.items()))
    )
    sums = (F.sum(name).alias(name) for name in count_columns)
    totals = file_counts.groupBy("col_name").agg(
        *sums, count_if(expr("n_lost + n_altered > 0")).alias("n_files")
    )
    proposed = (
        struct(lit(name), to_ddl_type(_type_literal(column_type)))
        for name, column_type in proposals.items()
    )
    proposed = (
        df.sparkSession.range(1, numPartitions=1)
        .select(inline(array(*proposed)))
        .toDF("col_name", "new_type")
    )
    return (
        proposed.join(totals, "col_name", "left")
        .fillna(0)
        .withColumn("is_safe", col("n_files") == 0)
    )


def apply_corrections(
    df: DataFrame,
    corrections: Mapping[str, ColumnType],
    file_key: Sequence[str] = ("file_path",),
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Convert the corrected columns to their new types, even if `assess_corrections` reports data loss."""
    converted_df = convert_table(*_cast_to_text(df, corrections, file_key, thresholds))
    corrected_columns = dict(zip(corrections, map(col, _safe_names(corrections))))
    return converted_df.select(
        *(
            corrected_columns.get(name, col("row")[name]).alias(name)
            for name in df.columns
        )
    )


def widen_locks(failed_cells: DataFrame, locks: DataFrame) -> DataFrame:
    """Return a `lock` for each column with recoverable failures, widened so that all those cells convert.

    VARCHAR grows in length and NUMERIC keeps its scale. Integer types widen to a type that needs no rounding.
    """
    number = strip_redundant_zeros(col("magnitude"))
    lock = col("lock")
    fits_type = {
        name: coalesce(fits_integer_type(col("integer"), name), lit(False))
        for name in INTEGER_TYPES
    }
    failures_by_column = failed_cells.where(is_recoverable()).groupBy(*LOCK_KEY)
    required_sizes = failures_by_column.agg(
        F.max(integer_digits(number)).alias("digits"),
        F.max(count_fraction_digits(number)).alias("scale"),
        F.max(length("value")).alias("length"),
        first_match((bool_and(fits_type[name]), name) for name in INTEGER_TYPES).alias(
            "integer_type"
        ),
    )
    lock_digits = first_match(
        (lock.type_name == name, digits) for name, digits in INTEGER_DIGITS.items()
    )
    numeric_params = {
        "num_precision": greatest("digits", lock_digits) + col("scale"),
        "num_scale": col("scale"),
    }
    # Reserve an extra digit for the carry when a value such as 99.999 rounds up.
    precision = col("digits") + 1 + coalesce(lock.num_scale, lit(0))
    widened_lock = (
        when(lock.type_name == "VARCHAR", lock.withField("varchar_len", col("length")))
        .when(lock.type_name == "NUMERIC", lock.withField("num_precision", precision))
        .when(
            isnotnull("integer_type"), lock.withField("type_name", col("integer_type"))
        )
        .otherwise(type_struct("NUMERIC", **numeric_params))
    )
    return required_sizes.join(lock_types(locks), LOCK_KEY).select(
        *LOCK_KEY, widened_lock.alias("lock")
    )


def _type_literal(column_type: ColumnType) -> Column:
    return type_struct(**asdict(column_type))


def _safe_names(schema: Mapping[str, ColumnType]) -> list[str]:
    """Return temporary aliases so stored columns cannot collide with helper columns during conversion."""
    return [f"column_{index}" for index in range(len(schema))]


def _cast_to_text(
    df: DataFrame,
    schema: Mapping[str, ColumnType],
    file_key: Sequence[str],
    thresholds: Thresholds,
) -> tuple[DataFrame, dict[str, ColumnType]]:
    """Cast the columns in `schema` to text and return the DataFrame along with their target types.

    The original record is kept in `row`, and the parsing rules for each column are in `reading`.
    """
    stored_fields = dict(zip(_safe_names(schema), (df.schema[name] for name in schema)))
    target_types = {
        name: _target_type(field, schema[field.name])
        for name, field in stored_fields.items()
    }
    text_columns = (
        to_canonical_text(df[field.name], field.dataType).alias(name)
        for name, field in stored_fields.items()
    )
    text_df = df.select(*file_key, *text_columns, struct("*").alias("row"))

    format_dependent = format_dependent_columns(
        {
            name: column_type
            for name, column_type in target_types.items()
            if is_text_column(stored_fields[name])
        }
    )
    if format_dependent:
        file_rules = infer_parsing_rules(
            text_df,
            {name: target_types[name] for name in format_dependent},
            thresholds,
            file_key,
        )
        row_id = (
            col("row.row_no") if "row_no" in df.columns else xxhash64(*stored_fields)
        )
        text_df = join_file_metadata(text_df, file_rules, file_key, row_id, "left")
    rules = (
        (
            col("reading")[name]
            if name in format_dependent
            else _canonical_parsing_rule(field)
        )
        for name, field in stored_fields.items()
    )
    return (
        text_df.withColumn(
            "reading", map_from_arrays(lit(list(stored_fields)), array(*rules))
        ),
        target_types,
    )


def _target_type(field: StructField, lock: ColumnType) -> ColumnType:
    """Return `lock`, or TEXT if a typed column becomes an identifier, to preserve signs and decimal points."""
    is_identifier = lock.type_name in TEXT_TYPES and lock.is_identifier
    return ColumnType("TEXT") if is_identifier and not is_text_column(field) else lock


def _canonical_parsing_rule(field: StructField) -> Column:
    date_format = (
        "yyyy-MM-dd" if field.dataType == DateType() else "yyyy-MM-dd HH:mm:ss"
    )
    return struct(
        lit("ISO").alias("convention"),
        lit(DATE_FORMATS.index(date_format)).alias("date_format"),
    )
