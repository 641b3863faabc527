"""Parse CSV files of any encoding, delimiter and column count from a `file_bytes` column.

Parsing is a chain of column expressions with no shuffle, so it also works on streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    isnotnull,
    lit,
    posexplode_outer,
    size,
    try_element_at,
    when,
)

from peneira.functions import delimited
from peneira.functions.encodings import DECODING_FIELDS
from peneira.functions.fields import Fields, ColumnAccessor, derive_columns
from peneira.functions.paths import CSV_EXTENSIONS, has_extension
from peneira.operators.scaling import repartition_small_input

HEADER_ROW = -1
MALFORMED_QUOTE_ERROR = (
    "a quoted field is not closed, or text follows its closing quote"
)


def _parse_error(file: ColumnAccessor) -> Column:
    last_record = try_element_at(file.pieces, lit(-1))
    return when(
        ~delimited.is_well_formed(last_record, file.delimiter), MALFORMED_QUOTE_ERROR
    )


_RECORD_FIELDS: Fields = {
    "pieces": lambda file: delimited.split_records(file.text, file.delimiter),
    "problem": _parse_error,
    "records": lambda file: when(
        file.problem.isNull() & (size(file.pieces) > 0), file.pieces
    ),
    "n_rows": lambda file: array_size(file.records).cast("bigint") - 1,
    "n_columns": lambda file: array_size(
        delimited.split_fields(file.records[0], file.delimiter)
    ),
}
_CELL_FIELDS: Fields = {
    "row_no": lambda record: (record.record_no + HEADER_ROW).cast("bigint"),
    "cells": lambda record: delimited.pad_or_truncate(
        delimited.to_cells(delimited.split_fields(record.record, record.delimiter)),
        record.n_columns,
    ),
}


def decode_files(files: DataFrame) -> DataFrame:
    """Decode the readable CSV files, adding `encoding`, `encoding_confidence` and `text`."""
    readable_files = files.where(
        has_extension(col("file_path"), CSV_EXTENSIONS) & isnotnull("file_bytes")
    )
    return derive_columns(
        repartition_small_input(readable_files, "file_id"), DECODING_FIELDS
    )


def detect_csv_formats(files: DataFrame) -> DataFrame:
    """Add `delimiter` and `delimiter_confidence` to the output of `decode_files`."""
    return derive_columns(decode_files(files), delimited.DELIMITER_FIELDS)


def parse_csv_files(files: DataFrame) -> DataFrame:
    """Split the output of `detect_csv_formats` into records, adding `n_rows` and `n_columns`.

    Both counts are null if the file has a parse error (`problem`) or no header.
    """
    return derive_columns(detect_csv_formats(files), _RECORD_FIELDS)


def read_csv_records(files: DataFrame) -> DataFrame:
    """Return one row per record, with `row_no`, `cells` and all file-level columns from `parse_csv_files`.

    The header is row -1. A file with no records yields one row with null `row_no` and `cells`.
    """
    records = parse_csv_files(files).select(
        "*", posexplode_outer("records").alias("record_no", "record")
    )
    return derive_columns(records, _CELL_FIELDS)
