"""Derive a file's extension, name and target table from its path. Paths use forward slashes."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_replace,
    split,
    substring_index,
    try_element_at,
    when,
)

from peneira.functions.fields import Fields
from peneira.functions.text import first_match, lower_case

CSV_EXTENSIONS = ("csv",)
WORKBOOK_EXTENSIONS = ("xlsx", "xlsm")
# These files are discovered and reported as failed so that users can re-save them as .xlsx.
BINARY_WORKBOOK_EXTENSIONS = ("xls", "xlsb")
SUPPORTED_EXTENSIONS = CSV_EXTENSIONS + WORKBOOK_EXTENSIONS + BINARY_WORKBOOK_EXTENSIONS


def has_extension(
    path: Column, extensions: tuple[str, ...] = SUPPORTED_EXTENSIONS
) -> Column:
    """Return whether the path ends in one of the extensions, ignoring case."""
    return path.rlike(rf"(?i)\.(?:{'|'.join(extensions)})\z")


def file_name(path: Column) -> Column:
    return substring_index(path, "/", -1)


def file_stem(path: Column) -> Column:
    """Return the file name without its last extension, if it has one."""
    return regexp_replace(file_name(path), r"\.[^.]*\z", "")


def extension(path: Column) -> Column:
    """Return the path's extension in lower case, or null if it is unsupported."""
    return first_match(
        (has_extension(path, (ext,)), ext) for ext in SUPPORTED_EXTENSIONS
    )


def _build_table_name(report_name: Column) -> Column:
    return concat(
        lit("t_"), regexp_replace(lower_case(report_name), r"[^\p{L}\p{N}]", "_")
    )


# Requires `file_path`. The table is named after the parent folder, so all exports of a report load
# into the same table. Files without a parent folder fall back to the file stem.
ROUTING_FIELDS: Fields = {
    "folder": lambda file: try_element_at(split(file.file_path, "/"), lit(-2)),
    "report": lambda file: when(file.folder != "", file.folder).otherwise(
        file_stem(file.file_path)
    ),
    "target_table": lambda file: _build_table_name(file.report),
}
