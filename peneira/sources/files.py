"""Read files of all supported formats into sheets and rows."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, struct, when

from peneira.functions.paths import (
    BINARY_WORKBOOK_EXTENSIONS,
    CSV_EXTENSIONS,
    WORKBOOK_EXTENSIONS,
    has_extension,
)
from peneira.operators.scaling import filter_without_pushdown, prune_scan
from peneira.operators.versions import VERSION_KEY
from peneira.sources.csv_files import HEADER_ROW, read_csv_records, parse_csv_files
from peneira.sources.workbooks import read_workbook_records
from peneira.workspace import materialize

LISTING_COLUMNS = ("file_id", "file_path", "modified_at")
CSV_FORMAT_COLUMNS = (
    "encoding",
    "encoding_confidence",
    "delimiter",
    "delimiter_confidence",
)
_SIZE_COLUMNS = ("n_rows", "n_columns", "problem")


class FileSource(Protocol):
    """A source of input files for a load."""

    def listing(self) -> DataFrame:
        """Return the `LISTING_COLUMNS` of every file version without reading file contents."""

    def look_up(self, versions: DataFrame) -> DataFrame:
        """Return listing rows for the given (`file_path`, `modified_at`) pairs that exist, once they are readable."""

    def records(self, versions: DataFrame) -> DataFrame:
        """Return the `read_records` output for the given listing rows. It may include a few other files."""


@dataclass(frozen=True)
class FileTable:
    """A file source backed by a table of `LISTING_COLUMNS` and `file_bytes` (null if a file could not be opened)."""

    files: DataFrame

    def listing(self) -> DataFrame:
        return self.files.select(*LISTING_COLUMNS)

    def look_up(self, versions: DataFrame) -> DataFrame:
        return self.listing().join(versions, VERSION_KEY, "left_semi")

    def records(self, versions: DataFrame) -> DataFrame:
        """Parse files from a pruned scan, since an exact join would shuffle the bytes of the whole table."""
        return read_records(prune_scan(self.files, versions, "file_id"))


def read_records(
    files: DataFrame,
    sheet_name: str | None = None,
    load_bytes: Callable[[DataFrame], DataFrame] = lambda files: files,
) -> DataFrame:
    """Read the records of all CSV files and workbooks, selecting the reader by file extension.

    If `files` is a listing without content, `load_bytes` adds `file_bytes` to each reader's files.
    """

    def select_files(extensions: tuple[str, ...]) -> DataFrame:
        return load_bytes(
            files.where(has_extension(col("file_path"), extensions))
        ).select(*LISTING_COLUMNS, "file_bytes")

    common_columns = [*LISTING_COLUMNS, "row_no", "cells", *_SIZE_COLUMNS]
    csv_records = read_csv_records(select_files(CSV_EXTENSIONS)).select(
        *common_columns, *CSV_FORMAT_COLUMNS
    )
    workbook_records = read_workbook_records(
        select_files(WORKBOOK_EXTENSIONS), sheet_name
    )
    return csv_records.unionByName(workbook_records, allowMissingColumns=True)


def build_read_diagnostics(files: DataFrame) -> DataFrame:
    """Report the reader, detected format, and row and column counts of each file that has a header."""
    csv_files = parse_csv_files(files).select(
        "file_id", lit("csv").alias("reader"), *CSV_FORMAT_COLUMNS, *_SIZE_COLUMNS
    )
    workbooks = (
        read_workbook_records(files.select("file_id", "file_path", "file_bytes"))
        .where(col("row_no") == HEADER_ROW)
        .select("file_id", lit("workbook").alias("reader"), *_SIZE_COLUMNS)
    )
    csv_with_header = filter_without_pushdown(csv_files, isnotnull("n_rows"))
    return csv_with_header.unionByName(workbooks, allowMissingColumns=True).drop(
        "problem"
    )


@dataclass(frozen=True)
class ParsedFiles:
    """Files parsed into text cells. Each sheet's `sheet_id` is the `file_id` of its source file.

    Attributes:
        files: One row per listed file, with its format and dimensions, or its `rejection` and `problem`.
        sheets: One row per file that has a header.
        rows: The data rows. Rows with no matching sheet come from files outside the listing.
    """

    files: DataFrame
    sheets: DataFrame
    rows: DataFrame


def _build_rejection(rejection: str, error_message: Column | str) -> Column:
    return struct(
        lit(rejection).alias("rejection"), lit(error_message).alias("problem")
    )


def parse_files(listing: DataFrame, records: DataFrame) -> ParsedFiles:
    """Materialize the `records` of the listed files so that later passes skip decoding and parsing.

    Writing them to Parquet also lets downstream stages split one large file across many tasks.
    """
    is_data = coalesce(col("row_no") > HEADER_ROW, lit(False))
    materialized = materialize(
        records.withColumn("is_data", is_data),
        "records",
        partition_by="is_data",
        cells="cells",
    )
    header_rows = materialized.where(~col("is_data"))

    path = col("file_path")
    outcome = (
        when(
            ~has_extension(path),
            _build_rejection("unsupported", "not a CSV file or workbook"),
        )
        .when(
            has_extension(path, BINARY_WORKBOOK_EXTENSIONS),
            _build_rejection(
                "unreadable", "binary workbooks are not read; save the file as .xlsx"
            ),
        )
        .when(
            isnull("is_data"),
            _build_rejection("unreadable", "the file could not be opened"),
        )
        .when(isnotnull("problem"), _build_rejection("unreadable", col("problem")))
        .when(
            coalesce("n_rows", lit(0)) == 0,
            _build_rejection("no_rows", "the file has no data rows"),
        )
    )
    files = (
        listing.select(*LISTING_COLUMNS)
        .join(
            header_rows.select(
                "file_id", "is_data", *CSV_FORMAT_COLUMNS, *_SIZE_COLUMNS
            ),
            "file_id",
            "left",
        )
        .withColumn("outcome", outcome)
        .select(
            *LISTING_COLUMNS, *CSV_FORMAT_COLUMNS, "n_rows", "n_columns", "outcome.*"
        )
    )
    sheet_id = col("file_id").alias("sheet_id")
    listed_headers = header_rows.where(isnotnull("cells")).join(
        listing, "file_id", "left_semi"
    )
    sheets = listed_headers.select(
        sheet_id, "file_path", "modified_at", col("cells").alias("headers")
    )
    return ParsedFiles(
        files, sheets, materialized.where("is_data").select(sheet_id, "row_no", "cells")
    )
