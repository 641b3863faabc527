"""Sheet routing, column naming and cleaning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, get, octet_length

from peneira.functions.text import strip
from peneira.operators import structure
from peneira.operators.cells import filter_non_blank_cells, unpivot_table
from peneira.operators.lineage import LINEAGE_COLUMNS, with_lineage
from peneira.operators.scaling import join_file_metadata, repartition_small_input
from peneira.operators.schemas import header_drift, with_target_table
from peneira.plans.sheet_typing import SheetTyping
from peneira.queries.common import INVOICE_FIELDS, read_sheets_and_rows, unit_codes
from peneira.sources.tables import read_table


def route_files_to_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each path's target table and the number of paths routed to that table."""
    routed = with_target_table(
        read_table(spark, data_dir, "raw_sheets").select("file_path").distinct()
    )
    path_counts = routed.groupBy("target_table").agg(
        count("*").alias("n_paths_in_table")
    )
    return join_file_metadata(
        routed, path_counts, ["target_table"], "file_path"
    ).select("file_path", "target_table", "n_paths_in_table")


def add_lineage_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each row with its source file's name and timestamp, and the business unit code from that name."""
    sheets, rows = read_sheets_and_rows(spark, data_dir)
    lineage = with_lineage(sheets, unit_codes(spark, data_dir)).select(
        "sheet_id", *LINEAGE_COLUMNS
    )
    return join_file_metadata(
        rows.select("sheet_id", "row_no"), lineage, ["sheet_id"], "row_no"
    )


def clean_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each header cell into a unique column name."""
    sheets = repartition_small_input(
        read_table(spark, data_dir, "raw_sheets"), "sheet_id"
    )
    return structure.header_columns(sheets).select("sheet_id", "pos", "col_name")


def find_empty_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns that are blank in every row of their sheet."""
    return structure.empty_columns(*read_sheets_and_rows(spark, data_dir))


def find_summary_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total and summary rows that cleaning removes, with the label that identifies each."""
    sheets, rows = read_sheets_and_rows(spark, data_dir)
    summary_rows = structure.summary_rows(
        rows,
        structure.build_sheet_layouts(
            structure.aggregate_cleaned_columns(sheets, rows)
        ),
    )
    return summary_rows.select(
        "sheet_id", "row_no", "pos", strip(get("cells", "pos")).alias("summary_label")
    )


def clean_sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop empty columns, summary rows and blank rows from each sheet, preserving row numbers."""
    return structure.clean_rows(*read_sheets_and_rows(spark, data_dir))


def structure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what cleaning removes and retains for each sheet."""
    return SheetTyping(*read_sheets_and_rows(spark, data_dir)).structure_report()


def unpivot_export_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the invoice report into one row per trimmed, non-blank cell."""
    cells = filter_non_blank_cells(
        unpivot_table(
            read_table(spark, data_dir, "invoice_export"), ["line_id"], INVOICE_FIELDS
        )
    )
    was_padded = octet_length("value") < octet_length("raw")
    return cells.select(
        "line_id",
        "col_name",
        col("value").alias("cell_text"),
        was_padded.alias("was_padded"),
    )


def union_table_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of columns per target table, with when each appeared and how often it is missing."""
    return header_drift(read_table(spark, data_dir, "raw_sheets"))
