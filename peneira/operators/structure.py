"""Structural cleaning: remove empty columns, summary rows and blank rows.

`sheets` has `sheet_id` and the array `headers`; `rows` has `sheet_id`, `row_no` and the array
`cells`, whose element i belongs to header i. Rows may be shorter or longer than their header.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    dense_rank,
    exists,
    expr,
    get,
    isnotnull,
    lit,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from peneira.functions.fields import Fields, ColumnAccessor, as_column, derive_columns
from peneira.functions.headers import NAMING_FIELDS
from peneira.functions.text import WHITE_SPACE_CLASS, first_match, has_content
from peneira.operators.cells import (
    explode_listed_cells,
    filter_non_blank_cells,
    explode_sheet_cells,
    repartition_sheet_rows,
)
from peneira.operators.measures import VALUES, Measures, count, aggregate_metrics
from peneira.operators.scaling import join_file_metadata, repartition_small_input

# A row is a summary row if one of the sheet's first non-empty columns starts with one of these.
SUMMARY_LABELS = ("TOTAL", "SUBTOTAL", "RESUMO")
LABEL_COLUMNS = 3


def is_summary_label(cell: Column) -> Column:
    """Check whether a cell starts with a summary label. Most start with a digit or symbol and skip the regex."""
    starts_with_digit_or_symbol = cell.between("!", "@")
    return ~starts_with_digit_or_symbol & cell.rlike(
        f"^{WHITE_SPACE_CLASS}*+(?i:{'|'.join(SUMMARY_LABELS)})"
    )


def _first_position(
    cells: Column, predicate: Callable[[Column], Column], stop_early: Column
) -> Column:
    """Return the 0-based position of the first cell matching `predicate`, or -1.

    Searching an array is slow, so the leading cells are checked individually, which resolves most rows.
    """
    leading_match = first_match(
        (predicate(get(cells, pos)), pos) for pos in range(LABEL_COLUMNS)
    )
    return leading_match.when(stop_early, -1).otherwise(
        array_position(transform(cells, predicate), True).cast("int") - 1
    )


def _first_label(row: ColumnAccessor) -> Column:
    """Find the first summary label. Stop after three leading non-blank cells, as a later label cannot count."""
    leading_cells_non_blank = reduce(
        and_, (has_content(get(row.cells, pos)) for pos in range(LABEL_COLUMNS))
    )
    return _first_position(row.cells, is_summary_label, leading_cells_non_blank)


def _label_position(row: ColumnAccessor) -> Column:
    positions = [get(row.label_positions, index) for index in range(LABEL_COLUMNS)]
    return coalesce(
        *(when(is_summary_label(get(row.cells, pos)), pos) for pos in positions)
    )


_ROW_MARKER_FIELDS: Fields = {
    "first_filled": lambda row: _first_position(row.cells, has_content, lit(False)),
    "first_label": _first_label,
}
# Counts each non-blank row once, at its first non-blank cell.
_ROW_MEASURES = Measures(
    {}, {"n_row_starts": count(lambda cell: cell.pos == cell.first_filled)}
)


def with_column_names(sheets: DataFrame) -> DataFrame:
    """Replace the `headers` array with a `col_names` array."""
    return derive_columns(sheets, NAMING_FIELDS).select(
        *sheets.drop("headers").columns, "col_names"
    )


def header_columns(sheets: DataFrame) -> DataFrame:
    """Return one row per header cell, with its `pos` and unique `col_name`."""
    # A non-outer explode would make Spark recompute all names just to filter out empty arrays first.
    columns = with_column_names(sheets).select(
        "*", posexplode_outer("col_names").alias("pos", "col_name")
    )
    return columns.where(isnotnull("pos")).drop("col_names")


def name_columns(columns: DataFrame, sheets: DataFrame) -> DataFrame:
    """Add `col_name` and sheet attributes by `sheet_id`, dropping rows whose `pos` is beyond the header."""
    sheets_with_names = with_column_names(
        repartition_small_input(sheets, "sheet_id").withColumn("width", size("headers"))
    )
    within_header = columns.join(sheets_with_names, "sheet_id").where("pos < width")
    return within_header.withColumn("col_name", get("col_names", "pos")).drop(
        "col_names", "width"
    )


def empty_columns(sheets: DataFrame, rows: DataFrame) -> DataFrame:
    """Return the `sheet_id`, `pos` and `header_text` of columns that are blank in every row."""
    non_empty_columns = (
        explode_sheet_cells(rows)
        .where(has_content(col("raw")))
        .select("sheet_id", "pos")
        .distinct()
    )
    headers = sheets.select(
        "sheet_id", posexplode("headers").alias("pos", "header_text")
    )
    return headers.join(non_empty_columns, ["sheet_id", "pos"], "left_anti")


def aggregate_cleaned_columns(
    sheets: DataFrame, rows: DataFrame, measures: Measures = VALUES
) -> DataFrame:
    """Clean all sheets and aggregate their column metrics in one scan, shuffling only aggregates.

    Returns one row per non-empty column: `pos`, `col_name`, the metrics of its data cells, and its
    sheet's input attributes, `label_positions`, `n_kept_rows` and `n_summary_rows`.

    Identifying a summary row requires knowing which columns are empty across the whole sheet, but the
    position of its first label depends only on the row. Cells are therefore partially aggregated by that
    position, and the partial aggregates of summary rows are excluded from the final merge.
    """
    measures = VALUES | measures
    cells = filter_non_blank_cells(
        explode_sheet_cells(
            derive_columns(repartition_sheet_rows(rows), _ROW_MARKER_FIELDS)
        )
    )
    group_keys = ["sheet_id", "pos", "first_label"]
    metrics_struct = struct(*measures.tallies).alias("tallies")
    partial_aggs = name_columns(
        aggregate_metrics(cells, group_keys, measures | _ROW_MEASURES).select(
            *group_keys, "n_row_starts", metrics_struct
        ),
        sheets,
    )

    sheet_window = Window.partitionBy("sheet_id")
    is_label_column = dense_rank().over(sheet_window.orderBy("pos")) <= LABEL_COLUMNS
    is_summary = array_contains("label_positions", col("first_label"))

    def count_rows(condition: Column) -> Column:
        return F.sum(when(condition, col("n_row_starts")).otherwise(0)).over(
            sheet_window
        )

    def merge_metric(name: str) -> Column:
        return (
            measures.tallies[name]
            .merge(expr(f"if(is_kept, tallies.{name}, null)"))
            .alias(name)
        )

    return (
        partial_aggs.withColumn("label_pos", when(is_label_column, col("pos")))
        .withColumn(
            "label_positions", sort_array(collect_set("label_pos").over(sheet_window))
        )
        .withColumns(
            {
                "is_kept": ~is_summary,
                "n_kept_rows": count_rows(~is_summary),
                "n_summary_rows": count_rows(is_summary),
            }
        )
        .groupBy(
            *sheets.drop("headers").columns,
            "pos",
            "col_name",
            "label_positions",
            "n_kept_rows",
            "n_summary_rows",
        )
        .agg(*map(merge_metric, measures.tallies))
        .fillna({"n_values": 0})
    )


def build_sheet_layouts(
    columns: DataFrame, *attributes: str, of_sheet: Sequence[str] = ()
) -> DataFrame:
    """Group `aggregate_cleaned_columns` output by sheet, collecting `pos` and `attributes` into a `columns` array."""
    entries = sort_array(collect_list(struct("pos", *attributes)))
    n_rows = F.max(col("n_kept_rows") + col("n_summary_rows")).alias("n_filled_rows")
    return columns.groupBy("sheet_id", "label_positions", *of_sheet).agg(
        entries.alias("columns"), n_rows
    )


def _with_layout(rows: DataFrame, layouts: DataFrame) -> DataFrame:
    return join_file_metadata(
        rows, layouts, ["sheet_id"], "row_no", n_rows="n_filled_rows"
    ).drop("n_filled_rows")


def summary_rows(rows: DataFrame, layouts: DataFrame) -> DataFrame:
    """Return the summary rows, each with the `pos` of its label."""
    rows_with_layout = _with_layout(
        rows, layouts.select("sheet_id", "label_positions", "n_filled_rows")
    )
    return rows_with_layout.withColumn("pos", as_column(_label_position)).where(
        col("pos").isNotNull()
    )


def _drop_summary_rows(rows: DataFrame, layouts: DataFrame) -> DataFrame:
    return (
        _with_layout(rows, layouts)
        .where(as_column(_label_position).isNull())
        .drop("label_positions")
    )


def filter_data_rows(rows: DataFrame, layouts: DataFrame) -> DataFrame:
    """Join rows to their sheet's layout and drop summary and blank rows."""
    is_non_blank = exists(
        "columns", lambda column: has_content(get("cells", column.pos))
    )
    return _drop_summary_rows(rows, layouts).where(is_non_blank)


def clean_rows(sheets: DataFrame, rows: DataFrame) -> DataFrame:
    """Drop summary and blank rows, and restrict `cells` to the non-empty columns within the header."""
    selected_cells = transform(col("columns.pos"), lambda pos: get("cells", pos))
    data_rows = filter_data_rows(
        rows, build_sheet_layouts(aggregate_cleaned_columns(sheets, rows))
    )
    return data_rows.select("sheet_id", "row_no", selected_cells.alias("cells"))


def extract_data_values(rows: DataFrame, layouts: DataFrame) -> DataFrame:
    """Return the non-blank data cells of the columns in `layouts`, with those columns' attributes."""
    return filter_non_blank_cells(
        explode_listed_cells(_drop_summary_rows(rows, layouts))
    )


def structure_counts(columns: DataFrame) -> DataFrame:
    """Return `n_kept_rows`, `n_summary_rows` and the `kept_names` array for each non-empty sheet."""
    return columns.groupBy("sheet_id", "n_kept_rows", "n_summary_rows").agg(
        collect_list("col_name").alias("kept_names")
    )


def structure_report(
    sheets: DataFrame, rows: DataFrame, columns: DataFrame
) -> DataFrame:
    """Report each sheet's row and column counts before and after cleaning, and what was removed."""
    counts = (
        with_column_names(sheets)
        .join(
            rows.groupBy("sheet_id").agg(F.count("*").alias("n_rows_raw")),
            "sheet_id",
            "left",
        )
        .join(structure_counts(columns), "sheet_id", "left")
        .fillna(0, ["n_rows_raw", "n_kept_rows", "n_summary_rows"])
        .withColumn("kept_names", coalesce("kept_names", array()))
    )
    return counts.select(
        "sheet_id",
        "n_rows_raw",
        size("col_names").alias("n_cols_raw"),
        col("n_kept_rows").alias("n_rows_final"),
        size("kept_names").alias("n_cols_final"),
        col("n_summary_rows").alias("summary_rows"),
        (col("n_rows_raw") - col("n_kept_rows") - col("n_summary_rows")).alias(
            "blank_rows"
        ),
        array_except("col_names", "kept_names").alias("empty_columns"),
    )
