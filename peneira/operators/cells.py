"""Reshape string data to long format: one row per cell, with its `raw` text and its stripped `value`.

In long format, the query plan size is independent of the column count, and files with different
headers need no common schema.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    floor,
    get,
    inline,
    inline_outer,
    lit,
    posexplode,
    struct,
)

from peneira.functions.fields import Fields, derive_columns
from peneira.functions.text import content, has_content, strip
from peneira.operators.scaling import join_file_metadata, repartition_small_input

_ROWS_PER_BLOCK = 512

_VALUE_FIELDS: Fields = {"value": lambda cell: content(cell.raw)}
_NON_BLANK_VALUE_FIELDS: Fields = {"value": lambda cell: strip(cell.raw)}


def repartition_sheet_rows(rows: DataFrame) -> DataFrame:
    """Apply `repartition_small_input` to sheet rows, co-locating adjacent rows so tasks can still pre-aggregate."""
    return repartition_small_input(
        rows, "sheet_id", floor(col("row_no") / _ROWS_PER_BLOCK)
    )


def explode_sheet_cells(rows: DataFrame) -> DataFrame:
    """Explode `cells` into one row per element, with its `raw` text and 0-based `pos`."""
    return rows.select("*", posexplode("cells").alias("pos", "raw")).drop("cells")


def unpivot_table(
    table: DataFrame, id_columns: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Unpivot the given columns of a wide table into (`col_name`, `raw`) rows, keeping `id_columns`."""
    pairs = (
        struct(lit(name).alias("col_name"), table[name].alias("raw"))
        for name in columns
    )
    return table.select(
        *id_columns,
        inline(array(*pairs).cast("array<struct<col_name: string, raw: string>>"))
    )


def with_values(cells: DataFrame) -> DataFrame:
    """Add `value`, which is null for a blank cell."""
    return derive_columns(cells, _VALUE_FIELDS)


def filter_non_blank_cells(cells: DataFrame) -> DataFrame:
    """Drop the blank cells and add `value`."""
    return derive_columns(cells.where(has_content(col("raw"))), _NON_BLANK_VALUE_FIELDS)


def explode_listed_cells(rows: DataFrame) -> DataFrame:
    """Explode the `columns` array into one row per entry, with its attributes and the `raw` cell at its `pos`."""
    return (
        rows.select("*", inline_outer("columns"))
        .withColumn("raw", get("cells", "pos"))
        .drop("cells", "columns")
    )


def column_values(rows: DataFrame, columns: DataFrame, *attributes: str) -> DataFrame:
    """Return the non-blank cells of the given columns (`sheet_id`, `pos`), with the named attributes."""
    sheet_columns = columns.groupBy("sheet_id").agg(
        collect_list(struct("pos", *attributes)).alias("columns")
    )
    return filter_non_blank_cells(
        explode_listed_cells(
            join_file_metadata(rows, sheet_columns, ["sheet_id"], "row_no")
        )
    )
