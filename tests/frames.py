"""Helpers for building small test DataFrames."""

from datetime import datetime

import pyarrow as pa
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from peneira.sources.tables import SCHEMAS
from tests.comparison import collect_rows


def day(day_of_month):
    return datetime(2026, 1, day_of_month)


def create_df(spark, schema, rows):
    """Create a DataFrame from rows; `schema` is a DDL string or a table name in `SCHEMAS`."""
    spark_schema = StructType.fromDDL(SCHEMAS.get(schema, schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(arrow_table, spark_schema).coalesce(2)


def apply_column_function(spark, column_fn, texts):
    """Apply a column function to each string and return a mapping of input to result."""
    result_df = create_df(spark, "text string", [(text,) for text in texts]).select(
        "text", column_fn(col("text"))
    )
    return dict(collect_rows(result_df))


def create_sheet_dfs(spark, sheets):
    """Create the raw_sheets and raw_rows DataFrames from (path, headers, rows) tuples.

    Sheets are given in chronological order and assigned IDs starting at 0.
    """
    sheet_metadata = [
        (sheet_id, path, datetime(2026, 1, 1, sheet_id // 60, sheet_id % 60), headers)
        for sheet_id, (path, headers, _) in enumerate(sheets)
    ]
    rows = [
        (sheet_id, row_no, cells)
        for sheet_id, sheet in enumerate(sheets)
        for row_no, cells in enumerate(sheet[2])
    ]
    return create_df(spark, "raw_sheets", sheet_metadata), create_df(
        spark, "raw_rows", rows
    )


def create_files_df(spark, *files):
    """Create an export_files DataFrame from (path, day of January, content) tuples; file IDs start at 0."""
    rows = [
        (
            file_id,
            path,
            day(modified_day),
            content.encode() if isinstance(content, str) else content,
        )
        for file_id, (path, modified_day, content) in enumerate(files)
    ]
    return create_df(spark, "export_files", rows)
