"""Streaming data quality verdicts per file and column."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    inline_outer,
    lit,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from peneira.functions.dates import DATE_FORMATS, format_index
from peneira.functions.text import has_content, strip
from peneira.functions.types import NUMBER_TYPES, TEMPORAL_TYPES, ColumnType
from peneira.functions.verdicts import verdict
from peneira.operators.conversion import FAILURE_SUFFIX, convert_table
from peneira.operators.versions import VERSION_KEY
from peneira.options import DEFAULT_THRESHOLDS, Thresholds
from peneira.sinks.stored_table import StoredTable
from peneira.streaming.batches import upsert_changes

VERDICT_SCHEMA = """file_path string, modified_at timestamp_ntz, col_name string, n_values bigint, n_bad bigint,
    verdict string"""


def aggregate_verdicts(
    lines: DataFrame,
    schema: Mapping[str, ColumnType],
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Compute the running `n_values`, `n_bad` and `verdict` for each file version and column in `schema`.

    The state is a few counters per version. Date columns count their values per format, so later
    lines can still change the best-matching format and therefore the verdict.
    """
    if numeric_cols := [
        name for name, col_type in schema.items() if col_type.type_name in NUMBER_TYPES
    ]:
        raise ValueError(
            f"running verdicts cover text, boolean and date columns, not {numeric_cols}"
        )
    temporal_cols = [
        name
        for name, col_type in schema.items()
        if col_type.type_name in TEMPORAL_TYPES
    ]
    non_temporal_schema = {
        name: col_type for name, col_type in schema.items() if name not in temporal_cols
    }

    flagged_lines = (
        lines.withColumns({f"{name}_filled": has_content(col(name)) for name in schema})
        .withColumns({name: strip(col(name)) for name in temporal_cols})
        .withColumns(
            {f"{name}_format": format_index(col(name)) for name in temporal_cols}
        )
    )
    if non_temporal_schema:
        flagged_lines = convert_table(flagged_lines, non_temporal_schema)

    def build_counters(name: str) -> Column:
        n_values = count_if(f"{name}_filled")
        if name in temporal_cols:
            format_counts = (
                count_if(col(f"{name}_format") == index)
                for index in range(len(DATE_FORMATS))
            )
            n_bad = n_values - greatest(*format_counts)
        else:
            n_bad = count(name + FAILURE_SUFFIX)
        return struct(
            lit(name).alias("col_name"),
            n_values.alias("n_values"),
            n_bad.alias("n_bad"),
        )

    return (
        flagged_lines.groupBy(*VERSION_KEY)
        .agg(array(*map(build_counters, schema)).alias("counters"))
        .select(*VERSION_KEY, inline_outer("counters"))
        .withColumn("verdict", verdict(col("n_values"), col("n_bad"), thresholds))
    )


def sync_verdicts(
    lines: DataFrame,
    schema: Mapping[str, ColumnType],
    verdicts_table: StoredTable,
    checkpoint: str,
    every: str | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> StreamingQuery:
    """Upsert the `aggregate_verdicts` rows updated by each micro-batch into a table keyed by version."""
    return upsert_changes(
        aggregate_verdicts(lines, schema, thresholds), verdicts_table, checkpoint, every
    )
