"""Load a large recurring report with known columns and a locked schema."""

import time
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, localtimestamp

from peneira.functions.paths import file_name
from peneira.functions.types import ColumnType
from peneira.operators.conversion import (
    FAILURE_SUFFIX,
    convert_table,
    infer_parsing_rules,
)
from peneira.operators.lineage import UnitCodes, with_lineage
from peneira.operators.quality import extract_row_anomalies
from peneira.operators.scaling import filter_by_bloom
from peneira.operators.versions import (
    LOADED,
    VERSION_KEY,
    join_lines_to_versions,
    get_latest_version_keys,
)
from peneira.options import DEFAULT_THRESHOLDS, Thresholds
from peneira.sinks.typed_tables import migrate_to_locked_types, mark_exact_numbers
from peneira.sinks.warehouse import Warehouse
from peneira.workspace import scratch_space


def load_report(
    lines: DataFrame,
    schema: Mapping[str, ColumnType],
    warehouse: Warehouse,
    table_name: str,
    unit_codes: UnitCodes = (),
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> None:
    """Upsert the latest version of each file in `lines` into a table, replacing that file's existing rows.

    `lines` has `file_path`, `modified_at`, `row_no` and a string column for each name in `schema`;
    other columns are stored unchanged. Rows from other files are neither read nor rewritten.
    Anomalies and control rows are recorded as in a folder load. The load is idempotent.
    """
    start_time = time.monotonic()
    table = warehouse.table(table_name)
    with scratch_space(warehouse.spark):
        migrate_to_locked_types(table, schema, thresholds)
        latest_keys = get_latest_version_keys(lines)
        parsing_rules = infer_parsing_rules(
            filter_by_bloom(lines, latest_keys, VERSION_KEY), schema, thresholds
        )
        versions = with_lineage(latest_keys, unit_codes).join(
            parsing_rules, VERSION_KEY, "left"
        )
        typed_rows = convert_table(
            join_lines_to_versions(lines, versions), schema
        ).drop(*(name + FAILURE_SUFFIX for name in schema))
        written_rows = table.upsert(
            mark_exact_numbers(typed_rows, schema), unlisted=["modified_at", "issues"]
        )
        row_counts = written_rows.groupBy(*VERSION_KEY).agg(
            count("*").alias("rows_loaded")
        )
        warehouse.anomalies.delete_and_append(
            latest_keys, extract_row_anomalies(written_rows)
        )
        control_columns = {
            "file_name": file_name(col("file_path")),
            "target_table": lit(table_name),
            "processed_at": localtimestamp(),
            "load_status": lit(LOADED),
            "rows_ignored": lit(0),
            "columns_removed": lit(0),
            "elapsed_seconds": lit(round(time.monotonic() - start_time, 2)),
        }
        warehouse.control.upsert(row_counts.withColumns(control_columns))
