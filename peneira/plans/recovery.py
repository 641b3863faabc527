"""Recover values that were loaded as null only because their locked types were too narrow."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, isnotnull, length, lit

from peneira.functions.numbers import Shape
from peneira.functions.types import to_ddl_type
from peneira.operators.cells import with_values
from peneira.operators.conversion import convert_cells
from peneira.operators.corrections import widen_locks
from peneira.operators.locking import LOCK_KEY, lock_types
from peneira.operators.quality import (
    ANOMALY_COLUMNS,
    FIRST_DATA_LINE,
    MAX_LOGGED_VALUE_LENGTH,
    is_recoverable,
)
from peneira.operators.scaling import join_file_metadata
from peneira.operators.schemas import with_target_table
from peneira.operators.versions import VERSION_KEY, is_loaded, get_latest_versions
from peneira.plans.folder_load import WarehouseLoader
from peneira.plans.sheet_typing import SheetTyping
from peneira.sinks.warehouse import Warehouse
from peneira.sources.files import parse_files
from peneira.workspace import materialize


def repair_narrow_locks(loader: WarehouseLoader) -> DataFrame:
    """Widen the locked types that well-formed values overflowed, and reload only the affected files.

    Failed cells come from the anomaly log. The log is capped, so files it does not fully cover are revalidated.
    Tables are migrated to the new types, preserving all stored values. The repair is idempotent.

    Returns every previously failed cell with its table, file, row and column, the `old_type` and `new_type` of
    its lock, and an `is_recovered` flag.
    """
    warehouse = loader.warehouse
    anomaly_paths = warehouse.anomalies.read().select("file_path").distinct()
    loaded_versions = (
        warehouse.control.read()
        .where(is_loaded())
        .join(anomaly_paths, "file_path")
        .select(*VERSION_KEY)
    )
    versions = materialize(
        get_latest_versions(loader.source.look_up(loaded_versions)), "versions"
    )
    # Materialize the locks: every step below needs them, and each table read would filter out superseded rows again.
    tables = with_target_table(versions).select("target_table").distinct()
    locks = materialize(
        warehouse.locks.read().join(tables, "target_table", "left_semi"), "locks"
    )
    failures = _failed_cells(loader, versions, locks)

    widened_locks = materialize(widen_locks(failures, locks), "locks")
    if not widened_locks.isEmpty():
        recoverable_paths = (
            failures.where(is_recoverable()).select("file_path").distinct()
        )
        affected_versions = materialize(
            versions.join(recoverable_paths, "file_path"), "versions"
        )
        # Deleting the control rows marks the files as pending, so any later load completes an interrupted repair.
        warehouse.control.delete(affected_versions)
        warehouse.locks.upsert(widened_locks.select(*LOCK_KEY, "lock.*"))
        loader.load(affected_versions, tried_by="repair")

    joined_locks = lock_types(locks).join(
        widened_locks.withColumnRenamed("lock", "wider"), LOCK_KEY, "left"
    )
    old_type = to_ddl_type(col("lock"))
    new_type = to_ddl_type(coalesce("wider", "lock"))
    types = joined_locks.select(
        *LOCK_KEY, old_type.alias("old_type"), new_type.alias("new_type")
    )
    is_recovered = is_recoverable().alias("is_recovered")
    return join_file_metadata(failures, types, LOCK_KEY, "row_no").select(
        "target_table",
        "file_path",
        "row_no",
        "col_name",
        "old_type",
        "new_type",
        is_recovered,
    )


def _failed_cells(
    loader: WarehouseLoader, versions: DataFrame, locks: DataFrame
) -> DataFrame:
    """Return all cells in `versions` that fail under `locks`, rereading a file only if its log is inconclusive."""
    logged_cells = materialize(
        _convert_logged_cells(loader.warehouse, versions, locks), "logged"
    )
    fully_logged = _fully_logged_versions(loader.warehouse, logged_cells, locks)
    versions_to_recheck = materialize(
        versions.join(fully_logged, VERSION_KEY, "left_anti"), "versions"
    )
    parsed = parse_files(
        versions_to_recheck, loader.source.records(versions_to_recheck)
    )
    sheet_typing = SheetTyping(
        parsed.sheets, parsed.rows, locks, thresholds=loader.thresholds
    )
    rechecked_failures = sheet_typing.failures_under_locks()
    logged_failures = logged_cells.where(isnotnull("failure")).join(
        versions_to_recheck, "file_path", "left_anti"
    )
    return materialize(
        rechecked_failures.unionByName(
            logged_failures.select(rechecked_failures.columns)
        ),
        "failures",
    )


def _convert_logged_cells(
    warehouse: Warehouse, versions: DataFrame, locks: DataFrame
) -> DataFrame:
    """Convert the anomaly log's values for `versions` to the types in `locks`.

    `is_certain` is false if the value was truncated, was loaded as another type, or is an ambiguous number like
    ``4.250``, whose meaning depends on the rest of its column.
    """
    files = with_target_table(versions.select("file_path"))
    entries = join_file_metadata(
        warehouse.anomalies.read().select(*ANOMALY_COLUMNS),
        files,
        ["file_path"],
        "line_no",
    )
    cells = join_file_metadata(entries, lock_types(locks), LOCK_KEY, "line_no").select(
        "file_path",
        (col("line_no") - FIRST_DATA_LINE).alias("row_no"),
        *LOCK_KEY,
        "expected_type",
        col("bad_value").alias("raw"),
        "lock.*",
        lit(None).cast("string").alias("convention"),
        lit(None).cast("int").alias("date_format"),
    )
    is_certain = (
        (length("raw") < MAX_LOGGED_VALUE_LENGTH)
        & (col("expected_type") == col("type_name"))
        & ~col("shape").eqNullSafe(Shape.SINGLE_DOT_3DIGITS)
    )
    return convert_cells(with_values(cells)).select(
        "file_path",
        "row_no",
        *LOCK_KEY,
        "failure",
        "value",
        "magnitude",
        "integer",
        is_certain.alias("is_certain"),
    )


def _fully_logged_versions(
    warehouse: Warehouse, logged_cells: DataFrame, locks: DataFrame
) -> DataFrame:
    """Return the versions with an `is_certain` log entry for every failure counted during their load.

    A lock corrected since the load may reject other cells, so all files of its table are excluded.
    """
    locks_with_catalog = lock_types(locks).join(warehouse.catalog.read(), LOCK_KEY)
    corrected_tables = (
        locks_with_catalog.where(to_ddl_type(col("lock")) != col("stored_type"))
        .select("target_table")
        .distinct()
    )
    logged_counts = (
        logged_cells.where("is_certain")
        .groupBy("file_path")
        .agg(count("*").alias("n_invalid"))
    )
    fully_logged = warehouse.quality.read().join(
        logged_counts, ["file_path", "n_invalid"]
    )
    return fully_logged.join(corrected_tables, "target_table", "left_anti").select(
        *VERSION_KEY
    )
