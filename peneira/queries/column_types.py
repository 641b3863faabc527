"""Infer column types and reconcile them with locks, the registry and stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, size

from peneira.functions import types
from peneira.operators import locking, schemas
from peneira.operators.inference import infer_table_types
from peneira.operators.locking import LOCK_KEY
from peneira.operators.scaling import filter_without_pushdown
from peneira.operators.versions import VERSION_KEY
from peneira.plans.sheet_typing import SheetTyping
from peneira.queries.common import (
    INVOICE_FIELDS,
    invoice_lines,
    create_warehouse,
    publish_report,
    build_sheet_typing,
    read_sheets_and_rows,
    read_locks_and_registry,
)
from peneira.sinks.warehouse import Warehouse
from peneira.sources.tables import read_table
from peneira.workspace import run_concurrently

_WIDEST_TYPE_COLUMNS = (
    "widest.type_name",
    "widest.num_precision",
    "widest.num_scale",
    "widest.varchar_len",
)


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each cleaned column in each sheet from its values alone."""
    inferred = SheetTyping(*read_sheets_and_rows(spark, data_dir)).inferred
    return inferred.select("sheet_id", "col_name", "inferred.*", "confidence")


def export_types_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the invoice field types inferred per file version, to help choose stable locked types."""
    lines = invoice_lines(spark, data_dir)
    line_counts = lines.groupBy(*VERSION_KEY).agg(count("*").alias("n_lines"))
    inferred = infer_table_types(lines, INVOICE_FIELDS, VERSION_KEY, "line_id").join(
        line_counts, VERSION_KEY
    )
    return (
        inferred.select("col_name", "n_lines", "inferred.*")
        .groupBy("col_name", "type_name", "is_identifier")
        .agg(
            count("*").alias("n_versions"),
            F.sum("n_lines").alias("n_lines"),
            F.max(col("num_precision") - col("num_scale")).alias("max_integer_digits"),
            F.max("num_scale").alias("max_scale"),
            F.max("varchar_len").alias("max_varchar_len"),
        )
    )


def widen_against_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Widen each locked type to also cover the registry type for its column name."""
    locks, registry = read_locks_and_registry(spark, data_dir)
    return locking.widen_by_registry(
        locking.lock_types(locks), "lock", registry
    ).select(*LOCK_KEY, "widened.*")


def rebuild_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the narrowest common type of each column name's locks across all tables."""
    locks = locking.lock_types(read_table(spark, data_dir, "locked_columns"))
    widest = locking.widest_types(
        locks, ["col_name"], "lock", count("*").alias("n_tables")
    )
    return widest.select("col_name", "n_tables", *_WIDEST_TYPE_COLUMNS)


def widen_table_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each table's sheet schemas into one widened schema, for a backfill that ignores file order."""
    inferred = SheetTyping(*read_sheets_and_rows(spark, data_dir)).inferred.where(
        "n_values > 0"
    )
    n_type_names = size(collect_set("inferred.type_name")).alias("n_type_names")
    widest = locking.widest_types(
        inferred, LOCK_KEY, "inferred", count("*").alias("n_sheets"), n_type_names
    )
    return widest.select(*LOCK_KEY, "n_sheets", "n_type_names", *_WIDEST_TYPE_COLUMNS)


def resolve_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each column's type by precedence: locked type, registry type widened to fit, inferred type."""
    resolved_types = build_sheet_typing(spark, data_dir).decisions()
    return resolved_types.select(
        "sheet_id", "col_name", "target_table", "type_source", "loaded.*", "convention"
    )


def registry_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the unlocked columns that would change a registry type, flagging regressions to text."""
    registry_type = col("registered")
    loaded_type = col("loaded")
    is_type_change = (col("type_source") == "registry") & (
        loaded_type.type_name != registry_type.type_name
    )
    return filter_without_pushdown(
        build_sheet_typing(spark, data_dir).decisions(), is_type_change
    ).select(
        "sheet_id",
        "col_name",
        "target_table",
        registry_type.type_name.alias("registry_type"),
        col("inferred.type_name").alias("inferred_type"),
        loaded_type.type_name.alias("final_type"),
        types.is_regression(registry_type, loaded_type).alias("is_regression"),
    )


def _replay_schema_locks(
    spark: SparkSession, data_dir: str
) -> tuple[Warehouse, locking.Replay]:
    warehouse, replay = run_concurrently(
        spark,
        [
            lambda: create_warehouse(spark, data_dir, "locks", "registry"),
            build_sheet_typing(spark, data_dir).replay,
        ],
    )
    warehouse.save_types(replay)
    return warehouse, replay


def lock_schemas_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lock table after replaying all sheets in chronological order."""
    warehouse, _ = _replay_schema_locks(spark, data_dir)
    return warehouse.locks.read()


def upsert_column_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registry after replaying all sheets in chronological order, with sheet counts per column name."""
    warehouse, replay = _replay_schema_locks(spark, data_dir)
    sheet_counts = replay.registry_entries().select("col_name", "n_sheets")
    return (
        warehouse.registry.read()
        .drop("updated_at")
        .join(sheet_counts, "col_name", "left")
        .fillna({"n_sheets": 0})
    )


def normalize_stored_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse a database catalog's type strings into the loader's type names and sizes."""
    catalog = schemas.catalog_types(read_table(spark, data_dir, "target_catalog"))
    return catalog.select(*LOCK_KEY, "stored.*").drop(
        "is_identifier", "identifier_kind"
    )


def render_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each locked type as a database DDL type and a Spark type."""
    lock = col("lock")
    rendered = locking.lock_types(
        read_table(spark, data_dir, "locked_columns")
    ).withColumns(
        {"ddl_type": types.to_ddl_type(lock), "spark_type": types.spark_type(lock)}
    )
    is_overflow = (lock.type_name == "NUMERIC") & (col("spark_type") == "string")
    return rendered.select(
        *LOCK_KEY, "ddl_type", "spark_type", is_overflow.alias("numeric_overflow")
    )


def plan_schema_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log of columns to add or alter so that the stored tables match their locked schemas."""
    locks = read_table(spark, data_dir, "locked_columns")
    catalog = read_table(spark, data_dir, "target_catalog")
    return publish_report(
        schemas.diff_schemas(locks, catalog), "schema_change_log", LOCK_KEY
    )
