"""Detect schema drift in target tables and the changes needed to match their type locks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, isnotnull, lit, size, struct

from peneira.functions import types
from peneira.functions.fields import derive_columns
from peneira.functions.paths import ROUTING_FIELDS
from peneira.operators.locking import LOCK_KEY, Replay, lock_types
from peneira.operators.structure import header_columns


def with_target_table(files: DataFrame) -> DataFrame:
    """Add `target_table` to rows with a `file_path`."""
    return derive_columns(files, ROUTING_FIELDS).drop("folder", "report")


def header_drift(sheets: DataFrame) -> DataFrame:
    """Report sheet counts, distinct position counts and first and last seen times per table and column name."""
    routed = with_target_table(sheets)
    totals = routed.groupBy("target_table").agg(count("*").alias("n_table_sheets"))
    earliest_sheet = F.min(struct("modified_at", "file_path", "sheet_id"))
    layouts = routed.groupBy("target_table", "headers").agg(
        count("*").alias("n_sheets"),
        earliest_sheet.alias("first"),
        F.max("modified_at").alias("last_seen"),
    )
    column_stats = (
        header_columns(layouts)
        .groupBy(*LOCK_KEY)
        .agg(
            F.sum("n_sheets").alias("n_sheets"),
            size(collect_set("pos")).alias("n_positions"),
            F.min("first").alias("first"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    return column_stats.join(totals, "target_table").select(
        *LOCK_KEY,
        "n_sheets",
        (col("n_table_sheets") - col("n_sheets")).alias("n_sheets_without"),
        "n_positions",
        col("first.sheet_id").alias("first_sheet_id"),
        col("first.modified_at").alias("first_seen"),
        "last_seen",
    )


def catalog_types(catalog: DataFrame) -> DataFrame:
    """Parse each catalog row's `stored_type` into a `stored` column."""
    return catalog.withColumn("stored", types.parse_catalog_type(col("stored_type")))


def diff_schemas(
    locks: DataFrame, catalog: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Return the columns to add, retype or widen so that catalog tables match their type locks."""
    stored_type = col("stored")
    locked_type = col("lock")
    diff = (
        lock_types(locks, *passthrough_cols)
        .join(catalog_types(catalog), LOCK_KEY, "left")
        .select(
            *LOCK_KEY,
            types.classify_schema_change(stored_type, locked_type).alias("change_kind"),
            col("stored_type").alias("old_type"),
            types.to_ddl_type(locked_type).alias("new_type"),
            types.is_regression(stored_type, locked_type).alias("is_regression"),
            *passthrough_cols,
        )
    )
    return diff.where(isnotnull("change_kind"))


def build_load_change_log(replay: Replay, catalog: DataFrame) -> DataFrame:
    """List a load's table and registry changes (see `changed_in`), each with the file that caused it."""
    locks_with_first_file = replay.steps.select(
        *LOCK_KEY, "lock.*", "first_turn.file_path"
    )
    table_changes = diff_schemas(locks_with_first_file, catalog, "file_path").where(
        "old_type IS DISTINCT FROM new_type"
    )
    registry_changes = replay.registry_changes().withColumn(
        "changed_in", lit("registry")
    )
    return table_changes.withColumn("changed_in", lit("table")).unionByName(
        registry_changes
    )
