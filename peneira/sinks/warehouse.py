"""A warehouse folder containing the target tables and the loader's state tables."""

import hashlib
import re
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, sort_array, struct

from peneira.functions.types import TYPE_SCHEMA, ColumnType
from peneira.operators.locking import LOCK_KEY, Replay
from peneira.operators.schemas import catalog_types
from peneira.sinks.stored_table import StoredTable
from peneira.sinks.typed_tables import ORIGIN_COLUMNS, spark_schema
from peneira.workspace import run_concurrently

CONTROL_SCHEMA = """file_path string, file_name string, target_table string, modified_at timestamp_ntz,
    processed_at timestamp_ntz, load_status string, rows_loaded bigint, rows_ignored bigint,
    columns_removed int, elapsed_seconds double, error_message string, tried_by string"""
ANOMALY_SCHEMA = """file_path string, line_no bigint, col_name string, bad_value string, expected_type string,
    action_taken string, reason string"""
LOCK_SCHEMA = f"target_table string, col_name string, {TYPE_SCHEMA}, locked_by bigint"
REGISTRY_SCHEMA = (
    f"col_name string, {TYPE_SCHEMA}, last_table string, updated_at timestamp_ntz"
)
QUALITY_SCHEMA = """file_path string, target_table string, modified_at timestamp_ntz, n_values bigint,
    n_invalid bigint, n_guessed bigint, n_ambiguous bigint, verdict string, report_status string, worst_column string"""
CATALOG_SCHEMA = "target_table string, col_name string, stored_type string"
SCHEMA_LOG_SCHEMA = """file_path string, col_name string, changed_in string, target_table string, change_kind string,
    old_type string, new_type string, is_regression boolean"""
_CHANGE_KEY = ["file_path", "col_name", "changed_in", "new_type"]


def folder_name(table_name: str) -> str:
    """Return a short, unique ASCII folder name, since some filesystems reject accented characters."""
    digest = hashlib.sha256(table_name.encode()).hexdigest()
    return f"{re.sub('[^a-z0-9]', '_', table_name)[:60]}-{digest[:16]}"


class Warehouse:
    """The target and state tables under `root`. A table that has never been written reads as empty.

    Attributes:
        control: One row per path, with the last attempted version and its load status.
        anomalies: The values that were loaded as null.
        locks: The locked type of each target table column. Upsert a row to correct a type.
        registry: The type of each column name, shared across tables.
        quality: The quality verdict and exact counts for each loaded file.
        catalog: The stored type of each target table column.
        schema_log: Every schema change that a load has made to a table or to the registry.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.control = StoredTable(
            spark, f"{root}/load_control", ["file_path"], CONTROL_SCHEMA, is_unique=True
        )
        self.anomalies = StoredTable(
            spark, f"{root}/anomaly_log", ["file_path"], ANOMALY_SCHEMA
        )
        self.locks = StoredTable(
            spark, f"{root}/locked_columns", LOCK_KEY, LOCK_SCHEMA, is_unique=True
        )
        self.registry = StoredTable(
            spark,
            f"{root}/column_registry",
            ["col_name"],
            REGISTRY_SCHEMA,
            is_unique=True,
        )
        self.quality = StoredTable(
            spark, f"{root}/load_quality", ["file_path"], QUALITY_SCHEMA
        )
        self.catalog = StoredTable(
            spark, f"{root}/target_catalog", LOCK_KEY, CATALOG_SCHEMA, is_unique=True
        )
        self.schema_log = StoredTable(
            spark, f"{root}/schema_log", _CHANGE_KEY, SCHEMA_LOG_SCHEMA, is_unique=True
        )

    def table(self, name: str) -> StoredTable:
        return StoredTable(
            self.spark, f"{self.root}/tables/{folder_name(name)}", ["file_path"]
        )

    def tables(self) -> dict[str, StoredTable]:
        """Return the target tables that are listed in the control table and contain data."""
        names = sorted(
            row.target_table
            for row in self.control.read().select("target_table").distinct().collect()
        )
        return {name: table for name in names if (table := self.table(name)).n_folders}

    def adopt(
        self,
        *,
        control: DataFrame | None = None,
        anomalies: DataFrame | None = None,
        locks: DataFrame | None = None,
        registry: DataFrame | None = None,
    ) -> "Warehouse":
        """Import external state by upserting it into the corresponding state tables."""
        state_by_table = {
            self.control: control,
            self.anomalies: anomalies,
            self.locks: locks,
            self.registry: registry,
        }
        run_concurrently(
            self.spark,
            [
                partial(table.upsert, df)
                for table, df in state_by_table.items()
                if df is not None
            ],
        )
        return self

    def create_tables(self, catalog: DataFrame) -> None:
        """Create empty target tables from a database `catalog`, with only the columns that files can populate."""
        self.catalog.upsert(catalog.select(*LOCK_KEY, "stored_type"))
        name = col("col_name")
        is_valid_header = name.rlike(r"^[_\p{N}\p{L}&&[^\p{Lu}]]+\z")
        data_columns = catalog_types(catalog).where(
            is_valid_header & ~name.isin(*ORIGIN_COLUMNS)
        )
        ordered_columns = sort_array(collect_list(struct("col_order", name, "stored")))
        for table, columns in (
            data_columns.groupBy("target_table").agg(ordered_columns).toLocalIterator()
        ):
            self.table(table).declare(
                spark_schema(
                    {column.col_name: ColumnType(*column.stored) for column in columns}
                )
            )

    def purge(self, paths: DataFrame) -> None:
        """Delete the control rows, anomalies and quality verdicts of files that are about to be reloaded."""
        tables = (self.control, self.anomalies, self.quality)
        run_concurrently(self.spark, [partial(table.delete, paths) for table in tables])

    def save_types(self, replay: Replay) -> None:
        """Save the new type locks, then the widened registry.

        Order matters: if the job stops between the writes, a replay finds the locks and produces the
        same registry. In the reverse order, it would derive wider locks from the widened registry.
        """
        self.save_locks(replay)
        self.save_registry(replay)

    def save_locks(self, replay: Replay) -> None:
        self.locks.upsert(replay.new_locks())

    def save_registry(self, replay: Replay) -> None:
        self.registry.upsert(replay.registry_entries().drop("n_sheets"))

    def save_changes(self, changes: DataFrame, replay: Replay) -> None:
        """Log a load's schema changes before applying them to the catalog and the registry.

        If the job stops in between, the next load detects the same changes and logs them idempotently.
        """
        table_changes = self.schema_log.upsert(changes).where("changed_in = 'table'")
        stored_types = table_changes.select(
            *LOCK_KEY, col("new_type").alias("stored_type")
        )
        run_concurrently(
            self.spark,
            [
                partial(self.catalog.upsert, stored_types),
                partial(self.save_registry, replay),
            ],
        )
