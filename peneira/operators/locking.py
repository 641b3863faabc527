"""Reconcile inferred types with per-table type locks and the shared type registry.

A *lock* permanently fixes the type of a column in one table. The *registry* stores one type per column
name, wide enough for every table, and is the starting point for a column that has no lock yet.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    asc_nulls_first,
    coalesce,
    col,
    collect_list,
    count,
    first,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    localtimestamp,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from peneira.functions import types
from peneira.functions.fields import (
    STEP_COLUMN,
    Fields,
    ColumnAccessor,
    as_column,
    derive_columns,
    add_codegen_barrier,
)
from peneira.workspace import materialize

LOCK_KEY = ["target_table", "col_name"]


def _stored_type(_: ColumnAccessor) -> Column:
    return types.stored_type()


def lock_types(locks: DataFrame, *extra_columns: str) -> DataFrame:
    return locks.select(
        *LOCK_KEY, as_column(_stored_type).alias("lock"), *extra_columns
    )


def registry_types(registry: DataFrame) -> DataFrame:
    return registry.select("col_name", as_column(_stored_type).alias("registered"))


def _widened_type(
    old_type_name: Column, new_type: Column, common_type: Column
) -> Column:
    return when(types.is_taken_as_is(old_type_name, new_type), new_type).otherwise(
        common_type
    )


_WIDENING_FIELDS: Fields = {
    "extent": lambda row: types.pair_type_bounds(row.registered, row.offered),
    "widened": lambda row: _widened_type(
        row.registered.type_name, row.offered, types.narrowest_common_type(row.extent)
    ),
}


def widen_by_registry(
    columns: DataFrame, type_column: str, registry: DataFrame
) -> DataFrame:
    """Add `registered`, the registry type for `col_name`, and `widened`, which also covers `type_column`."""
    joined_df = columns.withColumn("offered", col(type_column)).join(
        registry_types(registry), "col_name", "left"
    )
    return derive_columns(add_codegen_barrier(joined_df), _WIDENING_FIELDS).drop(
        "offered", "extent", STEP_COLUMN
    )


def widest_types(
    df: DataFrame, keys: list[str], type_column: str, *extra_aggs: Column
) -> DataFrame:
    """Compute `widest`, the narrowest common type of `type_column` in each group, regardless of row order."""
    column = col(type_column)
    bounds = types.extent(lambda measure: F.max(measure(column)), lit(None))
    grouped_df = df.groupBy(*keys).agg(bounds.alias("extent"), *extra_aggs)
    return grouped_df.withColumn(
        "widest", types.narrowest_common_type(col("extent"))
    ).drop("extent")


def resolve_types(
    columns: DataFrame, locks: DataFrame, registry: DataFrame
) -> DataFrame:
    """Add each inferred column's load type as `loaded`, along with its `type_source`.

    Each sheet is resolved against the stored locks and registry only, independently of other sheets.
    """
    resolved_df = widen_by_registry(
        columns.join(lock_types(locks), LOCK_KEY, "left"), "inferred", registry
    )
    type_source = (
        when(isnotnull("lock"), "lock")
        .when(isnotnull("registered"), "registry")
        .otherwise("file")
    )
    return resolved_df.withColumns(
        {"loaded": coalesce("lock", "widened"), "type_source": type_source}
    ).drop("lock", "widened")


def load_order() -> Column:
    """Return the sort key that determines the order in which sheets are applied."""
    return struct("modified_at", "file_path", "sheet_id")


def _load_order_window() -> WindowSpec:
    return Window.partitionBy("col_name").orderBy(asc_nulls_first("first_turn"))


def _running_extent(step: ColumnAccessor) -> Column:
    cumulative_window = _load_order_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    identifier_kind = first(step.offered.identifier_kind, ignorenulls=True).over(
        cumulative_window
    )
    return types.extent(
        lambda measure: F.max(measure(step.offered)).over(cumulative_window),
        identifier_kind,
    )


_REPLAY_FIELDS: Fields = {
    "offered": lambda step: coalesce(step.registered, step.lock, step.inferred),
    "sets_lock": lambda step: step.lock.isNull(),
    "extent": _running_extent,
    "shared": lambda step: types.narrowest_common_type(step.extent),
    "earlier_name": lambda step: lag(step.shared.type_name).over(_load_order_window()),
    "lock": lambda step: coalesce(
        step.lock, _widened_type(step.earlier_name, step.inferred, step.shared)
    ),
    "first_entry": lambda step: _widened_type(
        step.earlier_name, step.lock, step.shared
    ),
    "initial": lambda step: first(step.registered).over(_load_order_window()),
    "next_turn": lambda step: lead(step.first_turn).over(_load_order_window()),
}


@dataclass(frozen=True)
class Replay:
    """The result of applying sheets sequentially, oldest first; see `replay_in_order`.

    Attributes:
        columns: The columns of all replayed sheets.
        earlier_locks: The lock table before the replay.
        earlier_registry: The registry before the replay.
        steps: One row per table and column, with its `lock`, whether this replay created it (`sets_lock`),
            the load order of its first and last sheet, `n_sheets`, and the registry entry after its first sheet.
    """

    columns: DataFrame
    earlier_locks: DataFrame
    earlier_registry: DataFrame
    steps: DataFrame

    def locks(self) -> DataFrame:
        """Return each replayed column's `lock`. `slot` numbers a table's columns in order of appearance."""
        ordinal = (
            row_number().over(
                Window.partitionBy("target_table").orderBy("first_turn", "pos")
            )
            - 1
        )
        return self.steps.select(*LOCK_KEY, "lock", ordinal.alias("slot"))

    def new_locks(self) -> DataFrame:
        """Return new rows for the lock table, with the sheet that created each lock in `locked_by`."""
        locking_steps = self.steps.where("sets_lock")
        return locking_steps.select(
            *LOCK_KEY, "lock.*", col("first_turn.sheet_id").alias("locked_by")
        )

    def registry_entries(self) -> DataFrame:
        """Return a registry row for each replayed column name, with its sheet count in `n_sheets`."""
        latest_by_name = self.steps.groupBy("col_name").agg(
            max_by("shared", "first_turn").alias("shared"),
            max_by(
                struct("target_table", "n_sheets", "lock", "first_entry"), "last_turn"
            ).alias("last"),
            F.sum("n_sheets").alias("n_sheets"),
        )
        last, shared = col("last"), col("shared")
        entry = when(last.n_sheets == 1, last.first_entry).otherwise(
            _widened_type(shared.type_name, last.lock, shared)
        )
        return latest_by_name.withColumn("entry", entry).select(
            "col_name",
            "entry.*",
            last.target_table.alias("last_table"),
            localtimestamp().alias("updated_at"),
            "n_sheets",
        )

    def registry_changes(self) -> DataFrame:
        """Return one row per registry insert or update, with the `file_path` of the sheet that caused it."""
        entry = col("entry")
        before = col("before")
        shared = col("shared")
        first_sheet_entries = self.steps.selectExpr(
            *LOCK_KEY, "initial", "first_entry AS entry", "first_turn AS turn"
        )
        # A new entry copies the lock as is, even with nonstandard sizes. The column's next sheet normalizes them.
        unnormalized_steps = self.steps.where(
            types.to_ddl_type(col("first_entry")) != types.to_ddl_type(shared)
        )
        second_sheet_entries = (
            self.columns.where("n_values > 0")
            .join(unnormalized_steps, LOCK_KEY)
            .where(
                (load_order() > col("first_turn"))
                & coalesce(load_order() < col("next_turn"), lit(True))
            )
            .groupBy(*LOCK_KEY, "initial", shared.alias("entry"))
            .agg(F.min(load_order()).alias("turn"))
        )
        previous_entry = coalesce(
            lag(entry).over(Window.partitionBy("col_name").orderBy("turn")), "initial"
        )
        change_kind = (
            when(before.isNull(), "add")
            .when(before.type_name != entry.type_name, "retype")
            .otherwise("widen")
        )
        entries = first_sheet_entries.unionByName(second_sheet_entries).withColumn(
            "before", previous_entry
        )
        return entries.select(
            *LOCK_KEY,
            change_kind.alias("change_kind"),
            types.to_ddl_type(before).alias("old_type"),
            types.to_ddl_type(entry).alias("new_type"),
            types.is_regression(before, entry).alias("is_regression"),
            "turn.file_path",
        ).where("old_type IS DISTINCT FROM new_type")

    def without_tables(self, table_names: Collection[str]) -> "Replay":
        """Rerun the replay without the given tables, reusing the locks assigned by this replay."""
        remaining_columns = self.columns.where(~col("target_table").isin(*table_names))
        return replay_in_order(
            remaining_columns,
            infer_nothing,
            self.steps.select(*LOCK_KEY, "lock.*"),
            self.earlier_registry,
        )

    def decision_log(self) -> DataFrame:
        """Return each replayed sheet column's lock and its registry type immediately after that sheet."""
        widenings = (
            self.steps.groupBy("col_name", "shared")
            .agg(F.min("first_turn").alias("since"))
            .groupBy("col_name")
            .agg(
                collect_list(
                    struct("since", types.to_ddl_type(col("shared")).alias("ddl"))
                ).alias("widenings")
            )
        )
        history = self.steps.join(widenings, "col_name").select(
            *LOCK_KEY,
            "first_turn",
            "sets_lock",
            "widenings",
            types.to_ddl_type(col("lock")).alias("loaded_type"),
            types.to_ddl_type(col("first_entry")).alias("first_ddl"),
        )
        is_first_sheet = col("sheet_id") == col("first_turn.sheet_id")
        latest_widening = array_max(
            F.filter("widenings", lambda widening: widening.since <= load_order())
        )
        return (
            self.columns.where("n_values > 0")
            .join(history, LOCK_KEY)
            .select(
                "sheet_id",
                "col_name",
                "target_table",
                "loaded_type",
                when(is_first_sheet, col("first_ddl"))
                .otherwise(latest_widening.ddl)
                .alias("registry_type"),
                (is_first_sheet & col("sets_lock")).alias("set_lock"),
            )
        )


def infer_nothing(columns: DataFrame) -> DataFrame:
    """Return an empty inference result, for replays in which every column is already locked."""
    return columns.limit(0).select(
        *LOCK_KEY, types.type_struct("TEXT").alias("inferred")
    )


def replay_in_order(
    columns: DataFrame,
    infer_types: Callable[[DataFrame], DataFrame],
    locks: DataFrame,
    registry: DataFrame,
) -> Replay:
    """Assign type locks as if the sheets were loaded sequentially, by modification time and then path.

    A table's first sheet containing a column locks it to the registry type widened by the inferred
    type, and every sheet widens the registry entry by its table's lock. Widening only takes maxima,
    so a table's later sheets add nothing and no sequential processing is needed. Sheets are reduced
    to one step per table and column, and the registry is a running maximum over each column name's
    steps. Window partition size therefore depends on the number of tables, not the number of files.

    For the same reason, few types need to be inferred. `infer_types` receives only the columns that
    create a lock and returns their `inferred` type by table and column.
    """
    first_occurrences = (
        columns.where("n_values > 0")
        .groupBy(*LOCK_KEY)
        .agg(
            F.min(load_order()).alias("first_turn"),
            F.max(load_order()).alias("last_turn"),
            min_by(struct(*columns.columns), load_order()).alias("first"),
            count("*").alias("n_sheets"),
        )
        .join(lock_types(locks), LOCK_KEY, "left")
    )
    first_occurrences = materialize(first_occurrences, "first-columns")
    candidates = first_occurrences.join(
        infer_types(first_occurrences.where(isnull("lock")).select("first.*")),
        LOCK_KEY,
        "left",
    )
    steps = derive_columns(
        candidates.unionByName(registry_types(registry), allowMissingColumns=True),
        _REPLAY_FIELDS,
    )
    output_columns = [
        "first_turn",
        "first.pos",
        "last_turn",
        "n_sheets",
        "sets_lock",
        "lock",
        "shared",
        "first_entry",
    ]
    steps = steps.where(isnotnull("first_turn")).select(
        *LOCK_KEY, *output_columns, "initial", "next_turn"
    )
    return Replay(columns, locks, registry, materialize(steps, "replay"))
