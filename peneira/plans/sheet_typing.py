"""Convert raw text sheets to typed values and audit the results."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, isnotnull, lit

from peneira.functions.conversion import FILE_RULES, can_fail, is_lossy_type
from peneira.functions.fields import derive_columns
from peneira.functions.types import NUMBER_TYPES, ColumnType
from peneira.operators import quality, structure
from peneira.operators.cells import explode_listed_cells, repartition_sheet_rows
from peneira.operators.conversion import column_rules, convert_cells, convert_rows
from peneira.operators.findings import parsing_rule_fields
from peneira.operators.inference import infer_types, infer_types_single_pass
from peneira.operators.locking import (
    LOCK_KEY,
    Replay,
    infer_nothing,
    lock_types,
    replay_in_order,
    resolve_types,
)
from peneira.operators.measures import PARSING_EVIDENCE, TYPE_EVIDENCE, VALUES, Measures
from peneira.operators.profiling import profile_columns
from peneira.operators.scaling import (
    filter_without_pushdown,
    prune_scan,
    repartition_small_input,
)
from peneira.operators.schemas import with_target_table
from peneira.options import DEFAULT_THRESHOLDS, Thresholds
from peneira.sinks.stored_table import empty_frame
from peneira.sinks.typed_tables import typed_column
from peneira.sinks.warehouse import LOCK_SCHEMA, REGISTRY_SCHEMA
from peneira.workspace import materialize

# Wide tables use columnar compression, so even a small input can contain many cells.
_MIN_TABLE_BYTES_PER_TASK = 128 << 10


@dataclass(frozen=True)
class SheetTyping:
    """Cleaning, type inference, type resolution and conversion for any number of sheets of any layout.

    Results are DataFrames, computed on demand. Type inference takes one pass over all cells and a
    second over the few candidate code columns; conversion takes a third. An invalid value is set
    to null and reported as an issue; it never causes its row or sheet to be dropped.

    Attributes:
        sheets: Sheet metadata with `sheet_id`, `file_path`, `modified_at` and the `headers` array.
        rows: Raw rows with `sheet_id`, `row_no` and the `cells` array.
        locks: Locked column types, keyed by `target_table` and `col_name`.
        registry: Column types shared across tables, keyed by `col_name`.
    """

    sheets: DataFrame
    rows: DataFrame
    locks: DataFrame | None = None
    registry: DataFrame | None = None
    thresholds: Thresholds = DEFAULT_THRESHOLDS

    @classmethod
    def of_table(
        cls, df: DataFrame, row_no_col: str, file_path: str = "table.csv", **kwargs
    ) -> "SheetTyping":
        """Create an instance from a wide DataFrame, treated as sheet 0 with its column names as headers.

        `row_no_col` names the row number column, and `file_path` determines which table's locks apply.
        """
        headers = [name for name in df.columns if name != row_no_col]
        positional_df = df.toDF(
            *(
                "row_no" if name == row_no_col else f"c{i}"
                for i, name in enumerate(df.columns)
            )
        )
        positional_df = repartition_small_input(
            positional_df, "row_no", task_bytes=_MIN_TABLE_BYTES_PER_TASK
        )
        cells = array(
            *(
                col(name).cast("string")
                for name in positional_df.columns
                if name != "row_no"
            )
        )
        sheet_id = lit(0).cast("bigint").alias("sheet_id")
        sheets = df.sparkSession.range(1, numPartitions=1).select(
            sheet_id,
            lit(file_path).alias("file_path"),
            lit(None).cast("timestamp_ntz").alias("modified_at"),
            lit(headers).cast("array<string>").alias("headers"),
        )
        rows = positional_df.select(
            sheet_id,
            col("row_no").cast("bigint"),
            cells.cast("array<string>").alias("cells"),
        )
        return cls(sheets, rows, **kwargs)

    def structure_report(self) -> DataFrame:
        return structure.structure_report(
            self.sheets,
            self.rows,
            structure.aggregate_cleaned_columns(self.sheets, self.rows),
        )

    def profiles(self) -> DataFrame:
        """Return the full profile of each cleaned column."""
        layouts = structure.build_sheet_layouts(
            structure.aggregate_cleaned_columns(self.sheets, self.rows), "col_name"
        )
        cells = explode_listed_cells(
            structure.filter_data_rows(repartition_sheet_rows(self.rows), layouts)
        )
        return profile_columns(cells, ["sheet_id", "col_name"], "row_no")

    def readings(self) -> DataFrame:
        """Return the parsing rules for converting cleaned columns to known types; much cheaper than `inferred`."""
        metrics = self._tallies(PARSING_EVIDENCE)
        metadata_columns = [
            name for name in metrics.columns if name not in PARSING_EVIDENCE.tallies
        ]
        count_columns = ("n_values", "n_br", "n_iso", "n_ambiguous")
        return derive_columns(metrics, parsing_rule_fields(self.thresholds)).select(
            *metadata_columns, *count_columns, *FILE_RULES
        )

    @cached_property
    def inferred(self) -> DataFrame:
        """One row per cleaned column of each non-empty sheet, with its type inferred from its values alone."""
        return infer_types(
            self._tallies(TYPE_EVIDENCE),
            ["sheet_id", "pos"],
            self._cells_of,
            self.thresholds,
        )

    def decisions(self) -> DataFrame:
        """Return `inferred` with each column's resolved type in `loaded`. Sheets are resolved independently."""
        return resolve_types(self.inferred, *self._stored_types())

    def replay(self, columns: DataFrame | None = None) -> Replay:
        """Compute the locks and registry that result from loading the sheets in chronological order.

        If `readings` is already materialized, pass it as `columns` to avoid a scan.
        """
        columns = (
            materialize(self._tallies(VALUES), "columns")
            if columns is None
            else columns
        )
        return replay_in_order(columns, self._infer_locks, *self._stored_types())

    def values(self) -> DataFrame:
        """Return one row per cleaned, non-blank cell, with its `typed_value` as a string or its `failure` reason."""
        return self._convert(self._loaded_types).select(
            "sheet_id", "row_no", "col_name", "type_name", "typed_value", "failure"
        )

    def typed_table(self, sheet_id: int = 0) -> DataFrame:
        """Return the cleaned rows of one sheet as a wide, typed DataFrame that includes `row_no`."""
        sheet_filter = col("sheet_id") == sheet_id
        resolved_types = materialize(
            self._loaded_types.where(sheet_filter).withColumn("slot", col("pos")),
            "decisions",
        )
        layouts = structure.build_sheet_layouts(
            resolved_types, "col_name", "slot", *column_rules("loaded")
        )
        rows = convert_rows(
            structure.filter_data_rows(
                repartition_sheet_rows(self.rows.where(sheet_filter)), layouts
            ),
            ["row_no"],
        )
        columns = sorted(resolved_types.select("slot", "col_name", "loaded").collect())
        return rows.selectExpr(
            "row_no",
            *(
                typed_column(slot, name, ColumnType(*col_type))
                for slot, name, col_type in columns
            ),
        )

    def issues(self) -> DataFrame:
        """Return each value that fails conversion, with its raw text and original row number."""
        return self._issues_of(self._loaded_types)

    @cached_property
    def column_verdicts(self) -> DataFrame:
        """The result of `decisions` with each column's failure count (`n_bad`) and quality `verdict`."""
        resolved_types = materialize(self.decisions(), "decisions")
        return quality.grade_columns(
            resolved_types, self._issues_of(resolved_types), self.thresholds
        )

    def sheet_verdicts(self) -> DataFrame:
        return quality.grade_sheets(
            self.sheets.select("sheet_id"), self.column_verdicts
        )

    def outgrown_locks(self) -> DataFrame:
        """Return the locked types that well-formed values overflow, with the sizes of those values."""
        is_sized_type = col("loaded.type_name").isin(*NUMBER_TYPES, "VARCHAR")
        return quality.summarize_type_overflows(
            self._convert_locked(is_sized_type, "target_table")
        )

    def failures_under_locks(self) -> DataFrame:
        """Return each cell that fails conversion to its locked type, with its numeric value, if any."""
        converted = self._convert_locked(
            can_fail(col("loaded")), "target_table", "file_path"
        )
        failed = filter_without_pushdown(converted, isnotnull("failure"))
        return failed.select(
            "file_path", "row_no", *LOCK_KEY, "failure", "value", "magnitude", "integer"
        )

    def silent_losses(self) -> DataFrame:
        """Return the columns where conversion succeeds but rounds values, drops the time of day or strips letters."""
        lossy_columns = filter_without_pushdown(
            self._loaded_types, is_lossy_type(col("loaded"))
        )
        return quality.silent_losses(self._convert(lossy_columns, "target_table"))

    @cached_property
    def _loaded_types(self) -> DataFrame:
        """Like `decisions` but without the inference results, so locked columns can skip code detection."""
        if self.locks is None and self.registry is None:
            return self.inferred.withColumnRenamed("inferred", "loaded")
        locks, registry = self._stored_types()

        def get_unlocked_cells(columns: DataFrame) -> DataFrame:
            return self._cells_of(columns.join(locks, LOCK_KEY, "left_anti"))

        inferred = infer_types(
            self._tallies(TYPE_EVIDENCE),
            ["sheet_id", "pos"],
            get_unlocked_cells,
            self.thresholds,
        )
        return resolve_types(inferred, locks, registry).drop(
            "inferred", "confidence", "reason"
        )

    def _convert_locked(self, lock_filter: Column, *sheet_fields: str) -> DataFrame:
        locks = lock_types(self._stored_types()[0]).withColumnRenamed("lock", "loaded")
        return self._convert(
            self.readings().join(locks.where(lock_filter), LOCK_KEY), *sheet_fields
        )

    def _tallies(self, measures: Measures) -> DataFrame:
        """Aggregate metrics per cleaned column, with its `target_table`, skipping sheets left empty by cleaning."""
        return structure.aggregate_cleaned_columns(
            with_target_table(self.sheets), self.rows, measures
        ).where("n_kept_rows > 0")

    def _convert(self, resolved_types: DataFrame, *sheet_fields: str) -> DataFrame:
        layouts = structure.build_sheet_layouts(
            resolved_types, "col_name", *column_rules("loaded"), of_sheet=sheet_fields
        )
        return convert_cells(
            structure.extract_data_values(repartition_sheet_rows(self.rows), layouts)
        )

    def _issues_of(self, resolved_types: DataFrame) -> DataFrame:
        columns_to_validate = filter_without_pushdown(
            resolved_types, can_fail(col("loaded"))
        )
        return filter_without_pushdown(
            self._convert(columns_to_validate), isnotnull("failure")
        ).select(
            "sheet_id",
            "row_no",
            "col_name",
            col("raw").alias("raw_value"),
            col("type_name").alias("expected_type"),
            "failure",
        )

    def _cells_of(self, columns: DataFrame) -> DataFrame:
        return structure.extract_data_values(
            prune_scan(self.rows, columns, "sheet_id"),
            structure.build_sheet_layouts(columns),
        )

    def _infer_locks(self, columns: DataFrame) -> DataFrame:
        if columns.isEmpty():
            return infer_nothing(columns)
        rows = prune_scan(self.rows, columns, "sheet_id")
        cells = structure.extract_data_values(
            rows, structure.build_sheet_layouts(columns, *LOCK_KEY)
        )
        return infer_types_single_pass(cells, LOCK_KEY, self.thresholds)

    def _stored_types(self) -> tuple[DataFrame, DataFrame]:
        spark = self.sheets.sparkSession
        locks = empty_frame(spark, LOCK_SCHEMA) if self.locks is None else self.locks
        registry = (
            empty_frame(spark, REGISTRY_SCHEMA)
            if self.registry is None
            else self.registry
        )
        return locks, registry
