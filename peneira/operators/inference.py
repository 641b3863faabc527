"""Infer each column's type from its values."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, col, collect_list, lit, struct, when

from peneira.functions.fields import (
    Fields,
    ColumnAccessor,
    derive_columns,
    add_codegen_barrier,
)
from peneira.functions.types import DEFAULT_VARCHAR_LENGTH, type_struct
from peneira.operators import findings, measures
from peneira.operators.cells import filter_non_blank_cells, unpivot_table
from peneira.operators.measures import TYPE_EVIDENCE
from peneira.operators.scaling import join_file_metadata
from peneira.options import DEFAULT_THRESHOLDS, Thresholds
from peneira.workspace import materialize

# Takes a subset of the per-column metric rows and returns the non-blank cells of only those columns.
CellProvider = Callable[[DataFrame], DataFrame]


def _decision_struct(
    column_type: Column, confidence: Column | float, reason: str
) -> Column:
    return struct(
        column_type.alias("type"),
        lit(confidence).alias("confidence"),
        lit(reason).alias("reason"),
    )


def _first_matching_type(column: ColumnAccessor) -> Column:
    identifier = column.identifier
    identifier_type = type_struct(
        "VARCHAR",
        varchar_len=when(identifier.identifier_kind == "EAN", column.max_len).otherwise(
            identifier.n_digits
        ),
        is_identifier=True,
        identifier_kind=identifier.identifier_kind,
    )
    text_type = type_struct("TEXT")
    return (
        when(column.n_values == 0, _decision_struct(text_type, 0.0, "no values"))
        .when(
            identifier.isNotNull(),
            _decision_struct(
                identifier_type, identifier.valid_rate, "check digits hold"
            ),
        )
        .when(
            column.boolean_evidence.isNotNull(),
            _decision_struct(
                type_struct("BOOLEAN"), column.boolean_confidence, "yes/no values"
            ),
        )
        .when(
            column.is_numeric & column.convention.isin("BR", "ISO"),
            _decision_struct(column.number_type, column.number_confidence, "numbers"),
        )
        .when(
            column.is_numeric,
            _decision_struct(
                text_type, 0.3, "numbers whose dots have no single meaning"
            ),
        )
        .when(
            column.date_type.isNotNull(),
            _decision_struct(
                type_struct(column.date_type), 0.85, "dates of one format"
            ),
        )
        .when(
            column.max_len <= DEFAULT_VARCHAR_LENGTH,
            _decision_struct(
                type_struct("VARCHAR", varchar_len=DEFAULT_VARCHAR_LENGTH),
                0.5,
                "short text",
            ),
        )
        .otherwise(_decision_struct(text_type, 0.5, "long text"))
    )


def _apply_code_override(column: ColumnAccessor) -> Column:
    code_decision = _decision_struct(
        type_struct("TEXT", is_identifier=True), 0.6, "codes with leading zeros"
    )
    return when(column.code_evidence.isNotNull(), code_decision).otherwise(
        column.decision
    )


_PROVISIONAL_FIELDS: Fields = {
    "decision": _first_matching_type,
    "is_integer": lambda column: column.is_integer
    & (column.decision.type == column.number_type),
    "may_be_code": lambda column: column.may_be_code & column.is_integer,
}
_FINAL_FIELDS: Fields = {
    "decision": _apply_code_override,
    "inferred": lambda column: column.decision.type,
    "confidence": lambda column: column.decision.confidence,
    "reason": lambda column: column.decision.reason,
}
CODE_INPUTS = ("is_integer", "may_be_code", "has_padded_figure")


def _infer_provisional_types(metrics: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Add a provisional type `decision`, which code detection may later override."""
    numeric_findings = derive_columns(
        add_codegen_barrier(metrics), findings.number_fields(thresholds)
    )
    other_fields = (
        findings.date_type_fields(thresholds),
        findings.IDENTIFIER_FIELDS,
        findings.BOOLEAN_FIELDS,
    )
    return derive_columns(
        add_codegen_barrier(numeric_findings), *other_fields, _PROVISIONAL_FIELDS
    )


def with_code_evidence(
    columns: DataFrame, keys: Sequence[str], cell_provider: CellProvider
) -> DataFrame:
    """Add `code_evidence` to columns that already have their `number_fields`.

    The distinct count is the only metric that cannot be merged from per-task aggregates. It is
    computed in a second pass, for the few columns whose other metrics are inconclusive.
    """
    columns = materialize(columns, "findings")
    code_metrics = measures.aggregate_metrics_with_distinct(
        cell_provider(columns.where("may_be_code")), keys, measures.CORES
    )
    return derive_columns(
        columns.join(code_metrics, list(keys), "left"), findings.CODE_FIELDS
    )


def infer_types(
    metrics: DataFrame,
    keys: Sequence[str],
    cell_provider: CellProvider,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Replace the `TYPE_EVIDENCE` metrics of each named column with its inferred type.

    Types are tried in order: identifier, boolean, code, number, date, text. The result contains the
    `inferred` type with its `confidence` and `reason`, `n_values`, and the `convention` and
    `date_format` used to parse the column's cells.
    """
    output_columns = [
        name for name in metrics.columns if name not in TYPE_EVIDENCE.tallies
    ]
    output_columns += ["n_values", "convention", "date_format"]
    provisional_df = _infer_provisional_types(metrics, thresholds).select(
        *output_columns, "decision", *CODE_INPUTS
    )
    final_df = derive_columns(
        with_code_evidence(provisional_df, keys, cell_provider), _FINAL_FIELDS
    )
    return final_df.select(*output_columns, "inferred", "confidence", "reason")


def infer_types_single_pass(
    cells: DataFrame, keys: Sequence[str], thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compute each column's `inferred` type in a single pass.

    This shuffles all distinct values, so it is best for small subsets. `keys` must include `col_name`.
    """
    metrics = measures.aggregate_metrics_with_distinct(
        cells, keys, TYPE_EVIDENCE | measures.CORES
    )
    return derive_columns(
        _infer_provisional_types(metrics, thresholds),
        findings.CODE_FIELDS,
        _FINAL_FIELDS,
    ).select(*keys, "inferred")


def infer_table_types(
    table: DataFrame,
    columns: Sequence[str],
    file_key: Sequence[str],
    row_id: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Run `infer_types` per file on the text columns of a wide table. Blank columns are omitted."""
    group_keys = [*file_key, "col_name"]

    def get_cells(selected_columns: DataFrame) -> DataFrame:
        columns_by_file = selected_columns.groupBy(*file_key).agg(
            collect_list("col_name").alias("wanted")
        )
        cells = unpivot_table(
            join_file_metadata(table, columns_by_file, file_key, row_id),
            [*file_key, "wanted"],
            columns,
        )
        return filter_non_blank_cells(
            cells.where(array_contains("wanted", col("col_name")))
        )

    metrics = measures.aggregate_metrics(
        filter_non_blank_cells(unpivot_table(table, file_key, columns)),
        group_keys,
        TYPE_EVIDENCE,
    )
    return infer_types(metrics, group_keys, get_cells, thresholds)
