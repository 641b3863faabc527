"""Parse cells as numbers using the convention inferred for their column."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    when,
)

from peneira.functions import numbers
from peneira.functions.fields import Fields, ColumnAccessor, derive_columns
from peneira.functions.numbers import Shape
from peneira.functions.text import strip
from peneira.operators import findings, measures
from peneira.operators.cells import filter_non_blank_cells
from peneira.options import DEFAULT_THRESHOLDS, Thresholds

# Requires `raw`.
CLASSIFYING_FIELDS: Fields = {
    "value": lambda cell: strip(cell.raw),
    "core": lambda cell: numbers.core(cell.value),
    "is_negative": lambda cell: coalesce(numbers.is_negative(cell.value), lit(False)),
    "shape": lambda cell: numbers.classify_value_shape(cell.core),
}


def _number_text(cell: ColumnAccessor) -> Column:
    return numbers.apply_sign(cell.magnitude, cell.is_negative)


def _parse_state(cell: ColumnAccessor) -> Column:
    return (
        when(cell.magnitude.isNotNull(), "NORMALIZED")
        .when(cell.shape == Shape.EMPTY, "EMPTY")
        .when(cell.shape == Shape.SINGLE_DOT_3DIGITS, "AMBIGUOUS")
        .otherwise("INVALID")
    )


# Derives the exact `number_text`, or null. Requires `value` and `convention`.
PARSING_FIELDS: Fields = numbers.MAGNITUDE_FIELDS | {"number_text": _number_text}

# Derives `number_text` and a `parse_state` that explains a null result. Requires `raw` and `convention`.
PARSE_STATE_FIELDS: Fields = CLASSIFYING_FIELDS | {
    "magnitude": lambda cell: numbers.magnitude(cell.core, cell.shape, cell.convention),
    "number_text": _number_text,
    "parse_state": _parse_state,
}


def find_convention_overrides(
    cells: DataFrame,
    file_key: Sequence[str],
    column_key: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return a per-file `conventions` map of the non-BR columns that contain ambiguous values such as ``4.250``.

    Only these values depend on the column's convention, so most files need no entry and the result stays small.
    """
    cells_with_separator = filter_non_blank_cells(
        cells.where(col("raw").contains(",") | col("raw").contains("."))
    )
    metrics = measures.aggregate_metrics(
        cells_with_separator, [*file_key, column_key], measures.SHAPES
    )
    return (
        derive_columns(metrics, findings.convention_fields(thresholds))
        .where((col("n_ambiguous") > 0) & (col("convention") != "BR"))
        .groupBy(*file_key)
        .agg(
            map_from_entries(collect_list(struct(column_key, "convention"))).alias(
                "conventions"
            )
        )
    )


def lookup_convention(column: Column) -> Column:
    """Look up a column's number convention in the row's per-file `conventions` map, defaulting to BR."""
    return coalesce(try_element_at("conventions", column), lit("BR"))
