"""Target tables with locked column types and row-level lineage."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, get, lit, posexplode, split
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StructField,
    StructType,
)

from peneira.functions.conversion import to_canonical_text
from peneira.functions.types import INTEGER_DIGITS, ColumnType
from peneira.operators.corrections import (
    EXACT_NUMBER_METADATA,
    apply_corrections,
    assess_corrections,
    is_text_column,
)
from peneira.operators.lineage import LINEAGE_COLUMNS
from peneira.options import DEFAULT_THRESHOLDS, Thresholds
from peneira.sinks.stored_table import StoredTable

ORIGIN_COLUMNS = ("file_path", "row_no", *LINEAGE_COLUMNS)
# Suffix for data columns whose names collide with an origin column. Cleaned headers never contain it.
_COLLISION_MARKER = "#"
_INTEGER_NAMES = {
    ShortType(): "SMALLINT",
    IntegerType(): "INTEGER",
    LongType(): "BIGINT",
}


class LossyChangeError(ValueError):
    """Raised when a corrected type lock would lose or alter stored values."""


def stored_name(col_name: str) -> str:
    return col_name + _COLLISION_MARKER if col_name in ORIGIN_COLUMNS else col_name


def typed_column(index: int, col_name: str, column_type: ColumnType) -> str:
    """Build the SQL expression that casts one element of `typed_values` to its target table column."""
    return f"CAST(get(typed_values, {index}) AS {column_type.spark_type}) AS `{stored_name(col_name)}`"


def _exact_text_columns(schema: Mapping[str, ColumnType]) -> list[str]:
    numeric_names = (
        name
        for name, dtype in schema.items()
        if dtype.type_name == "NUMERIC" and dtype.spark_type == "string"
    )
    return list(map(stored_name, numeric_names))


def mark_exact_numbers(df: DataFrame, schema: Mapping[str, ColumnType]) -> DataFrame:
    """Tag numeric string columns with metadata so that later type corrections do not treat them as raw text."""
    for name in _exact_text_columns(schema):
        df = df.withMetadata(name, EXACT_NUMBER_METADATA)
    return df


def spark_schema(schema: Mapping[str, ColumnType]) -> StructType:
    columns = StructType.fromDDL(
        ", ".join(
            f"`{stored_name(name)}` {dtype.spark_type}"
            for name, dtype in schema.items()
        )
    )
    for name in _exact_text_columns(schema):
        columns[name].metadata = EXACT_NUMBER_METADATA
    return columns


def _needs_type_change(stored: StructField, locked: StructField) -> bool:
    """Return whether a column needs migrating. A decimal that already covers the locked decimal type does not."""
    old, new = stored.dataType, locked.dataType
    if isinstance(old, DecimalType) and isinstance(new, DecimalType):
        return (
            new.scale > old.scale
            or new.precision - new.scale > old.precision - old.scale
        )
    return old != new or is_text_column(stored) != is_text_column(locked)


def _is_lossless_widening(old: DataType, new: DataType) -> bool:
    """Return whether `new` can represent every number of type `old`, so stored values need no validation."""
    if isinstance(old, DecimalType):
        digits = max(old.precision - old.scale, 1)
        scale = old.scale
    elif old in _INTEGER_NAMES:
        digits = INTEGER_DIGITS[_INTEGER_NAMES[old]]
        scale = 0
    else:
        return False
    if isinstance(new, DecimalType):
        return new.scale >= scale and new.precision - new.scale >= digits
    return (
        old in _INTEGER_NAMES
        and new in _INTEGER_NAMES
        and INTEGER_DIGITS[_INTEGER_NAMES[new]] >= digits
    )


def validate_lossless_corrections(
    df: DataFrame,
    corrections: Mapping[str, ColumnType],
    file_key: Sequence[str] = ("file_path",),
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> None:
    """Raise `LossyChangeError` if the corrected types would lose or alter any value in `df`."""
    if (
        lossy_columns := assess_corrections(df, corrections, file_key, thresholds)
        .where("NOT is_safe")
        .collect()
    ):
        counts = {
            column.col_name: column.n_lost + column.n_altered
            for column in lossy_columns
        }
        raise LossyChangeError(
            f"the corrected locks would lose or alter stored values: {counts}"
        )


def migrate_to_locked_types(
    table: StoredTable,
    schema: Mapping[str, ColumnType],
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> list[str]:
    """Migrate the stored columns whose type lock has been corrected, and return their names.

    The table is rewritten atomically, and only if a column requires it. If any stored value would fail to
    convert, be rounded or lose its time component, nothing changes and `LossyChangeError` is raised.
    """
    stored_schema = table.schema
    if not stored_schema.names:
        return []
    locked_fields = (
        column for column in spark_schema(schema) if column.name in stored_schema.names
    )
    changed = {
        column.name: column
        for column in locked_fields
        if _needs_type_change(stored_schema[column.name], column)
    }
    target_schema = StructType(
        [changed.get(column.name, column) for column in stored_schema]
    )
    if changed and not table.n_folders:
        table.declare(target_schema)
    elif changed:
        to_validate = {
            name
            for name, new in changed.items()
            if not _is_lossless_widening(stored_schema[name].dataType, new.dataType)
        }
        df = table.read()
        if corrections := {
            stored_name(name): dtype
            for name, dtype in schema.items()
            if stored_name(name) in to_validate
        }:
            validate_lossless_corrections(df, corrections, table.key, thresholds)
            df = apply_corrections(df, corrections, table.key, thresholds)
        casts = (
            df[c.name].cast(c.dataType).alias(c.name, metadata=c.metadata)
            for c in target_schema
        )
        table.overwrite(df.select(*casts))
    return list(changed)


def stored_values(df: DataFrame) -> DataFrame:
    """Unpivot a target table into `file_path`, `row_no`, `col_name` and `typed_value` (as text)."""
    columns = [column for column in df.schema if column.name not in ORIGIN_COLUMNS]
    names = split(
        lit(
            " ".join(column.name.removesuffix(_COLLISION_MARKER) for column in columns)
        ),
        " ",
    )
    text_values = array(
        *(to_canonical_text(df[column.name], column.dataType) for column in columns)
    )
    cells = df.select(
        "file_path", "row_no", posexplode(text_values).alias("pos", "typed_value")
    )
    return cells.where("typed_value != ''").select(
        "file_path", "row_no", get(names, "pos").alias("col_name"), "typed_value"
    )
