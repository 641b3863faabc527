"""The loader's nine column types: how they are stored, widened and rendered as DDL.

In a DataFrame, a type is a struct of `TYPE_COLUMNS`. `ColumnType` is the Python equivalent, for
schemas that are known before a query plan is built.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    element_at,
    format_string,
    greatest,
    lit,
    nullif,
    regexp_extract,
    struct,
    when,
)

from peneira.functions.text import first_match

# The bit width of each integer type and the number of digits in its maximum value.
INTEGER_BITS = {"SMALLINT": 16, "INTEGER": 32, "BIGINT": 64}
INTEGER_DIGITS = {"SMALLINT": 5, "INTEGER": 10, "BIGINT": 19}
INTEGER_TYPES = tuple(INTEGER_BITS)
NUMBER_TYPES = (*INTEGER_TYPES, "NUMERIC")
TEMPORAL_TYPES = ("DATE", "TIMESTAMP")
TEXT_TYPES = ("VARCHAR", "TEXT")

# Each family is ordered from narrowest to widest. Types from different families widen to TEXT.
TYPE_FAMILIES = (("BOOLEAN",), NUMBER_TYPES, TEMPORAL_TYPES, ("VARCHAR",), ("TEXT",))
TYPE_NAMES = tuple(name for family in TYPE_FAMILIES for name in family)

DEFAULT_VARCHAR_LENGTH = 255
MAX_DECIMAL_PRECISION = 38

TYPE_COLUMNS = {
    "type_name": "string",
    "num_precision": "int",
    "num_scale": "int",
    "varchar_len": "int",
    "is_identifier": "boolean",
    "identifier_kind": "string",
}
TYPE_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in TYPE_COLUMNS.items()
)

_UNSIZED_SPARK_TYPES = {
    "BOOLEAN": "boolean",
    "SMALLINT": "smallint",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}
# Prefix patterns for type names in a database catalog. Unrecognised names map to TEXT.
_CATALOG_TYPE_PATTERNS = {
    "BOOLEAN": "BOOL",
    "SMALLINT": "SMALLINT",
    "INTEGER": r"INTEGER|INT4|INT\z",
    "BIGINT": "BIGINT",
    "NUMERIC": "NUMERIC|DECIMAL",
    "DATE": "DATE",
    "TIMESTAMP": "TIMESTAMP",
    "VARCHAR": "VARCHAR|CHARACTER VARYING",
}


@dataclass(frozen=True)
class ColumnType:
    type_name: str
    num_precision: int | None = None
    num_scale: int | None = None
    varchar_len: int | None = None
    is_identifier: bool = False
    identifier_kind: str | None = None

    def __post_init__(self) -> None:
        if self.type_name not in TYPE_NAMES:
            raise ValueError(
                f"unknown type {self.type_name!r}; expected one of {TYPE_NAMES}"
            )

    @property
    def spark_type(self) -> str:
        """The Spark type used to store a column of this type; see the function `spark_type`."""
        precision = self.num_precision or 0
        scale = self.num_scale or 0
        fits_decimal = (
            1 <= precision <= MAX_DECIMAL_PRECISION and 0 <= scale <= precision
        )
        if self.type_name == "NUMERIC" and fits_decimal:
            return f"decimal({precision},{scale})"
        return _UNSIZED_SPARK_TYPES.get(self.type_name, "string")


def type_struct(
    type_name: Column | str, **attributes: Column | int | bool | str | None
) -> Column:
    """Build a type struct from a name, sizes and identifier attributes; omitted fields are null or false."""
    field_values = {"type_name": type_name, "is_identifier": False} | attributes
    return struct(*(lit(field_values.get(name)) for name in TYPE_COLUMNS)).cast(
        f"struct<{TYPE_SCHEMA}>"
    )


def stored_type() -> Column:
    """Read the type from a lock or registry row. Parsing is lenient because these are edited by hand."""
    name = col("type_name")
    sanitised_fields = {
        "type_name": when(name.isin(*TYPE_NAMES), name).otherwise("TEXT"),
        "is_identifier": coalesce("is_identifier", lit(False)),
    }
    return type_struct(
        **{column: col(column) for column in TYPE_COLUMNS} | sanitised_fields
    )


def size_or_zero(size: Column) -> Column:
    return coalesce(size, lit(0))


def _type_rank(column_type: Column) -> Column:
    return array_position(lit(list(TYPE_NAMES)), column_type.type_name).cast("int")


def _integer_digits(column_type: Column) -> Column:
    name = column_type.type_name
    numeric_digits = size_or_zero(column_type.num_precision) - size_or_zero(
        column_type.num_scale
    )
    integer_cases = first_match(
        (name == integer_type, digits)
        for integer_type, digits in INTEGER_DIGITS.items()
    )
    return integer_cases.when(name == "NUMERIC", greatest(numeric_digits, lit(0)))


def _scale(column_type: Column) -> Column:
    return when(column_type.type_name == "NUMERIC", size_or_zero(column_type.num_scale))


def extent(
    max_of: Callable[[Callable[[Column], Column]], Column], identifier_kind: Column
) -> Column:
    """Compute the bounds needed to widen a set of types to a common type.

    All bounds are computed as maxima, so this works across two columns, a group or a running window.
    `max_of` takes a per-type metric and returns its maximum over the set; `identifier_kind` applies
    if the resulting type is VARCHAR.
    """
    return struct(
        (-max_of(lambda column_type: -_type_rank(column_type))).alias("lowest"),
        max_of(_type_rank).alias("highest"),
        max_of(_integer_digits).alias("integer_digits"),
        max_of(_scale).alias("scale"),
        max_of(lambda column_type: size_or_zero(column_type.varchar_len)).alias(
            "length"
        ),
        max_of(lambda column_type: column_type.is_identifier).alias("is_identifier"),
        identifier_kind.alias("kind"),
    )


def narrowest_common_type(bounds: Column) -> Column:
    """Return the narrowest type that covers the bounds from `extent`, or null for an empty set of types."""
    family_ids = lit(
        [index for index, family in enumerate(TYPE_FAMILIES) for _ in family]
    )
    widest = element_at(lit(list(TYPE_NAMES)), bounds.highest)
    numeric = type_struct(
        widest,
        num_precision=bounds.integer_digits + bounds.scale,
        num_scale=bounds.scale,
    )
    varchar = type_struct(
        widest,
        varchar_len=bounds.length,
        is_identifier=bounds.is_identifier,
        identifier_kind=bounds.kind,
    )
    has_mixed_families = element_at(family_ids, bounds.lowest) != element_at(
        family_ids, bounds.highest
    )
    return (
        when(has_mixed_families, type_struct("TEXT"))
        .when(widest == "NUMERIC", numeric)
        .when(widest == "VARCHAR", varchar)
        .when(widest.isNotNull(), type_struct(widest))
    )


def pair_type_bounds(old_type: Column, new_type: Column) -> Column:
    identifier_kind = coalesce(old_type.identifier_kind, new_type.identifier_kind)
    return extent(
        lambda metric: greatest(metric(old_type), metric(new_type)), identifier_kind
    )


def is_taken_as_is(old_name: Column, new_type: Column) -> Column:
    """Return whether widening just copies `new_type`: the old type is missing or is the same unsized type."""
    return old_name.isNull() | (
        (old_name == new_type.type_name) & ~old_name.isin("NUMERIC", "VARCHAR")
    )


def to_ddl_type(column_type: Column) -> Column:
    """Render the type as SQL DDL, such as ``NUMERIC(9,2)``."""
    name = column_type.type_name
    precision = column_type.num_precision
    length = column_type.varchar_len
    varchar = format_string(
        "VARCHAR(%d)", when(length != 0, length).otherwise(DEFAULT_VARCHAR_LENGTH)
    )
    numeric = format_string(
        "NUMERIC(%d,%d)", precision, size_or_zero(column_type.num_scale)
    )
    return (
        when(name == "VARCHAR", varchar)
        .when((name == "NUMERIC") & (precision != 0), numeric)
        .otherwise(name)
    )


def spark_type(column_type: Column) -> Column:
    """Return a column's Spark type. A NUMERIC that does not fit a decimal is stored losslessly as a string."""
    name = column_type.type_name
    precision = column_type.num_precision
    scale = size_or_zero(column_type.num_scale)
    fits_decimal = precision.between(1, MAX_DECIMAL_PRECISION) & scale.between(
        0, precision
    )
    return (
        first_match(
            (name == loader_name, spark_name)
            for loader_name, spark_name in _UNSIZED_SPARK_TYPES.items()
        )
        .when(
            (name == "NUMERIC") & fits_decimal,
            format_string("decimal(%d,%d)", precision, scale),
        )
        .otherwise("string")
    )


def parse_catalog_type(text: Column) -> Column:
    """The type that a catalog text such as ``character varying(80)`` names."""
    cases = (
        (text.rlike(f"(?i)^(?:{pattern})"), name)
        for name, pattern in _CATALOG_TYPE_PATTERNS.items()
    )
    name = first_match(cases).otherwise("TEXT")
    size_pattern = r"^[^(]*\( *(\d{1,9}) *(?:, *(\d{1,9}) *)?\)"
    size, scale = (
        nullif(regexp_extract(text, size_pattern, n), lit("")).cast("int")
        for n in (1, 2)
    )
    return type_struct(
        name,
        num_precision=when(name == "NUMERIC", size),
        num_scale=when(name == "NUMERIC", scale),
        varchar_len=when(name == "VARCHAR", size),
    )


def classify_schema_change(current_type: Column, target_type: Column) -> Column:
    """Classify the change from `current_type` to `target_type`: add, retype, widen, or null if none is needed."""

    def size_increases(field: str) -> Column:
        return size_or_zero(target_type[field]) > size_or_zero(current_type[field])

    name = target_type.type_name
    return (
        when(current_type.isNull(), "add")
        .when(current_type.type_name != name, "retype")
        .when(
            (name == "NUMERIC")
            & (size_increases("num_precision") | size_increases("num_scale")),
            "widen",
        )
        .when((name == "VARCHAR") & size_increases("varchar_len"), "widen")
    )


def is_regression(old_type: Column, new_type: Column) -> Column:
    """Return whether a typed column falls back to TEXT. Never returns null."""
    return (
        old_type.isNotNull()
        & (old_type.type_name != "TEXT")
        & (new_type.type_name == "TEXT")
    )
