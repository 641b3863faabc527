"""Conversion of cell values to their column's type.

A converter reads the cell's stripped `value` and its column's rules. It returns either null or canonical
text (``-1200.5``, ``2026-01-31``, ``true``) that casts losslessly to the column's Spark type.
A non-blank cell that converts to null is a conversion *failure*.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import call_function, coalesce, concat_ws, length, lit, when
from pyspark.sql.types import DataType, DecimalType

from peneira.functions import booleans, dates, numbers
from peneira.functions.fields import Field, Fields, ColumnAccessor
from peneira.functions.text import (
    extract_digits,
    first_match,
    has_letter,
    remove_punctuation,
)
from peneira.functions.types import (
    INTEGER_BITS,
    NUMBER_TYPES,
    TEXT_TYPES,
    TEMPORAL_TYPES,
)

TYPE_RULES = ("type_name", "num_precision", "num_scale", "varchar_len", "is_identifier")
# These rules always come from the cell's source file, never from a type lock.
FILE_RULES = ("convention", "date_format")

# Anomaly log message for each failure kind.
FAILURE_REASONS = {
    "not_boolean": "not a known yes/no word",
    "not_integer": "not a whole number in the range of the column's type",
    "not_numeric": "not a number",
    "out_of_range": "more integer digits than the column's precision allows",
    "not_date": "not a date in the format that this file uses",
    "too_long": "longer than the column's width",
}


@dataclass(frozen=True, eq=False)
class Converter:
    """Conversion rules for a group of types: intermediate fields, the result and the failure kind."""

    type_names: tuple[str, ...]
    fields: Fields
    result: Field
    failure: Field

    def applies(self, cell: ColumnAccessor) -> Column:
        return cell.type_name.isin(*self.type_names)


def fits_integer_type(number: Column, type_name: str) -> Column:
    bits = INTEGER_BITS[type_name]
    return number.between(-(1 << bits - 1), (1 << bits - 1) - 1)


def _is_decimal(cell: ColumnAccessor) -> Column:
    return cell.type_name == "NUMERIC"


def _convert_number(cell: ColumnAccessor) -> Column:
    fits_precision = cell.places.isNull() | (
        numbers.integer_digits(cell.decimal) <= cell.num_precision - cell.places
    )
    fits_range = first_match(
        (cell.type_name == name, fits_integer_type(cell.integer, name))
        for name in INTEGER_BITS
    )
    decimal = when(fits_precision, numbers.apply_sign(cell.decimal, cell.is_negative))
    return when(_is_decimal(cell), decimal).when(
        fits_range, cell.integer.cast("string")
    )


def _classify_number_failure(cell: ColumnAccessor) -> Column:
    return (
        when(~_is_decimal(cell), "not_integer")
        .when(cell.magnitude.isNull(), "not_numeric")
        .otherwise("out_of_range")
    )


def _convert_datetime(cell: ColumnAccessor) -> Column:
    time = when(cell.type_name == "TIMESTAMP", dates.to_iso_time(cell.value))
    return when(
        cell.format_index == cell.date_format,
        concat_ws(" ", dates.to_iso_date(cell.value), time),
    )


def _convert_text(cell: ColumnAccessor) -> Column:
    """Convert a text cell. Identifiers are reduced to their digits, if they have any, and never fail."""
    too_long = (
        (cell.type_name == "VARCHAR")
        & (cell.varchar_len > 0)
        & (length(cell.value) > cell.varchar_len)
    )
    return (
        when(cell.digits != "", cell.digits)
        .when(~cell.is_identifier & too_long, None)
        .otherwise(cell.value)
    )


_NUMBER_FIELDS: Fields = {
    **numbers.MAGNITUDE_FIELDS,
    "figure": lambda cell: when(
        cell.type_name.isin(*NUMBER_TYPES), numbers.figure(cell.value)
    ),
    "integer": lambda cell: when(
        ~_is_decimal(cell), numbers.to_bigint(cell.magnitude, cell.is_negative)
    ),
    "places": lambda cell: when(
        _is_decimal(cell) & (cell.num_precision > 0), coalesce(cell.num_scale, lit(0))
    ),
    **numbers.ROUNDING_FIELDS,
    "decimal": lambda cell: when(
        _is_decimal(cell), numbers.strip_redundant_zeros(cell.rounded)
    ),
}

_TEXT_FIELDS: Fields = {
    "unpunctuated": lambda cell: when(
        cell.is_identifier, remove_punctuation(cell.value)
    ),
    "digits": lambda cell: extract_digits(cell.unpunctuated),
}

CONVERTERS = (
    Converter(NUMBER_TYPES, _NUMBER_FIELDS, _convert_number, _classify_number_failure),
    Converter(TEXT_TYPES, _TEXT_FIELDS, _convert_text, lambda cell: lit("too_long")),
    Converter(
        TEMPORAL_TYPES,
        {
            "format_index": lambda cell: when(
                cell.type_name.isin(*TEMPORAL_TYPES), dates.format_index(cell.value)
            )
        },
        _convert_datetime,
        lambda cell: lit("not_date"),
    ),
    Converter(
        ("BOOLEAN",),
        {
            "word": lambda cell: when(
                cell.type_name == "BOOLEAN",
                booleans.normalize_boolean_candidate(cell.value),
            )
        },
        lambda cell: booleans.to_boolean(cell.word).cast("string"),
        lambda cell: lit("not_boolean"),
    ),
)


def _classify_loss(cell: ColumnAccessor) -> Column:
    loss_kind = (
        when(cell.decimal != numbers.strip_redundant_zeros(cell.magnitude), "rounded")
        .when(
            (cell.type_name == "DATE") & dates.has_time_of_day(cell.value),
            "time_dropped",
        )
        .when(
            cell.type_name.isin(*TEXT_TYPES)
            & (cell.digits != "")
            & has_letter(cell.value),
            "letters_dropped",
        )
    )
    return when(cell.typed_value.isNotNull(), loss_kind)


# Derived from a converted cell: the kind of data loss in a successful conversion, or null.
# Formatting changes do not count as data loss.
LOSS_FIELDS: Fields = {"loss_kind": _classify_loss}


def is_lossy_type(column_type: Column) -> Column:
    """Return whether a successful conversion to this type can lose data."""
    return column_type.type_name.isin("NUMERIC", "DATE") | column_type.is_identifier


def can_fail(column_type: Column) -> Column:
    """Return whether conversion to this type can fail."""
    type_name = column_type.type_name
    return (type_name != "TEXT") & ~(
        (type_name == "VARCHAR") & column_type.is_identifier
    )


def failure_reason(failure_kind: Column) -> Column:
    return first_match(
        (failure_kind == kind, reason) for kind, reason in FAILURE_REASONS.items()
    )


def to_canonical_text(typed_value: Column, data_type: DataType) -> Column:
    """Format a typed value as the canonical text that a converter would produce."""
    if not isinstance(data_type, DecimalType) or data_type.scale == 0:
        return typed_value.cast("string")
    return call_function(
        "format_number", typed_value, lit("0." + "#" * data_type.scale)
    )
