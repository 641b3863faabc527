"""Parse Brazilian and dot-decimal numbers as arbitrary-precision strings.

A stripped *value* such as ``(R$ 1.234,50)`` has a sign and a *core*, ``1.234,50``. A core that
matches a numeric format is a *figure*. Parsing a figure with its column's decimal convention gives
an unsigned *magnitude*, ``1234.50``.
"""

from enum import IntEnum

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    char,
    concat,
    get,
    greatest,
    instr,
    least,
    lit,
    locate,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    rtrim,
    substr,
    substring,
    when,
)

from peneira.functions.fields import Fields, ColumnAccessor
from peneira.functions.text import WHITE_SPACE_CLASS, has_leading_zero

# Currency symbols, percent signs and whitespace, which are removed at any position.
SYMBOLS = f"R$€%{WHITE_SPACE_CLASS}"
# Cores that represent a missing value.
NULL_PLACEHOLDERS = ("", "nan", "none", "null", "-", "--")

_UNSIGNED_NUMBER_PATTERN = r"^(?:\d++(?:[.,]\d++)?|\d{1,3}(?:\.\d{3})++(?:,\d++)?)\z"
_DIGITS_AND_SYMBOLS_PATTERN = rf"[\d.,{SYMBOLS}]++"
_FORMATTED_NUMBER_PATTERN = rf"^(?:{_DIGITS_AND_SYMBOLS_PATTERN}-?|-{_DIGITS_AND_SYMBOLS_PATTERN}|\({_DIGITS_AND_SYMBOLS_PATTERN}\))\z"
_MAX_SAFE_BIGINT_DIGITS = 18


class Shape(IntEnum):
    """The format of a core. The first five members are numeric."""

    INTEGER_PLAIN = 0
    DECIMAL_COMMA = 1
    MULTI_DOT_GROUPED = 2
    SINGLE_DOT_3DIGITS = 3
    SINGLE_DOT_OTHER_DIGITS = 4
    EMPTY = 5
    MALFORMED = 6
    NOT_NUMERIC_SHAPED = 7


def _in_parentheses(value: Column) -> Column:
    return value.startswith("(") & value.endswith(")")


def is_negative(value: Column) -> Column:
    """Return whether the value uses negative notation: ``7-``, ``(7)`` or ``-7``."""
    return value.endswith("-") | _in_parentheses(value) | value.startswith("-")


def core(value: Column) -> Column:
    """Remove one negative sign (a minus or enclosing parentheses) and all `SYMBOLS` from the value."""
    sign_pattern = r"(?s)^(?:(.*)-|\((.*)\)|-(.*))\z"
    unsigned = when(
        is_negative(value), regexp_replace(value, sign_pattern, "$1$2$3")
    ).otherwise(value)
    is_clean = ~is_negative(value) & value.rlike(r"^[,-:]*+\z")
    return when(is_clean, value).otherwise(regexp_replace(unsigned, f"[{SYMBOLS}]", ""))


def figure(value: Column) -> Column:
    """Return the value's core if it matches a numeric format, otherwise null or an empty string."""
    might_be_number = (
        (value < ":") | value.startswith("R") | value.startswith("€")
    ) & ~value.contains("/")
    unsigned = regexp_extract(
        regexp_replace(value, r"[^\d.,]+", ""), _UNSIGNED_NUMBER_PATTERN, 0
    )
    return when(
        might_be_number,
        when(value.rlike(_UNSIGNED_NUMBER_PATTERN), value).when(
            value.rlike(_FORMATTED_NUMBER_PATTERN), unsigned
        ),
    )


def classify_number_shape(text: Column) -> Column:
    """Classify a figure as one of the five numeric shapes, or return null for an empty string."""
    length = octet_length(text)
    dot_position = instr(text, ".")
    return when(
        length > 0,
        when(text.contains(","), Shape.DECIMAL_COMMA)
        .when(~text.contains("."), Shape.INTEGER_PLAIN)
        .when(locate(".", text, 5) > dot_position, Shape.MULTI_DOT_GROUPED)
        .when((length <= 7) & (dot_position == length - 3), Shape.SINGLE_DOT_3DIGITS)
        .otherwise(Shape.SINGLE_DOT_OTHER_DIGITS),
    )


def classify_value_shape(text: Column) -> Column:
    """Classify a core as one of the eight shapes, including the non-numeric ones."""
    is_placeholder = (octet_length(text) <= 4) & text.rlike(
        rf"(?i)^(?:{'|'.join(NULL_PLACEHOLDERS)})\z"
    )
    return (
        when(text.rlike(_UNSIGNED_NUMBER_PATTERN), classify_number_shape(text))
        .when(text.isNull() | is_placeholder, Shape.EMPTY)
        .when(text.contains(",") | text.contains("."), Shape.MALFORMED)
        .otherwise(Shape.NOT_NUMERIC_SHAPED)
    )


def shape_name(shape: Column) -> Column:
    return get(lit([member.name for member in Shape]), shape)


def strip_redundant_zeros(number: Column) -> Column:
    """Strip redundant leading and trailing zeros from an unsigned number: ``007.50`` becomes ``7.5``."""
    has_redundant_zeros = has_leading_zero(number) | (
        number.endswith("0") & number.contains(".")
    )
    is_short_integer = ~number.contains(".") & (
        octet_length(number) <= _MAX_SAFE_BIGINT_DIGITS
    )
    trimmed = when(is_short_integer, number.cast("bigint").cast("string")).otherwise(
        regexp_extract(number, r"^0*(\d+(?:\.\d*[1-9])?)", 1)
    )
    return when(has_redundant_zeros, trimmed).otherwise(number)


def magnitude(text: Column, shape: Column, convention: Column) -> Column:
    """Normalise a figure to dot-decimal form without thousands separators; null if it stays ambiguous.

    Only values like ``4.250`` need the column's convention: it is 4250 in BR and 4.250 in ISO.
    """
    is_ambiguous = shape == Shape.SINGLE_DOT_3DIGITS
    ungrouped = replace(text, lit("."))
    return (
        when(shape == Shape.INTEGER_PLAIN, strip_redundant_zeros(text))
        .when(shape == Shape.DECIMAL_COMMA, replace(ungrouped, lit(","), lit(".")))
        .when(
            (shape == Shape.MULTI_DOT_GROUPED) | (is_ambiguous & convention.isin("BR")),
            ungrouped,
        )
        .when(
            (shape == Shape.SINGLE_DOT_OTHER_DIGITS)
            | (is_ambiguous & convention.isin("ISO")),
            text,
        )
    )


def apply_sign(number: Column, negative: Column) -> Column:
    return when(negative & (number != "0"), concat(lit("-"), number)).otherwise(number)


def integer_digits(number: Column) -> Column:
    """Count the digits before the decimal point of an unsigned number."""
    return when(number.contains("."), instr(number, ".") - 1).otherwise(
        octet_length(number)
    )


def count_fraction_digits(number: Column) -> Column:
    """Count the digits after the decimal point of an unsigned number."""
    has_point = number.contains(".")
    return when(has_point, octet_length(number) - instr(number, ".")).when(
        ~has_point, 0
    )


def to_bigint(number: Column, negative: Column) -> Column:
    """Convert an unsigned number and its sign to bigint; null if it has a decimal point or overflows."""
    return when(
        ~number.contains("."),
        when(
            octet_length(number) <= _MAX_SAFE_BIGINT_DIGITS,
            number.cast("bigint") * when(negative, -1).otherwise(1),
        )
        # A failed cast throws internally, which is slow, so only try numbers that might fit.
        .when(
            number.rlike(r"^0*\d{1,19}\z"),
            apply_sign(number, negative).try_cast("bigint"),
        ),
    )


def _zero_padded_magnitude(cell: ColumnAccessor) -> Column:
    """Prefix the magnitude with a zero to hold the carry when rounding values like 99.9."""
    return concat(lit("0"), cell.magnitude)


def _first_dropped_position(cell: ColumnAccessor) -> Column:
    dot_position = integer_digits(cell.magnitude) + 2
    position = dot_position + when(cell.places >= 0, cell.places + 1).otherwise(
        cell.places
    )
    return when(
        count_fraction_digits(cell.magnitude) > cell.places, greatest(position, lit(1))
    )


def _should_round_up(cell: ColumnAccessor) -> Column:
    return substring(_zero_padded_magnitude(cell), cell.cut, 1) >= "5"


def _digits_up_to_carry(cell: ColumnAccessor) -> Column:
    truncated = substring(_zero_padded_magnitude(cell), 1, cell.cut - 1)
    return when(
        cell.cut.isNotNull(),
        rtrim(truncated, when(_should_round_up(cell), "9.").otherwise("")),
    )


def _round_magnitude(cell: ColumnAccessor) -> Column:
    length = octet_length(cell.head)
    last_digit = char(
        F.ascii(substring(cell.head, -1, 1)) + _should_round_up(cell).cast("int")
    )
    zeros = regexp_replace(
        substr(_zero_padded_magnitude(cell), length + 1), "[1-9]", "0"
    )
    rounded = concat(substring(cell.head, 1, length - 1), last_digit, zeros)
    return (
        when(cell.head.isNull(), cell.magnitude)
        .when(length == 0, "0")
        .otherwise(rounded)
    )


def _rounding_error(cell: ColumnAccessor) -> Column:
    """Compute the rounding error. Only dropped digits are cast to double, so long numbers lose no precision."""
    remainder = concat(
        lit("0."), replace(substr(_zero_padded_magnitude(cell), cell.cut), lit("."))
    ).cast("double")
    error = least(remainder, 1 - remainder) / F.pow(lit(10), cell.places)
    return when(cell.cut > 1, error).when(cell.cut == 1, cell.magnitude.cast("double"))


# Requires `value`.
SHAPE_FIELDS: Fields = {
    "figure": lambda cell: figure(cell.value),
    "shape": lambda cell: classify_number_shape(cell.figure),
    "is_negative": lambda cell: (cell.figure != cell.value) & is_negative(cell.value),
}

# Requires `value` and `convention`.
MAGNITUDE_FIELDS: Fields = SHAPE_FIELDS | {
    "magnitude": lambda cell: magnitude(cell.figure, cell.shape, cell.convention),
}

# Requires `magnitude` and `places` (null disables rounding). Computes `rounded`, half away from zero,
# on strings because Spark decimals are limited to 38 digits and its rounding needs a constant scale.
ROUNDING_FIELDS: Fields = {
    "cut": _first_dropped_position,
    "head": _digits_up_to_carry,
    "rounded": _round_magnitude,
}

# Requires `ROUNDING_FIELDS`. Absolute difference between `rounded` and `magnitude`; null if no digit was dropped.
ROUNDING_ERROR_FIELDS: Fields = {"rounding_error": _rounding_error}
