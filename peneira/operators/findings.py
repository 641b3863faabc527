"""Findings derived from a column's aggregated metrics. These fields are computed per column, never per cell."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    bit_get,
    coalesce,
    greatest,
    lit,
    struct,
    when,
)

from peneira.functions.booleans import is_flag_name
from peneira.functions.conversion import fits_integer_type
from peneira.functions.dates import DATE_FORMATS
from peneira.functions.fields import Fields, ColumnAccessor
from peneira.functions.identifiers import (
    IDENTIFIER_FORMATS,
    IDENTIFIER_LENGTHS,
    is_code_name,
)
from peneira.functions.text import first_match
from peneira.functions.types import INTEGER_TYPES, type_struct
from peneira.functions.verdicts import safe_ratio
from peneira.options import DEFAULT_THRESHOLDS, Thresholds

# Minimum share of a column's values that must have an identifier's digit count.
MIN_IDENTIFIER_LENGTH_SHARE = 0.98
# Minimum checksum pass rate among those values. By chance, about 1% pass as tax IDs and 10% as barcodes.
MIN_VALID_RATE = {"CPF": 0.10, "CNPJ": 0.10, "EAN": 0.50}
BOOLEAN_CONFIDENCE = {"vocabulary": 0.9, "name_hint": 0.6}
NUMBER_CONFIDENCE = 0.9
OVERSIZED_INTEGER_CONFIDENCE = 0.8

_DIGITS_AFTER_AMBIGUOUS_DOT = 3


@cache
def convention_fields(thresholds: Thresholds = DEFAULT_THRESHOLDS) -> Fields:
    """Return fields that detect whether a dot is a thousands separator (BR) or a decimal point (ISO).

    Requires `SHAPES`. A single value is sufficient evidence; evidence for both yields CONFLICT.
    """

    def detect_convention(column: ColumnAccessor) -> Column:
        assume_br = (column.n_undecided > 0) & lit(thresholds.assume_brazilian)
        return (
            when((column.n_br > 0) & (column.n_iso > 0), "CONFLICT")
            .when(column.n_iso > 0, "ISO")
            .when((column.n_br > 0) | assume_br, "BR")
            .otherwise("UNKNOWN")
        )

    return {
        "n_br": lambda column: column.n_decimal_comma + column.n_multi_dot,
        "n_iso": lambda column: column.n_decimal_dot,
        "n_undecided": lambda column: column.n_integer + column.n_ambiguous,
        "numeric_share": lambda column: safe_ratio(
            column.n_br + column.n_iso + column.n_undecided, column.n_values
        ),
        "convention": detect_convention,
    }


def _parsed_number_count(column: ColumnAccessor) -> Column:
    has_convention = column.convention.isin("BR", "ISO")
    return (
        column.n_br
        + column.n_iso
        + when(has_convention, column.n_undecided).otherwise(column.n_integer)
    )


def _number_type(column: ColumnAccessor) -> Column:
    ambiguous_is_decimal = (column.convention == "ISO") & (column.n_ambiguous > 0)
    ambiguous_scale = when(ambiguous_is_decimal, _DIGITS_AFTER_AMBIGUOUS_DOT).when(
        column.convention == "BR", 0
    )
    scale = greatest(column.max_fraction_digits, ambiguous_scale, lit(0))
    integer_digits = greatest(
        column.max_whole_digits, column.max_ambiguous_digits - ambiguous_scale
    )

    def all_values_fit(name: str) -> Column:
        in_range = fits_integer_type(column.min_bigint, name) & fits_integer_type(
            column.max_bigint, name
        )
        return (column.n_iso == 0) & (column.n_bigint == column.n_numbers) & in_range

    integer_type = first_match(
        (all_values_fit(name), type_struct(name)) for name in INTEGER_TYPES
    )
    return integer_type.otherwise(
        type_struct("NUMERIC", num_precision=integer_digits + scale, num_scale=scale)
    )


# The narrowest type that fits all of the column's numbers. Requires `SIZES` and `convention_fields`.
NUMBER_TYPE_FIELDS: Fields = {
    "n_numbers": _parsed_number_count,
    "number_type": _number_type,
    "number_confidence": lambda column: when(
        column.number_type.num_scale == 0, OVERSIZED_INTEGER_CONFIDENCE
    ).otherwise(NUMBER_CONFIDENCE),
}


def _digit_length_count(column: ColumnAccessor, length: int) -> Column:
    return getattr(column, f"n_digits_{length}")


def _dominant_digit_length(column: ColumnAccessor) -> Column:
    def match_length(length: int) -> tuple[Column, Column]:
        n_candidates = _digit_length_count(column, length)
        is_dominant = ~column.has_alpha & (
            safe_ratio(n_candidates, column.n_values) >= MIN_IDENTIFIER_LENGTH_SHARE
        )
        return is_dominant, struct(
            lit(length).alias("n_digits"), n_candidates.alias("n_candidates")
        )

    return first_match(match_length(length) for length in IDENTIFIER_LENGTHS)


def _detect_identifier(column: ColumnAccessor) -> Column:
    def match_format(kind: str, length: int) -> tuple[Column, Column]:
        valid_rate = (
            getattr(column, f"n_valid_{kind}_{length}")
            / column.usual_digits.n_candidates
        )
        fields = {
            "identifier_kind": lit(kind),
            "n_digits": lit(length),
            "valid_rate": valid_rate,
        }
        identifier = struct(*(field.alias(name) for name, field in fields.items()))
        return (column.usual_digits.n_digits == length) & (
            valid_rate >= MIN_VALID_RATE[kind]
        ), identifier

    return first_match(
        match_format(kind, length) for kind, length in IDENTIFIER_FORMATS
    )


# struct(n_digits, n_candidates) if nearly all values have an identifier's length. Requires `DIGIT_COUNTS`.
DOMINANT_LENGTH_FIELDS: Fields = {"usual_digits": _dominant_digit_length}

# The detected identifier as struct(identifier_kind, n_digits, valid_rate), or null. Requires `CHECK_DIGITS`.
IDENTIFIER_FIELDS: Fields = DOMINANT_LENGTH_FIELDS | {"identifier": _detect_identifier}


def _boolean_evidence(column: ColumnAccessor) -> Column:
    is_binary = (
        (column.n_zeros > 0)
        & (column.n_ones > 0)
        & (column.n_zeros + column.n_ones == column.n_values)
    )
    return when(column.vocabularies != 0, "vocabulary").when(
        is_binary & is_flag_name(column.col_name), "name_hint"
    )


# The evidence that the column is boolean, or null. Requires `WORDS` and `col_name`.
BOOLEAN_FIELDS: Fields = {
    "boolean_evidence": _boolean_evidence,
    "boolean_confidence": lambda column: first_match(
        (column.boolean_evidence == evidence, confidence)
        for evidence, confidence in BOOLEAN_CONFIDENCE.items()
    ),
}

# The index of the date format that matches the most values, and its match count. Requires `DATES`.
DATE_FORMAT_FIELDS: Fields = {
    "format_counts": lambda column: array(
        *(getattr(column, f"n_format_{i}") for i in range(len(DATE_FORMATS)))
    ),
    "n_dates": lambda column: array_max(column.format_counts),
    "date_format": lambda column: when(
        column.n_dates > 0,
        array_position(column.format_counts, column.n_dates).cast("int") - 1,
    ),
}


def parsing_rule_fields(thresholds: Thresholds = DEFAULT_THRESHOLDS) -> Fields:
    """Return fields for the `convention` and `date_format` used to parse a column. Requires `PARSING_EVIDENCE`."""
    return convention_fields(thresholds) | DATE_FORMAT_FIELDS


@cache
def date_type_fields(thresholds: Thresholds = DEFAULT_THRESHOLDS) -> Fields:
    """Return fields that infer DATE or TIMESTAMP, or null if too few values match the best format. Requires `DATES`."""

    def infer_date_type(column: ColumnAccessor) -> Column:
        has_time = bit_get(column.formats_with_time, column.date_format) == 1
        meets_threshold = (
            safe_ratio(column.n_dates, column.n_values) >= thresholds.min_match_share
        )
        return when(meets_threshold, when(has_time, "TIMESTAMP").otherwise("DATE"))

    return DATE_FORMAT_FIELDS | {"date_type": infer_date_type}


@cache
def number_fields(thresholds: Thresholds = DEFAULT_THRESHOLDS) -> Fields:
    """Return the fields for all numeric findings. Requires `SIZES` and `PADDING`.

    `may_be_code` flags integer columns that may be zero-padded to varying widths. Code detection
    needs a distinct count only for these columns.
    """

    def may_be_code(column: ColumnAccessor) -> Column:
        may_be_padded = column.has_padded_figure | column.has_stray_zero
        may_vary_in_width = (column.min_figure_len != column.max_figure_len) | (
            column.numeric_share < 1
        )
        return column.is_integer & may_be_padded & may_vary_in_width

    return {
        **convention_fields(thresholds),
        **NUMBER_TYPE_FIELDS,
        "is_numeric": lambda column: column.numeric_share >= thresholds.min_match_share,
        "is_integer": lambda column: column.is_numeric
        & column.number_type.type_name.isin(*INTEGER_TYPES),
        "may_be_code": may_be_code,
    }


def _code_evidence(column: ColumnAccessor) -> Column:
    is_padded = column.is_integer & coalesce(
        column.has_padded_core, column.has_padded_figure
    )
    is_variable_width_code = (column.min_core_len != column.max_core_len) & (
        column.n_distinct * 2 > column.n_values
    )
    return when(
        is_padded,
        when(is_variable_width_code, "variable_width").when(
            is_code_name(column.col_name), "name_hint"
        ),
    )


# Requires `number_fields` and `col_name`, plus `CORES` and a distinct count where `may_be_code` is true.
CODE_FIELDS: Fields = {"code_evidence": _code_evidence}
