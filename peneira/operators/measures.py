"""Column metrics that can be computed in a single pass over the cells.

Each metric is merged by the function that computes it (a sum of sums, a maximum of maxima). Tasks
can therefore pre-aggregate to one row per column before any shuffle, and partial aggregates merge
into the result for the whole column. Measures combine with ``|`` and share their fields.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    bit_or,
    call_function,
    coalesce,
    col,
    count_if,
    lit,
    octet_length,
    when,
)

from peneira.functions import booleans, dates, identifiers, numbers, text
from peneira.functions.fields import (
    Field,
    Fields,
    ColumnAccessor,
    as_column,
    derive_columns_in_steps,
)
from peneira.functions.numbers import Shape


@dataclass(frozen=True)
class Metric:
    merge: Callable[[Column], Column]
    of: Field


@dataclass(frozen=True)
class Measures:
    """A set of named metrics and the per-cell fields they require in addition to `value`."""

    fields: Fields
    tallies: dict[str, Metric]

    def __or__(self, other: "Measures") -> "Measures":
        return Measures(self.fields | other.fields, self.tallies | other.tallies)


def count(condition: Field) -> Metric:
    return Metric(F.sum, lambda cell: when(condition(cell), cell.weight).otherwise(0))


def exists(condition: Field) -> Metric:
    return Metric(F.max, lambda cell: coalesce(condition(cell), lit(False)))


def aggregate_metrics(
    cells: DataFrame, keys: Sequence[str], measures: Measures
) -> DataFrame:
    """Aggregate cells into one row of metrics per source column, as identified by `keys`.

    Each input row represents `weight` identical cells. If that column is absent, it defaults to 1.
    """
    if "weight" not in cells.columns:
        cells = cells.withColumn("weight", lit(1))
    agg_exprs = (
        metric.merge(as_column(metric.of)).alias(name)
        for name, metric in measures.tallies.items()
    )
    return (
        derive_columns_in_steps(cells, measures.fields).groupBy(*keys).agg(*agg_exprs)
    )


def aggregate_metrics_with_distinct(
    cells: DataFrame, keys: Sequence[str], measures: Measures
) -> DataFrame:
    """Run `aggregate_metrics` and add exact `n_distinct`, `n_null` and `n_total` counts.

    Values are deduplicated first. The shuffle key includes the value, so a large column is spread
    across all tasks, and the measures are then evaluated only once per distinct value.
    """
    value_counts = cells.groupBy(*keys, "value").agg(
        F.count("*").alias("weight"), count_if(col("raw").isNull()).alias("n_null")
    )
    return aggregate_metrics(value_counts, keys, _DISTINCT_VALUE_MEASURES | measures)


def _is_ambiguous(cell: ColumnAccessor) -> Column:
    return cell.shape == Shape.SINGLE_DOT_3DIGITS


def _count_shape(shape: Shape) -> Metric:
    return count(lambda cell: cell.shape == shape)


def _count_digit_length(length: int) -> Metric:
    return count(lambda cell: cell.n_digits == length)


def _count_valid_checksums(kind: str, length: int) -> Metric:
    return count(lambda cell: (cell.n_digits == length) & getattr(cell, f"is_{kind}"))


def _count_date_format(index: int) -> Metric:
    return count(lambda cell: cell.format_index == index)


def _checksum_field(kind: str) -> Field:
    lengths = [
        length
        for format_kind, length in identifiers.IDENTIFIER_FORMATS
        if format_kind == kind
    ]
    return lambda cell: when(
        cell.n_digits.isin(*lengths),
        identifiers.IDENTIFIER_VALIDATORS[kind](cell.packed),
    )


# These expect deduplicated input, where each row represents all cells in a column with the same value.
_DISTINCT_VALUE_MEASURES = Measures(
    {},
    {
        "n_total": Metric(F.sum, lambda cell: cell.weight),
        "n_null": Metric(F.sum, lambda cell: cell.n_null),
        "n_distinct": Metric(F.sum, lambda cell: cell.value.isNotNull().cast("int")),
    },
)

VALUES = Measures({}, {"n_values": count(lambda cell: cell.value.isNotNull())})

LENGTHS = Measures(
    {},
    {
        "min_len": Metric(F.min, lambda cell: F.length(cell.value)),
        "max_len": Metric(F.max, lambda cell: F.length(cell.value)),
    },
)

LETTERS = Measures(
    {"has_letter": lambda cell: text.has_letter(cell.value)},
    {"has_alpha": exists(lambda cell: cell.has_letter)},
)

FLAGS = (VALUES | LETTERS) | Measures(
    {},
    {
        "has_leading_zero": exists(lambda cell: text.has_leading_zero(cell.value)),
        "has_currency": exists(
            lambda cell: cell.value.contains("R")
            | cell.value.contains("$")
            | cell.value.contains("€")
        ),
        "has_percent": exists(lambda cell: cell.value.contains("%")),
        "n_digits_only": count(
            lambda cell: ~cell.has_letter & text.is_digits(cell.value)
        ),
    },
)

SHAPES = VALUES | Measures(
    numbers.SHAPE_FIELDS,
    {
        "n_integer": _count_shape(Shape.INTEGER_PLAIN),
        "n_decimal_comma": _count_shape(Shape.DECIMAL_COMMA),
        "n_multi_dot": _count_shape(Shape.MULTI_DOT_GROUPED),
        "n_ambiguous": _count_shape(Shape.SINGLE_DOT_3DIGITS),
        "n_decimal_dot": _count_shape(Shape.SINGLE_DOT_OTHER_DIGITS),
    },
)

# Values such as 4.250 are ambiguous until the column is aggregated, so their digits are counted separately.
SIZES = SHAPES | Measures(
    {
        "brazilian": lambda cell: numbers.magnitude(cell.figure, cell.shape, lit("BR")),
        "whole_digits": lambda cell: numbers.integer_digits(cell.brazilian),
        "bigint": lambda cell: numbers.to_bigint(cell.brazilian, cell.is_negative),
    },
    {
        "max_whole_digits": Metric(
            F.max, lambda cell: when(~_is_ambiguous(cell), cell.whole_digits)
        ),
        "max_ambiguous_digits": Metric(
            F.max, lambda cell: when(_is_ambiguous(cell), cell.whole_digits)
        ),
        "max_fraction_digits": Metric(
            F.max, lambda cell: octet_length(cell.brazilian) - cell.whole_digits - 1
        ),
        "min_bigint": Metric(F.min, lambda cell: cell.bigint),
        "max_bigint": Metric(F.max, lambda cell: cell.bigint),
        "n_bigint": count(lambda cell: cell.bigint.isNotNull()),
    },
)

# Indicators of zero-padded codes. A non-numeric value that contains a zero may also have a padded `core`.
PADDING = SHAPES | Measures(
    {},
    {
        "has_padded_figure": exists(lambda cell: text.has_leading_zero(cell.figure)),
        "has_stray_zero": exists(
            lambda cell: cell.shape.isNull() & cell.value.contains("0")
        ),
        "min_figure_len": Metric(F.min, lambda cell: octet_length(cell.figure)),
        "max_figure_len": Metric(F.max, lambda cell: octet_length(cell.figure)),
    },
)

# The exact version of `PADDING`. Too expensive to compute for every column.
CORES = Measures(
    {"core": lambda cell: numbers.core(cell.value)},
    {
        "has_padded_core": exists(lambda cell: text.has_leading_zero(cell.core)),
        "min_core_len": Metric(F.min, lambda cell: F.length(cell.core)),
        "max_core_len": Metric(F.max, lambda cell: F.length(cell.core)),
    },
)

# Value counts per identifier length. Values with letters are skipped, since any letter disqualifies the column.
DIGIT_COUNTS = (VALUES | LETTERS) | Measures(
    {
        "unpunctuated": lambda cell: when(
            ~cell.has_letter
            & (octet_length(cell.value) >= min(identifiers.IDENTIFIER_LENGTHS)),
            text.remove_punctuation(cell.value),
        ),
        "digits": lambda cell: text.extract_digits(cell.unpunctuated),
        "n_digits": lambda cell: octet_length(cell.digits),
    },
    {
        f"n_digits_{length}": _count_digit_length(length)
        for length in identifiers.IDENTIFIER_LENGTHS
    },
)

CHECK_DIGITS = DIGIT_COUNTS | Measures(
    {
        "packed": lambda cell: identifiers.pack_digits(cell.digits),
        **{
            f"is_{kind}": _checksum_field(kind)
            for kind in identifiers.IDENTIFIER_VALIDATORS
        },
    },
    {
        f"n_valid_{kind}_{length}": _count_valid_checksums(kind, length)
        for kind, length in identifiers.IDENTIFIER_FORMATS
    },
)

# `vocabularies` is a bitmask of the boolean vocabularies that contain all of the column's values.
WORDS = VALUES | Measures(
    {"word": lambda cell: booleans.normalize_boolean_candidate(cell.value)},
    {
        "vocabularies": Metric(
            bit_and,
            lambda cell: when(
                cell.value.isNotNull(), booleans.vocabulary_bitmask(cell.word)
            ),
        ),
        "n_zeros": count(lambda cell: cell.value == "0"),
        "n_ones": count(lambda cell: cell.value == "1"),
    },
)

# `formats_with_time` is a bitmask of the formats in which at least one value has a non-midnight time.
DATES = VALUES | Measures(
    {"format_index": lambda cell: dates.format_index(cell.value)},
    {
        **{
            f"n_format_{index}": _count_date_format(index)
            for index in range(len(dates.DATE_FORMATS))
        },
        "formats_with_time": Metric(
            bit_or,
            lambda cell: call_function(
                "shiftleft",
                dates.has_time_of_day(cell.value).cast("int"),
                cell.format_index,
            ),
        ),
    },
)

# Metrics needed to convert a column of known type. Only values with a dot or comma affect its convention.
PARSING_EVIDENCE = (SHAPES | DATES) | Measures(
    {
        "figure": lambda cell: when(
            cell.value.contains(",") | cell.value.contains("."),
            numbers.figure(cell.value),
        )
    },
    {},
)

# All metrics needed for type inference. Values recognized as bare numbers or dates skip the letter check.
TYPE_EVIDENCE = (SIZES | PADDING | DATES | CHECK_DIGITS | WORDS | LENGTHS) | Measures(
    {
        "has_letter": lambda cell: (
            ~cell.figure.eqNullSafe(cell.value)
            & cell.format_index.isNull()
            & text.has_letter(cell.value)
        )
    },
    {},
)
