"""Delimiter detection and record and field splitting for delimited text.

Spark's CSV source uses one delimiter, encoding and column count per scan, but here they vary by file.
These expressions take the delimiter as a column, so a single scan can read all files. All patterns
use possessive quantifiers, so matching is linear and does not recurse, regardless of field length.
"""

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_remove,
    array_repeat,
    coalesce,
    concat,
    get,
    least,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    replace,
    size,
    split,
    struct,
    substring,
    transform,
    when,
)

from peneira.functions.fields import Fields, ColumnAccessor
from peneira.functions.text import WHITE_SPACE_CLASS, first_match, has_content

# Candidate delimiters, in tie-break order. The first is also the fallback.
DELIMITERS = (";", ",", "\t", "|")
SNIFF_SAMPLE_LINES = 20

# In these regex templates, {0} is the delimiter placeholder.
_QUOTED_TEXT = '(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|[^"{{0}}\r\n][^{{0}}\r\n]*+)?+'
_RECORD = f"{_FIELD}(?:{{0}}{_FIELD})*+"
_DELIMITER_AND_FIELD = f'{{0}}((?:"{_QUOTED_TEXT})?+[^{{0}}]*+)'


def _pattern_for_delimiter(template: str, delimiter: Column) -> Column:
    return first_match(
        (delimiter == sep, template.format(re.escape(sep))) for sep in DELIMITERS
    )


def _lines(text: Column) -> Column:
    return array_remove(split(replace(text, lit("\r"), lit("\n")), "\n"), "")


def get_sample_lines(text: Column) -> Column:
    """Return the first `SNIFF_SAMPLE_LINES` non-blank lines."""
    sample_text = regexp_extract(
        text, rf"^(?:{WHITE_SPACE_CLASS}*+[^\r\n]++){{0,{SNIFF_SAMPLE_LINES}}}+", 0
    )
    return F.filter(_lines(sample_text), has_content)


def _make_field_counter(sep: str) -> Callable[[Column], Column]:
    def count_fields(line: Column) -> Column:
        quote_aware_count = regexp_count(
            concat(lit(sep), line), lit(_DELIMITER_AND_FIELD.format(re.escape(sep)))
        )
        simple_count = octet_length(line) - octet_length(replace(line, lit(sep))) + 1
        return (
            when(~line.contains(sep), 1)
            .when(line.contains('"'), quote_aware_count)
            .otherwise(simple_count)
        )

    return count_fields


def _most_common_field_count(counts: Column) -> Column:
    """Return a struct with `n_lines` and `n_columns` for the most common field count. Ties go to the first seen."""

    def score_field_count(count: Column, index: Column) -> Column:
        n_lines = size(counts) - size(array_remove(counts, count))
        return struct(
            n_lines.alias("n_lines"),
            (-index).alias("earliness"),
            count.alias("n_columns"),
        )

    return array_max(transform(array_distinct(counts), score_field_count))


def _field_counts(file: ColumnAccessor) -> Column:
    return array(
        *(transform(file.sniffed, _make_field_counter(sep)) for sep in DELIMITERS)
    )


def _best_delimiter(file: ColumnAccessor) -> Column:
    """Select the delimiter that gives the most consistent field count across the sampled lines.

    Returns a struct with `delimiter`, `confidence` and `n_columns`.
    """

    def build_candidate(confidence: Column, n_columns: Column, index: Column) -> Column:
        return struct(
            confidence.alias("confidence"),
            n_columns.alias("n_columns"),
            (-index).alias("earliness"),
            get(lit(list(DELIMITERS)), index).alias("delimiter"),
        )

    def score_delimiter(mode: Column, index: Column) -> Column:
        return when(
            mode.n_columns > 1,
            build_candidate(mode.n_lines / n_lines, mode.n_columns, index),
        )

    n_lines = size(file.sniffed)
    best = array_max(
        transform(
            transform(file.field_counts, _most_common_field_count), score_delimiter
        )
    )
    return coalesce(best, build_candidate(lit(0.0), least(n_lines, lit(1)), lit(0)))


def split_records(text: Column, delimiter: Column) -> Column:
    """Split text into non-empty records. On malformed quoting, the remaining text becomes one final record."""
    record_pattern = _pattern_for_delimiter(
        rf"(?=[^\r\n])(?:{_RECORD}(?![^\r\n])|(?s:.++))", delimiter
    )
    return when(
        text.contains('"'), regexp_extract_all(text, record_pattern, 0)
    ).otherwise(_lines(text))


def is_well_formed(record: Column, delimiter: Column) -> Column:
    """Return whether every quoted field is closed and followed by a delimiter or the end of the record."""
    return ~record.contains('"') | regexp_like(
        record, _pattern_for_delimiter(rf"^{_RECORD}\z", delimiter)
    )


def ends_inside_quotes(line: Column, delimiter: Column) -> Column:
    """Return whether the first line of a record ends inside a quoted field."""
    unclosed_quote_pattern = _pattern_for_delimiter(
        rf'^(?:{_FIELD}[{{0}}\r])*+"{_QUOTED_TEXT}\z', delimiter
    )
    return line.contains('"') & regexp_like(line, unclosed_quote_pattern)


def split_fields(record: Column, delimiter: Column) -> Column:
    """Split a well-formed record into fields, preserving their quotes."""
    quote_aware_fields = regexp_extract_all(
        concat(delimiter, record),
        _pattern_for_delimiter(_DELIMITER_AND_FIELD, delimiter),
        1,
    )
    return when(record.contains('"'), quote_aware_fields).otherwise(
        split(record, _pattern_for_delimiter("{0}", delimiter))
    )


def _unquote_field(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), when(field != '""', unquoted)).when(
        field != "", field
    )


def to_cells(fields: Column) -> Column:
    """Unquote each field and convert empty fields to null."""
    return transform(fields, _unquote_field)


def pad_or_truncate(cells: Column, width: Column) -> Column:
    """Return exactly `width` cells, truncating or padding with nulls as needed."""
    return F.slice(
        concat(cells, array_repeat(lit(None).cast("string"), width)), 1, width
    )


# Derived from the `text` column.
DELIMITER_FIELDS: Fields = {
    "sniffed": lambda file: get_sample_lines(file.text),
    "field_counts": _field_counts,
    "delimiter_choice": _best_delimiter,
    "delimiter": lambda file: file.delimiter_choice.delimiter,
    "delimiter_confidence": lambda file: file.delimiter_choice.confidence,
}
