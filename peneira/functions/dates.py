"""Date format detection and parsing for exported files.

Dates are validated against the calendar with regular expressions, so results do not depend on session
settings (time zone, parser policy, ANSI mode) and invalid values never incur the cost of an exception.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    get,
    instr,
    lit,
    lpad,
    octet_length,
    substring,
    when,
)

from peneira.functions.text import first_match

# Supported formats. If two match the same number of values, the earlier one takes precedence.
DATE_FORMATS = (
    "dd/MM/yyyy",
    "dd-MM-yyyy",
    "yyyy-MM-dd",
    "dd/MM/yyyy HH:mm:ss",
    "yyyy-MM-dd HH:mm:ss",
    "dd-MM-yyyy HH:mm:ss",
    "dd/MM/yy",
)
MIDNIGHT = "00:00:00"

_MULTIPLE_OF_FOUR_PATTERN = "0[48]|[2468][048]|[13579][26]"
_YEAR_PATTERNS = {"yyyy": r"(?!0000)\d{4}", "yy": r"\d\d"}
_LEAP_YEAR_PATTERNS = {
    "yyyy": rf"\d\d(?:{_MULTIPLE_OF_FOUR_PATTERN})|(?:{_MULTIPLE_OF_FOUR_PATTERN})00",
    "yy": f"00|{_MULTIPLE_OF_FOUR_PATTERN}",
}
# Valid day, month and year combinations in the Gregorian calendar.
_VALID_DATE_PATTERNS = (
    {"dd": r"0[1-9]|1\d|2[0-8]", "MM": "0[1-9]|1[0-2]", **_YEAR_PATTERNS},
    {"dd": "29|30", "MM": "0[13-9]|1[0-2]", **_YEAR_PATTERNS},
    {"dd": "31", "MM": "0[13578]|1[02]", **_YEAR_PATTERNS},
    {"dd": "29", "MM": "02", **_LEAP_YEAR_PATTERNS},
)
_TIME_PATTERN = r" (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_DATE_LENGTH = len("yyyy-MM-dd")


def _build_date_pattern(date_format: str, token_patterns: dict[str, str]) -> str:
    return re.sub(
        "yyyy|yy|MM|dd", lambda match: f"(?:{token_patterns[match[0]]})", date_format
    )


def _matches_format(value: Column, date_format: str) -> Column:
    date_part, _, time_part = date_format.partition(" ")
    date_pattern = "|".join(
        _build_date_pattern(date_part, token_patterns)
        for token_patterns in _VALID_DATE_PATTERNS
    )
    separator = re.search("[/-]", date_format)
    return (
        (octet_length(value) == len(date_format))
        & (instr(value, separator[0]) == separator.end())
        & value.rlike(rf"^(?:{date_pattern}){_TIME_PATTERN if time_part else ''}\z")
    )


def format_index(value: Column) -> Column:
    """Return the index of the single format in `DATE_FORMATS` that matches the value, or null."""
    return first_match(
        (_matches_format(value, date_format), index)
        for index, date_format in enumerate(DATE_FORMATS)
    )


def get_format_name(index: Column) -> Column:
    return get(lit(list(DATE_FORMATS)), index)


def has_time_of_day(value: Column) -> Column:
    """Return whether a value in a supported format has a time other than midnight."""
    return (octet_length(value) > _DATE_LENGTH) & ~value.endswith(MIDNIGHT)


def to_iso_date(value: Column) -> Column:
    """Convert a value in a supported format to ``yyyy-MM-dd``. Two-digit years are read as 20yy."""
    year = lpad(substring(value, 7, 4), 4, "20")
    reordered_date = concat_ws(
        "-", year, substring(value, 4, 2), substring(value, 1, 2)
    )
    return when(
        substring(value, 5, 1) == "-", substring(value, 1, _DATE_LENGTH)
    ).otherwise(reordered_date)


def to_iso_time(value: Column) -> Column:
    """Extract ``HH:mm:ss`` from a value in a supported format, defaulting to midnight."""
    time_part = substring(value, _DATE_LENGTH + 2, len(MIDNIGHT))
    return when(octet_length(value) > _DATE_LENGTH, time_part).otherwise(MIDNIGHT)


def to_year_month(timestamp: Column) -> Column:
    """Format a timestamp without time zone as ``yyyy-MM``."""
    return substring(timestamp.cast("date").cast("string"), 1, len("yyyy-MM"))
