"""String helpers for trimming whitespace, detecting blanks and extracting digits.

Spark's ``trim`` removes only U+0020, while exports are padded with tabs and no-break spaces too.
"""

from collections.abc import Iterable
from functools import reduce
from string import ascii_letters

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    lit,
    lower,
    ltrim,
    regexp_replace,
    replace,
    substring,
    translate,
    when,
)

# The code points with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
WHITE_SPACE_CLASS = r"\p{IsWhite_Space}"

_LATIN1_UPPERCASE = "".join(filter(str.isupper, map(chr, range(256))))


def first_match(cases: Iterable[tuple[Column, object]]) -> Column:
    """Build a CASE expression from (condition, result) pairs; callers can chain ``when`` or ``otherwise``."""
    (condition, result), *remaining_cases = cases
    case_expr = when(condition, result)
    for condition, result in remaining_cases:
        case_expr = case_expr.when(condition, result)
    return case_expr


def _starts_with_visible_char(text: Column) -> Column:
    """Check for a leading visible ASCII character, so most values skip the much slower whitespace search."""
    return text.between("!", "~")


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace from `text`."""
    ends_with_visible_char = substring(text.cast("binary"), -1, 1).between(
        lit(b"!"), lit(b"~")
    )
    stripped = btrim(text, lit(WHITE_SPACE))
    return when(
        _starts_with_visible_char(text) & ends_with_visible_char, text
    ).otherwise(stripped)


def has_content(text: Column) -> Column:
    """Return whether `text` contains a non-whitespace character. Never returns null."""
    return text.isNotNull() & (
        _starts_with_visible_char(text) | (ltrim(text, lit(WHITE_SPACE)) != "")
    )


def content(text: Column) -> Column:
    """Return the stripped text, or null if it is blank."""
    return when(has_content(text), strip(text))


def lower_case(text: Column) -> Column:
    """Lower-case `text`, mapping Latin-1 directly because each JVM takes seconds to load ICU's tables."""
    latin1_lowered = translate(text, _LATIN1_UPPERCASE, _LATIN1_UPPERCASE.lower())
    return when(text.rlike(r"^[\x00-\xFF]*\z"), latin1_lowered).otherwise(lower(text))


def is_digits(text: Column) -> Column:
    return text.rlike(r"^\d+\z")


def remove_punctuation(text: Column) -> Column:
    """Remove common digit separators from `text`. Literal replacement is much faster than a regex."""
    return reduce(lambda acc, separator: replace(acc, lit(separator)), ".,/-: ", text)


def extract_digits(text: Column) -> Column:
    """Extract the ASCII digits of `text`, in order. Fastest when applied after `remove_punctuation`."""
    return when(is_digits(text), text).otherwise(regexp_replace(text, r"\D+", ""))


def has_letter(text: Column) -> Column:
    """Return whether `text` contains an ASCII letter."""
    return text.between("A", "Z") | text.rlike(f"[{ascii_letters}]")


def has_leading_zero(text: Column) -> Column:
    """Return whether `text` starts with 0 and another digit. Relies on ``:`` following ``9`` in ASCII."""
    return (text >= "00") & (text < "0:")
