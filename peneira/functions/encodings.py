"""Detect a text file's encoding from its full contents and decode it without raising errors."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    is_valid_utf8,
    least,
    length,
    lit,
    make_valid_utf8,
    regexp_replace,
    struct,
    substr,
    substring,
    translate,
    when,
)

from peneira.functions.fields import Fields, ColumnAccessor
from peneira.functions.verdicts import safe_ratio

ENCODINGS = ("utf-8-sig", "utf-8", "cp1252", "latin1")
UTF8_BYTE_ORDER_MARK = b"\xef\xbb\xbf"
# A non-UTF-8 file is treated as cp1252 unless its ratio of invalid bytes exceeds this threshold.
MAX_CP1252_INVALID_RATIO = 0.02

# Control characters other than tab, LF and CR, and the bytes that cp1252 leaves undefined.
_CONTROL_CHARS = "".join(chr(code) for code in range(32) if chr(code) not in "\t\n\r")
_UNDEFINED_IN_CP1252 = "\x81\x8d\x8f\x90\x9d"
# The only byte range where cp1252 differs from Latin-1.
_WINDOWS_RANGE = bytes(range(0x80, 0xA0))


def _build_char_class(characters: str) -> str:
    """Build a regex character class that lists each character explicitly.

    Java matches listed characters with a lookup table, but checks ranges one at a time.
    """
    return "[" + "".join(f"\\x{{{ord(character):X}}}" for character in characters) + "]"


def _count_chars(text: Column, characters: str) -> Column:
    n_removed = length(text) - length(
        regexp_replace(text, f"{_build_char_class(characters)}+", "")
    )
    return when(text.rlike(_build_char_class(characters)), n_removed).otherwise(0)


def _decode_latin1(data: Column) -> Column:
    return F.decode(data, "ISO-8859-1")


def has_byte_order_mark(data: Column) -> Column:
    return substring(data, 1, len(UTF8_BYTE_ORDER_MARK)) == lit(UTF8_BYTE_ORDER_MARK)


def is_utf8(data: Column) -> Column:
    return is_valid_utf8(data.cast("string"))


def is_single_byte(data: Column) -> Column:
    """Return whether the data is plain ASCII. Assumes valid UTF-8 input."""
    return length(data.cast("string")) == length(data)


def count_control_bytes(data: Column) -> Column:
    return _count_chars(_decode_latin1(data), _CONTROL_CHARS)


def count_invalid_cp1252_bytes(data: Column) -> Column:
    return _count_chars(_decode_latin1(data), _CONTROL_CHARS + _UNDEFINED_IN_CP1252)


def choose_encoding(file: ColumnAccessor) -> Column:
    """Return struct(encoding, confidence) based on `has_mark`, `is_utf8`, `is_ascii` and three byte counts."""

    def build_candidate(encoding: str, confidence: Column | float) -> Column:
        return struct(
            lit(encoding).alias("encoding"), lit(confidence).alias("confidence")
        )

    invalid_ratio = safe_ratio(file.n_against_cp1252, file.n_bytes)
    return (
        when(file.has_mark, build_candidate("utf-8-sig", 1.0))
        .when(file.is_ascii, build_candidate("cp1252", 0.6))
        .when(file.is_utf8, build_candidate("utf-8", 0.95))
        .when(
            invalid_ratio <= MAX_CP1252_INVALID_RATIO,
            build_candidate("cp1252", 1 - invalid_ratio),
        )
        .otherwise(
            build_candidate(
                "latin1", least(lit(0.5), 1 - safe_ratio(file.n_controls, file.n_bytes))
            )
        )
    )


def strip_byte_order_mark(data: Column) -> Column:
    without_bom = substr(data, lit(len(UTF8_BYTE_ORDER_MARK) + 1))
    return when(has_byte_order_mark(data), without_bom).otherwise(data)


def decode(data: Column, encoding: Column) -> Column:
    """Decode bytes to text, replacing undecodable bytes with U+FFFD.

    Spark only decodes cp1252 with a legacy setting enabled, so it is translated from Latin-1 instead.
    """
    latin1_text = _decode_latin1(data)
    chars_to_remap = _WINDOWS_RANGE.decode("latin1")
    cp1252_text = translate(
        latin1_text, chars_to_remap, _WINDOWS_RANGE.decode("cp1252", "replace")
    )
    return (
        when(encoding.startswith("utf-8"), make_valid_utf8(data.cast("string")))
        .when(is_utf8(data) & is_single_byte(data), data.cast("string"))
        .when(
            (encoding == "latin1")
            | ~latin1_text.rlike(_build_char_class(chars_to_remap)),
            latin1_text,
        )
        .otherwise(cp1252_text)
    )


def count_invalid_chars(text: Column) -> Column:
    """Count the replacement and control characters in decoded text."""
    return _count_chars(text, _CONTROL_CHARS + "\N{REPLACEMENT CHARACTER}")


# Derived from the `file_bytes` column.
DECODING_FIELDS: Fields = {
    "n_bytes": lambda file: length(file.file_bytes),
    "has_mark": lambda file: has_byte_order_mark(file.file_bytes),
    "is_utf8": lambda file: is_utf8(file.file_bytes),
    "is_ascii": lambda file: file.is_utf8 & is_single_byte(file.file_bytes),
    "n_against_cp1252": lambda file: when(
        ~file.is_utf8, count_invalid_cp1252_bytes(file.file_bytes)
    ),
    "n_controls": lambda file: when(
        file.n_against_cp1252 > 0, count_control_bytes(file.file_bytes)
    ),
    "encoding_choice": choose_encoding,
    "encoding": lambda file: file.encoding_choice.encoding,
    "encoding_confidence": lambda file: file.encoding_choice.confidence,
    "payload": lambda file: strip_byte_order_mark(file.file_bytes),
    "text": lambda file: decode(file.payload, file.encoding),
}
