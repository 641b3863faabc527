"""Boolean parsing for Portuguese and English yes/no values."""

from pyspark.sql import Column
from pyspark.sql.functions import octet_length, when

from peneira.functions.text import first_match, lower_case

# Lowercase words that parse as true and false.
TRUE_WORDS = ("s", "sim", "true", "verdadeiro", "y", "1")
FALSE_WORDS = ("n", "nao", "não", "false", "falso", "0")

# A column is inferred as boolean if all its values belong to one of these sets.
VOCABULARIES = (
    ("s", "n"),
    ("sim", "nao", "não"),
    ("true", "false"),
    ("verdadeiro", "falso"),
    ("y", "n"),
)
# A 0/1 column is inferred as boolean only if its name contains one of these substrings.
FLAG_NAME_HINTS = ("ativo", "flag", "possui", "indicador", "is_", "tem_")

_MAX_WORD_BYTES = max(len(word.encode()) for word in TRUE_WORDS + FALSE_WORDS)


def normalize_boolean_candidate(value: Column) -> Column:
    """Lowercase the value, or return null if it clearly cannot be a boolean word."""
    is_short_word = (value >= "A") & (octet_length(value) <= _MAX_WORD_BYTES)
    return when(is_short_word, lower_case(value)).when(octet_length(value) == 1, value)


def to_boolean(word: Column) -> Column:
    """Parse a lowercase word as a boolean, or return null if it is not recognized."""
    return when(word.isin(*TRUE_WORDS), True).when(word.isin(*FALSE_WORDS), False)


def vocabulary_bitmask(word: Column) -> Column:
    """Return a bitmask of the vocabularies that contain the word.

    A bitwise AND over a column gives the vocabularies that contain all its values.
    """
    masks: dict[str, int] = {}
    for index, vocabulary in enumerate(VOCABULARIES):
        for entry in vocabulary:
            masks[entry] = masks.get(entry, 0) | 1 << index
    return first_match(
        (word == entry, mask) for entry, mask in masks.items()
    ).otherwise(0)


def is_flag_name(col_name: Column) -> Column:
    return col_name.rlike("|".join(FLAG_NAME_HINTS))
