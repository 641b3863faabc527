"""Check digit validation for Brazilian tax IDs (CPF, CNPJ) and barcodes (EAN), and detection of other codes.

The validators take *packed* digits: a single integer with four bits per digit (binary-coded decimal).
Digits are extracted with a shift and a mask, so checksums run as integer arithmetic in generated code.
"""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    conv,
    lit,
    octet_length,
    pmod,
    shiftright,
    split,
    when,
)

CPF_LENGTH = 11
CNPJ_LENGTH = 14
EAN_LENGTHS = (8, 12, 13, 14)
# (identifier kind, digit count) pairs, in the order they are tested against a column.
IDENTIFIER_FORMATS = (
    ("CPF", CPF_LENGTH),
    ("CNPJ", CNPJ_LENGTH),
    *(("EAN", n) for n in EAN_LENGTHS),
)
IDENTIFIER_LENGTHS = tuple(sorted({length for _, length in IDENTIFIER_FORMATS}))

# Left-to-right weights for the digits preceding the last check digit. The first check digit of a
# CPF or CNPJ uses the same weights without the leading one.
CPF_WEIGHTS = (11, 10, 9, 8, 7, 6, 5, 4, 3, 2)
CNPJ_WEIGHTS = (6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)
EAN_WEIGHTS = (3, 1, 3, 1, 3, 1, 3, 1, 3, 1, 3, 1, 3)

# Column name tokens indicating that zero-padded integers are codes.
CODE_NAME_HINTS = ("cod", "codigo", "unb", "pag", "oper")


def pack_digits(digits: Column) -> Column:
    """Pack a digit string by parsing it as hexadecimal. Return 0 if its length is not in `IDENTIFIER_LENGTHS`."""
    has_known_length = octet_length(digits).isin(*IDENTIFIER_LENGTHS)
    return coalesce(when(has_known_length, conv(digits, 16, 10).cast("bigint")), lit(0))


def _digit_at(packed: Column, offset_from_right: int) -> Column:
    return shiftright(packed, 4 * offset_from_right).bitwiseAND(15)


def _weighted_digit_sum(
    packed: Column, check_digit_offset: int, weights: Sequence[int]
) -> Column:
    indexed_weights = enumerate(reversed(weights), start=check_digit_offset + 1)
    return reduce(
        add, (_digit_at(packed, offset) * weight for offset, weight in indexed_weights)
    )


def is_repeated_digit(packed: Column, length: int) -> Column:
    return packed % int("1" * length, 16) == 0


def _has_valid_tax_check_digits(packed: Column, weights: Sequence[int]) -> Column:
    """Validate both check digits of a CPF or CNPJ. Each must equal ``weighted_sum * 10 % 11 % 10``."""
    is_first_valid = _weighted_digit_sum(
        packed, 1, weights[1:]
    ) * 10 % 11 % 10 == _digit_at(packed, 1)
    is_second_valid = _weighted_digit_sum(
        packed, 0, weights
    ) * 10 % 11 % 10 == _digit_at(packed, 0)
    return (
        is_first_valid & is_second_valid & ~is_repeated_digit(packed, len(weights) + 1)
    )


def is_cpf(packed: Column) -> Column:
    """Return whether 11 packed digits form a valid CPF (individual tax ID)."""
    return _has_valid_tax_check_digits(packed, CPF_WEIGHTS)


def is_cnpj(packed: Column) -> Column:
    """Return whether 14 packed digits form a valid CNPJ (company tax ID)."""
    return _has_valid_tax_check_digits(packed, CNPJ_WEIGHTS)


def ean_check_digit(packed: Column) -> Column:
    """Compute the expected check digit for an EAN barcode of any supported length."""
    return pmod(-_weighted_digit_sum(packed, 0, EAN_WEIGHTS), lit(10))


def is_ean(packed: Column) -> Column:
    return ean_check_digit(packed) == _digit_at(packed, 0)


IDENTIFIER_VALIDATORS = {"CPF": is_cpf, "CNPJ": is_cnpj, "EAN": is_ean}


def is_code_name(col_name: Column) -> Column:
    return arrays_overlap(split(col_name, "_"), lit(list(CODE_NAME_HINTS)))
