"""Reference implementation of value parsing, validation, type inference and column profiling."""

import re
from collections import Counter
from datetime import datetime
from decimal import ROUND_HALF_UP, Context, Decimal
from functools import cache
from typing import NamedTuple

WHITESPACE = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and c not in "\x1c\x1d\x1e\x1f"
)
EXACT_DECIMAL_CONTEXT = Context(prec=100_000, rounding=ROUND_HALF_UP)
NUMERIC_SHAPES = {
    "INTEGER_PLAIN": r"\d+",
    "DECIMAL_COMMA": r"(\d{1,3}(\.\d{3})*|\d+),\d+",
    "MULTI_DOT_GROUPED": r"\d{1,3}(\.\d{3}){2,}",
    "SINGLE_DOT_3DIGITS": r"\d{1,3}\.\d{3}",
    "SINGLE_DOT_OTHER_DIGITS": r"\d+\.\d+",
}
DATE_FORMATS = [
    "dd/MM/yyyy",
    "dd-MM-yyyy",
    "yyyy-MM-dd",
    "dd/MM/yyyy HH:mm:ss",
    "yyyy-MM-dd HH:mm:ss",
    "dd-MM-yyyy HH:mm:ss",
    "dd/MM/yy",
]
INTEGER_BIT_WIDTHS = {"SMALLINT": 16, "INTEGER": 32, "BIGINT": 64}
KNOWN_TYPES = {
    *INTEGER_BIT_WIDTHS,
    "BOOLEAN",
    "NUMERIC",
    "DATE",
    "TIMESTAMP",
    "VARCHAR",
}


class Type(NamedTuple):
    name: str
    precision: int | None = None
    scale: int | None = None
    length: int | None = None
    is_identifier: bool = False
    kind: str | None = None

    def readable(self):
        return self._replace(
            name=self.name if self.name in KNOWN_TYPES else "TEXT",
            is_identifier=bool(self.is_identifier),
        )

    @property
    def ddl(self):
        if self.name == "VARCHAR":
            return f"VARCHAR({self.length or 255})"
        if self.name == "NUMERIC" and self.precision:
            return f"NUMERIC({self.precision},{self.scale or 0})"
        return self.name


def strip(text):
    return None if text is None else text.strip(WHITESPACE)


def get_non_blank_values(cells):
    return [value for cell in cells if (value := strip(cell))]


def digits(text):
    return re.sub("[^0-9]", "", text)


def has_letter(values):
    return any(re.search("[A-Za-z]", value) for value in values)


@cache
def split_sign(cell):
    """Return (core, is_negative, shape), where core omits the sign, whitespace, and currency and percent symbols."""
    if cell is None:
        return None, False, "EMPTY"
    text, is_negative = strip(cell), True
    if text.endswith("-"):
        text = text[:-1]
    elif text.startswith("(") and text.endswith(")"):
        text = text[1:-1]
    elif text.startswith("-"):
        text = text[1:]
    else:
        is_negative = False
    core = "".join(c for c in text if c not in "R$€%" + WHITESPACE)
    if core.lower() in ("", "nan", "none", "null", "-", "--"):
        return core, is_negative, "EMPTY"
    for shape, pattern in NUMERIC_SHAPES.items():
        if re.fullmatch(pattern, core, re.ASCII):
            return core, is_negative, shape
    return (
        core,
        is_negative,
        "MALFORMED" if "," in core or "." in core else "NOT_NUMERIC_SHAPED",
    )


def count_convention_evidence(cells):
    """Count numeric cells by the number convention they imply, returning (n_br, n_iso, n_undecided)."""
    shape_counts = Counter(split_sign(cell)[2] for cell in cells)
    return (
        shape_counts["DECIMAL_COMMA"] + shape_counts["MULTI_DOT_GROUPED"],
        shape_counts["SINGLE_DOT_OTHER_DIGITS"],
        shape_counts["INTEGER_PLAIN"] + shape_counts["SINGLE_DOT_3DIGITS"],
    )


def convention(cells, guess=True):
    n_br, n_iso, n_undecided = count_convention_evidence(cells)
    if n_iso:
        return "CONFLICT" if n_br else "ISO"
    return "BR" if n_br or (n_undecided and guess) else "UNKNOWN"


def number_text(cell, column_convention):
    core, is_negative, shape = split_sign(cell)
    number_format = column_convention if shape == "SINGLE_DOT_3DIGITS" else shape
    if number_format == "INTEGER_PLAIN":
        text = core.lstrip("0") or "0"
    elif number_format in ("DECIMAL_COMMA", "MULTI_DOT_GROUPED", "BR"):
        text = core.replace(".", "").replace(",", ".")
    elif number_format in ("SINGLE_DOT_OTHER_DIGITS", "ISO"):
        text = core
    else:
        return None
    return "-" + text if is_negative and text != "0" else text


def format_decimal(number):
    return "0" if number == 0 else format(number.normalize(EXACT_DECIMAL_CONTEXT), "f")


def fits_bits(text, bits):
    return "." not in text and -(2 ** (bits - 1)) <= Decimal(text) < 2 ** (bits - 1)


def infer_numeric_type(cells):
    """Return (n_numbers, type, confidence), or None if no cell parses as a number."""
    column_convention = convention(cells)
    numbers = [text for cell in cells if (text := number_text(cell, column_convention))]
    if not numbers:
        return None
    for type_name, bits in INTEGER_BIT_WIDTHS.items():
        if all(fits_bits(text, bits) for text in numbers):
            return len(numbers), Type(type_name), 0.9
    parts = [text.lstrip("-").partition(".") for text in numbers]
    scale = max(len(part[2]) for part in parts)
    return (
        len(numbers),
        Type("NUMERIC", max(len(part[0]) for part in parts) + scale, scale),
        0.9 if scale else 0.8,
    )


def weighted_sum(text, weights):
    return sum(int(digit) * weight for digit, weight in zip(text, weights))


def is_cpf(text):
    if len(text) != 11 or len(set(text)) == 1:
        return False
    return all(
        weighted_sum(text, range(pos + 1, 1, -1)) * 10 % 11 % 10 == int(text[pos])
        for pos in (9, 10)
    )


def is_cnpj(text):
    if len(text) != 14 or len(set(text)) == 1:
        return False
    remainders = {
        pos: weighted_sum(text[:pos][::-1], [2, 3, 4, 5, 6, 7, 8, 9] * 2) % 11
        for pos in (12, 13)
    }
    return all(
        int(text[pos]) == (0 if remainder < 2 else 11 - remainder)
        for pos, remainder in remainders.items()
    )


def compute_ean_check_digit(text):
    return (
        -weighted_sum(text[-2::-1], [3, 1] * 7) % 10
        if len(text) in (8, 12, 13, 14)
        else None
    )


def is_ean(text):
    return str(compute_ean_check_digit(text)) == text[-1:]


def usual_digits(values):
    """Return the digits of values with the dominant digit count, or [] if the column cannot be an identifier."""
    if not values or has_letter(values):
        return []
    for length in (8, 11, 12, 13, 14):
        candidates = [text for value in values if len(text := digits(value)) == length]
        if len(candidates) * 100 >= len(values) * 98:
            return candidates
    return []


def identifier(values):
    """Return (kind, n_digits, valid_rate) for a CPF, CNPJ or EAN column, otherwise None."""
    candidates = usual_digits(values)
    for kind, validator, min_valid_percent in (
        ("CPF", is_cpf, 10),
        ("CNPJ", is_cnpj, 10),
        ("EAN", is_ean, 50),
    ):
        n_valid = sum(map(validator, candidates))
        if candidates and n_valid * 100 >= len(candidates) * min_valid_percent:
            return kind, len(candidates[0]), n_valid / len(candidates)
    return None


def detect_boolean(values, col_name):
    """Return (evidence, confidence) for a boolean column, otherwise None."""
    tokens = {value.lower() for value in values}
    vocabularies = ["s n", "sim nao não", "true false", "verdadeiro falso", "y n"]
    if tokens and any(tokens <= set(vocabulary.split()) for vocabulary in vocabularies):
        return "vocabulary", 0.9
    if tokens == {"0", "1"} and any(
        hint in col_name for hint in "ativo flag possui indicador is_ tem_".split()
    ):
        return "name_hint", 0.6
    return None


def is_numeric(values):
    return (
        bool(values)
        and sum(count_convention_evidence(values)) * 100 >= len(values) * 95
    )


def detect_code(values, col_name):
    if (
        not is_numeric(values)
        or infer_numeric_type(values)[1].name not in INTEGER_BIT_WIDTHS
    ):
        return None
    cores = [split_sign(value)[0] for value in values]
    if not any(re.match("0[0-9]", core) for core in cores):
        return None
    if len(set(map(len, cores))) > 1 and len(set(values)) * 2 > len(values):
        return "variable_width"
    return (
        "name_hint"
        if set(col_name.split("_")) & {"cod", "codigo", "unb", "pag", "oper"}
        else None
    )


@cache
def moment(value, date_format):
    if date_format is None or re.sub("[0-9]", "0", value) != re.sub(
        "[a-zA-Z]", "0", date_format
    ):
        return None
    components = {
        symbol: "".join(c for c, f in zip(value, date_format) if f == symbol)
        for symbol in "yMdHms"
    }
    if len(components["y"]) == 2:
        components["y"] = "20" + components["y"]
    try:
        return datetime(*(int(text or 0) for text in components.values()))
    except ValueError:
        return None


def detect_date_format(values):
    """Return (best_format, n_parsed, date_type) for the format that parses the most values."""
    parsed = {
        fmt: [timestamp for value in values if (timestamp := moment(value, fmt))]
        for fmt in DATE_FORMATS
    }
    best_format = max(DATE_FORMATS, key=lambda fmt: len(parsed[fmt]))
    if not parsed[best_format]:
        return None, 0, None
    date_type = (
        "DATE"
        if all(
            timestamp.time() == datetime.min.time() for timestamp in parsed[best_format]
        )
        else "TIMESTAMP"
    )
    return (
        best_format,
        len(parsed[best_format]),
        date_type if len(parsed[best_format]) * 100 >= len(values) * 95 else None,
    )


def infer_type(values, col_name):
    """Infer a column's type from its values and name, returning (type, confidence)."""
    if not values:
        return Type("TEXT"), 0.0
    max_length = max(map(len, values))
    if detected := identifier(values):
        kind, n_digits, valid_rate = detected
        return (
            Type(
                "VARCHAR",
                length=max_length if kind == "EAN" else n_digits,
                is_identifier=True,
                kind=kind,
            ),
            valid_rate,
        )
    if detected := detect_boolean(values, col_name):
        return Type("BOOLEAN"), detected[1]
    if is_numeric(values):
        if convention(values) == "CONFLICT":
            return Type("TEXT"), 0.3
        return (
            (Type("TEXT", is_identifier=True), 0.6)
            if detect_code(values, col_name)
            else infer_numeric_type(values)[1:]
        )
    if date_type := detect_date_format(values)[2]:
        return Type(date_type), 0.85
    return Type("VARCHAR", length=255) if max_length <= 255 else Type("TEXT"), 0.5


def widen(old, new):
    if old is None:
        return new
    type_names = {old.name, new.name}
    if type_names == {"VARCHAR"}:
        length = max(old.length or 0, new.length or 0)
        return Type(
            "VARCHAR",
            None,
            None,
            length,
            old.is_identifier or new.is_identifier,
            old.kind or new.kind,
        )
    if "NUMERIC" in type_names and type_names <= {"NUMERIC", *INTEGER_BIT_WIDTHS}:
        scale = max(
            col_type.scale or 0 for col_type in (old, new) if col_type.name == "NUMERIC"
        )
        integer_digits = [
            (
                len(str(2 ** (INTEGER_BIT_WIDTHS[col_type.name] - 1)))
                if col_type.name in INTEGER_BIT_WIDTHS
                else (col_type.precision or 0) - (col_type.scale or 0)
            )
            for col_type in (old, new)
        ]
        return Type("NUMERIC", max(0, *integer_digits) + scale, scale)
    if len(type_names) == 1:
        return new
    if type_names <= set(INTEGER_BIT_WIDTHS):
        return Type(max(type_names, key=INTEGER_BIT_WIDTHS.get))
    return Type("TIMESTAMP" if type_names == {"DATE", "TIMESTAMP"} else "TEXT")


def convert(value, target_type, column_convention, date_format):
    """Convert a stripped, non-blank value to `target_type` and return (typed_value, failure)."""
    if target_type.name == "BOOLEAN":
        for result, tokens in (
            ("true", "s sim true verdadeiro y 1"),
            ("false", "n nao não false falso 0"),
        ):
            if value.lower() in tokens.split():
                return result, None
        return None, "not_boolean"
    if target_type.name in ("DATE", "TIMESTAMP"):
        timestamp = moment(value, date_format)
        return (
            (str(timestamp.date() if target_type.name == "DATE" else timestamp), None)
            if timestamp
            else (None, "not_date")
        )
    if target_type.name in ("VARCHAR", "TEXT"):
        if target_type.is_identifier:
            return digits(value) or value, None
        too_long = target_type.name == "VARCHAR" and 0 < (
            target_type.length or 0
        ) < len(value)
        return (None, "too_long") if too_long else (value, None)

    text = number_text(value, column_convention)
    if target_type.name in INTEGER_BIT_WIDTHS:
        return (
            (format_decimal(Decimal(text)), None)
            if text and fits_bits(text, INTEGER_BIT_WIDTHS[target_type.name])
            else (None, "not_integer")
        )
    if text is None:
        return None, "not_numeric"
    if (target_type.precision or 0) <= 0:
        return format_decimal(Decimal(text)), None
    rounded = format_decimal(
        Decimal(text).quantize(
            Decimal(1).scaleb(-(target_type.scale or 0)), context=EXACT_DECIMAL_CONTEXT
        )
    )
    in_range = len(rounded.lstrip("-").partition(".")[0]) <= target_type.precision - (
        target_type.scale or 0
    )
    return (rounded, None) if in_range else (None, "out_of_range")


def detect_conversion_loss(
    value, typed_value, target_type, column_convention, date_format
):
    """Return the (kind, amount) of data loss from converting `value` to `typed_value`, or None."""
    if target_type.name == "NUMERIC":
        rounding_error = abs(
            EXACT_DECIMAL_CONTEXT.subtract(
                Decimal(number_text(value, column_convention)), Decimal(typed_value)
            )
        )
        return ("rounded", rounding_error) if rounding_error else None
    if target_type.name == "DATE" and moment(
        value, date_format
    ) != datetime.fromisoformat(typed_value):
        return "time_dropped", None
    if (
        target_type.name in ("VARCHAR", "TEXT")
        and target_type.is_identifier
        and digits(value)
        and has_letter([value])
    ):
        return "letters_dropped", None
    return None


def counts(cells):
    values = get_non_blank_values(cells)
    lengths = [len(value) for value in values] or [0]
    n_null = cells.count(None)
    n_blank = len(cells) - n_null - len(values)
    is_fixed_length = bool(values) and min(lengths) == max(lengths)
    return (
        len(cells),
        n_null,
        n_blank,
        len(values),
        len(set(values)),
        min(lengths),
        max(lengths),
        is_fixed_length,
    )


def profile_flags(cells):
    values = get_non_blank_values(cells)
    flags = [
        any(re.search(pattern, value) for value in values)
        for pattern in ("^0[0-9]", "[A-Za-z]", "[R$€]", "%")
    ]
    return *flags, sum(digits(value) == value for value in values) / (len(values) or 1)


def profile_shapes(cells):
    values = get_non_blank_values(cells)
    shape_counts = Counter(split_sign(value)[2] for value in values)
    n_comma = shape_counts["DECIMAL_COMMA"]
    n_dot = shape_counts["SINGLE_DOT_OTHER_DIGITS"]
    rates = [
        count / (len(values) or 1)
        for count in (
            sum(count_convention_evidence(values)),
            shape_counts["INTEGER_PLAIN"],
            n_comma + n_dot,
        )
    ]
    return (
        *rates,
        n_comma > 0,
        n_dot > 0,
        shape_counts["MULTI_DOT_GROUPED"] + shape_counts["SINGLE_DOT_3DIGITS"] > 0,
    )


def profile_column(cells):
    values = get_non_blank_values(cells)
    type_evidence = bool(detect_boolean(values, "")), detect_date_format(values)[1] / (
        len(values) or 1
    )
    return (
        *counts(cells),
        *profile_flags(cells),
        *profile_shapes(cells),
        *type_evidence,
        values[:6],
    )
