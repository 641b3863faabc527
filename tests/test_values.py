"""Tests for scalar column expressions: text, numbers, dates, check digits, headers and paths."""

import itertools
import random
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from peneira.functions import dates, identifiers, numbers, text
from peneira.functions.fields import derive_columns
from peneira.functions.headers import NAMING_FIELDS
from peneira.operators.number_parsing import CLASSIFYING_FIELDS, PARSING_FIELDS
from peneira.operators.schemas import with_target_table
from tests.brute_force import values
from tests.comparison import assert_same_rows, collect_rows
from tests.frames import apply_column_function, create_df


def test_strip_removes_exactly_unicode_whitespace(spark):
    texts = [f"{c}a{c}b{c}" for c in map(chr, [*range(0x2100), 0x3000, 0xFEFF])] + [
        "",
        " ",
        "~~",
        "é",
    ]
    assert apply_column_function(spark, text.strip, texts) == {
        value: values.strip(value) for value in texts
    }


def test_lower_case_follows_unicode(spark):
    texts = [*map(chr, range(0x250)), "AÇÃO", "ΟΔΟΣ Á"]
    assert apply_column_function(spark, text.lower_case, texts) == {
        value: value.lower() for value in texts
    }


def test_placeholders_and_zero_width_spaces_are_content(spark):
    expected = {
        None: False,
        "": False,
        " \t\xa0": False,
        "-": True,
        "nan": True,
        "\N{ZERO WIDTH SPACE}": True,
    }
    assert apply_column_function(spark, text.has_content, expected) == expected


def test_derived_columns_resolve_in_definition_order(spark):
    fields = {
        "a": lambda row: row.id + 1,
        "b": lambda row: row.a + row.id,
        "id": lambda row: row.id * 100,
    }
    derived_df = derive_columns(spark.range(5, 6), fields | {"c": lambda row: row.id})
    assert collect_rows(derived_df.select("a", "b", "c")) == [(6, 11, 500)]


@pytest.mark.parametrize(
    ("convention", "expected"),
    [
        (
            "BR",
            {
                "6": "6",
                "6,50": "6.50",
                "6.000": "6000",
                "1.250.000,75": "1250000.75",
                "0006000": "6000",
            },
        ),
        (
            "BR",
            {
                "R$ 6.000,00": "6000.00",
                "(1.234,56)": "-1234.56",
                "7,00-": "-7.00",
                "12,5%": "12.5",
                "-0": "0",
            },
        ),
        ("BR", {"000075,00": "000075.00", "0.123": "0123", "9" * 60: "9" * 60}),
        (
            "BR",
            dict.fromkeys(
                [
                    "+5",
                    "(-5)",
                    "(5)-",
                    "-5-",
                    "R$ -5",
                    "1,2,3",
                    "12.34,5",
                    "ABC123",
                    "-",
                    "nan",
                ]
            ),
        ),
        ("ISO", {"6.000": "6.000", "1234.56": "1234.56"}),
        ("CONFLICT", {"6.000": None, "6,5": "6.5", "6.5": "6.5"}),
    ],
)
def test_numbers_are_parsed_using_column_convention(spark, convention, expected):
    cells_df = create_df(
        spark,
        "value string, convention string",
        [(value, convention) for value in expected],
    )
    assert (
        dict(
            collect_rows(
                derive_columns(cells_df, PARSING_FIELDS).select("value", "number_text")
            )
        )
        == expected
    )


def test_number_classification_and_parsing_match_reference_for_short_strings(spark):
    tokens = ["0", "12", "345", ".", ",", "-", "(", ")", "R ", "x"]
    texts = {
        "".join(parts).strip()
        for n in range(5)
        for parts in itertools.product(tokens, repeat=n)
    }
    texts |= {
        "".join(parts) for parts in itertools.product(["7", "000", ".", ","], repeat=7)
    }
    cells_df = create_df(
        spark,
        "raw string, value string, convention string",
        [(value, value, "BR") for value in texts],
    )
    shapes_df = derive_columns(cells_df, CLASSIFYING_FIELDS).select(
        "raw", "core", "is_negative", numbers.shape_name(col("shape"))
    )
    assert_same_rows(shapes_df, [(value, *values.split_sign(value)) for value in texts])
    parsed_df = derive_columns(cells_df, PARSING_FIELDS).select("raw", "number_text")
    assert_same_rows(
        parsed_df, [(value, values.number_text(value, "BR")) for value in texts]
    )


def test_string_rounding_matches_decimal_rounding(spark):
    integer_parts = ["0", "4", "5", "09", "95", "999", "9" * 50]
    fractions = ["", ".0", ".4", ".5", ".049", ".995", ".99949"]
    cases = [
        (integer_part + fraction, places)
        for integer_part in integer_parts
        for fraction in fractions
        for places in range(-4, 6)
    ]
    rounded_df = derive_columns(
        create_df(spark, "magnitude string, places int", cases), numbers.ROUNDING_FIELDS
    )
    expected = [
        (
            number,
            places,
            values.format_decimal(
                Decimal(number).quantize(
                    Decimal(1).scaleb(-places), context=values.EXACT_DECIMAL_CONTEXT
                )
            ),
        )
        for number, places in cases
    ]
    assert_same_rows(
        rounded_df.select(
            "magnitude", "places", numbers.strip_redundant_zeros(col("rounded"))
        ),
        expected,
    )


def test_date_format_detection_requires_valid_calendar_date(spark):
    date_parts = [
        (f"{d:02}", f"{m:02}", year)
        for d in range(33)
        for m in range(14)
        for year in ("2023", "2024")
    ]
    date_parts += [
        (d, "02", f"{year:04}") for d in ("28", "29") for year in range(2401)
    ]
    texts = {
        value
        for d, m, y in date_parts
        for value in (f"{d}/{m}/{y}", f"{y}-{m}-{d}", f"{d}/{m}/{y[2:]}")
    }
    texts |= {
        f"31-12-9999{time}"
        for time in (
            "",
            " 23:59:59",
            " 24:00:00",
            " 10:60:00",
            " 10:00",
            "T10:00:00",
            "\n",
        )
    }
    expected = {
        value: next(
            (name for name in values.DATE_FORMATS if values.moment(value, name)), None
        )
        for value in texts
    }
    assert (
        apply_column_function(
            spark, lambda value: dates.get_format_name(dates.format_index(value)), texts
        )
        == expected
    )


@pytest.mark.parametrize(("kind", "length"), identifiers.IDENTIFIER_FORMATS)
def test_check_digits(spark, kind, length):
    # Synthetic identifiers: each random prefix with all 100 two-digit suffixes, plus repeated-digit values.
    prefixes = [
        "".join(random.Random(seed).choices("0123456789", k=length - 2))
        for seed in range(40)
    ]
    texts = [f"{prefix}{suffix:02}" for prefix in prefixes for suffix in range(100)] + [
        str(d) * length for d in range(10)
    ]
    reference_validator = {
        "CPF": values.is_cpf,
        "CNPJ": values.is_cnpj,
        "EAN": values.is_ean,
    }[kind]
    actual = apply_column_function(
        spark,
        lambda digits: identifiers.IDENTIFIER_VALIDATORS[kind](
            identifiers.pack_digits(digits)
        ),
        texts,
    )
    assert actual == {value: reference_validator(value) for value in texts}
    assert sum(actual.values()) >= len(prefixes)


def test_headers_are_normalized_to_unique_column_names(spark):
    cases = [
        ([" COD_PDV ", "Código Cliente"], ["cod_pdv", "código_cliente"]),
        (["Taxa %", "Nº\xa0 Pedido"], ["taxa_", "nº_pedido"]),
        (
            ["", None, "Unnamed: 2", " NaN"],
            [f"coluna_sem_nome_{pos}" for pos in range(4)],
        ),
        (["a", "a_2", "A ", "a_2", "a"], ["a", "a_2", "a_3", "a_2_2", "a_4"]),
        ([], []),
    ]
    headers_df = create_df(spark, "headers array<string>", [case[:1] for case in cases])
    assert_same_rows(
        derive_columns(headers_df, NAMING_FIELDS).select("headers", "col_names"), cases
    )


def test_target_table_name_is_derived_from_folder(spark):
    expected = {
        "filial/Pedidos Diários/01.csv": "t_pedidos_diários",
        "a/Metas (Equipe)/b.xlsx": "t_metas__equipe_",
        "Solto 1.5.csv": "t_solto_1_5",
        "a//sem-ponto": "t_sem_ponto",
    }
    files_df = create_df(spark, "file_path string", [(path,) for path in expected])
    assert dict(collect_rows(with_target_table(files_df))) == expected
