"""Tests for the whole-file CSV, block-based CSV and workbook readers. All corrupt data is synthetic."""

import random
import zipfile
from collections import Counter, defaultdict
from unittest.mock import patch

import pytest
from pyspark.sql.functions import isnull, substring_index, url_decode

from peneira import Folder
from peneira.sources.csv_files import read_csv_records, decode_files, detect_csv_formats
from peneira.sources.large_csv import read_large_csv
from peneira.sources.workbooks import read_worksheet, read_workbook_records
from tests.brute_force import files
from tests.comparison import assert_same_rows, collect_rows
from tests.frames import create_files_df
from tests.made_up_files import RawCell, build_csv_bytes, build_workbook_bytes


def create_csv_files_df(spark, contents):
    return create_files_df(spark, *(("a.csv", 1, content) for content in contents))


def generate_random_contents(tokens, count, max_tokens):
    rng = random.Random(1)
    return [
        b"".join(rng.choices(tokens, k=rng.randint(0, max_tokens)))
        for _ in range(count)
    ]


def test_detects_encodings(spark):
    cases = [
        ("ação".encode("utf-8-sig"), "utf-8-sig", 1.0, "ação"),
        ("ação".encode(), "utf-8", 0.95, "ação"),
        (b"plain", "cp1252", 0.6, "plain"),
        ("São € 5".encode("cp1252"), "cp1252", 1.0, "São € 5"),
        (b"\x81\x8d\xe9", "latin1", 0.5, "\x81\x8dé"),
        (b"x" * 49 + b"\x81", "cp1252", 0.98, "x" * 49 + "\N{REPLACEMENT CHARACTER}"),
        (b"x" * 1_100_000 + "é".encode(), "utf-8", 0.95, "x" * 1_100_000 + "é"),
    ]
    decoded_df = decode_files(create_csv_files_df(spark, [case[0] for case in cases]))
    assert_same_rows(
        decoded_df.select("file_bytes", "encoding", "encoding_confidence", "text"),
        cases,
    )


def test_decoding_random_bytes_matches_python_reference(spark):
    tokens = [
        b"\xef\xbb\xbf",
        b"a" * 60,
        *(bytes([byte]) for byte in b"\x00\x80\x81\x9f\xa0\xc2\xe0\xed\xf0\xf4\xff"),
    ]
    contents = generate_random_contents(tokens, 4000, 6)
    decoded_df = decode_files(create_csv_files_df(spark, contents)).select(
        "file_bytes", "encoding", "encoding_confidence", "text"
    )
    assert_same_rows(
        decoded_df,
        [(data, *files.encoding(data), files.decode(data)) for data in contents],
    )


def test_detects_delimiters(spark):
    cases = [
        ("a;b;c\n1,5;2,5;3\n", ";", 1.0, 3),
        ('nome,obs\n"SILVA, JOAO","x; y"\n', ",", 1.0, 2),
        ("Relatório\n\n \na|b\n1|2\n3|4", "|", 0.75, 2),
        ("a\tb\n" * 20 + "a;b;c\n" * 50, "\t", 1.0, 2),
        ("only\none\n", ";", 0.0, 1),
        ("", ";", 0.0, 0),
    ]
    formats_df = detect_csv_formats(
        create_csv_files_df(spark, [case[0] for case in cases])
    )
    assert_same_rows(
        formats_df.select(
            "text", "delimiter", "delimiter_confidence", "delimiter_choice.n_columns"
        ),
        cases,
    )


def test_records_are_padded_or_truncated_to_header_width(spark):
    text = 'a;b;c\r\n1;2;3;4\n\n5\r"x;""y""\r\nz";"";5" pipe'
    records_df = read_csv_records(
        create_csv_files_df(spark, [text, 'a;b\n"open;1', 'a;b\n"x"y;1'])
    )
    expected = enumerate(
        [
            ["a", "b", "c"],
            ["1", "2", "3"],
            ["5", None, None],
            ['x;"y"\r\nz', None, '5" pipe'],
        ],
        -1,
    )
    assert_same_rows(
        records_df.where("file_id = 0").select("row_no", "cells"), expected
    )
    assert_same_rows(
        records_df.where("problem is not null").select("file_id", "cells"),
        [(1, None), (2, None)],
    )


def test_parsing_random_text_matches_python_reference(spark):
    contents = generate_random_contents(
        [b"a", b"a", b" ", b";", b";", b",", b"\t", b"|", b'"', b'""', b"\r", b"\n"],
        5000,
        16,
    )
    files_df = create_csv_files_df(spark, contents)
    formats_df = detect_csv_formats(files_df).select(
        "file_id", "delimiter", "delimiter_confidence", "delimiter_choice.n_columns"
    )
    assert_same_rows(
        formats_df,
        [(n, *files.delimiter(data.decode())) for n, data in enumerate(contents)],
    )
    expected = [
        (n, *row)
        for n, data in enumerate(contents)
        for row in enumerate(files.csv_rows(data) or [], -1)
    ]
    assert_same_rows(
        read_csv_records(files_df)
        .where("row_no is not null")
        .select("file_id", "row_no", "cells"),
        expected,
    )


def test_very_long_fields_and_rows_do_not_overflow_the_stack(spark):
    rows = [['"'] * 20_000, ['a"\n' * 100_000] + ["b"] * 19_999]
    content = build_csv_bytes([rows[0]] * 20 + rows[1:])
    assert collect_rows(
        read_csv_records(create_csv_files_df(spark, [content]))
        .where("row_no = 19")
        .select("cells")
    ) == [(rows[1],)]


@pytest.fixture
def tiny_blocks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 700)
    session.conf.set("spark.sql.files.openCostInBytes", 1)
    return session


def read_by_spark(session, folder):
    file_name = url_decode(substring_index("source", "/", -1))
    return read_large_csv(session, [folder]).withColumn("file_path", file_name)


def read_by_spark_without_broadcast(session, folder):
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return read_by_spark(session, folder)


def read_by_folder(session, folder):
    source = Folder(session, folder, large_file_bytes=700, settle_seconds=0)
    return source.records(source.listing())


@pytest.mark.parametrize(
    "read", [read_by_spark, read_by_spark_without_broadcast, read_by_folder]
)
def test_block_read_matches_whole_file_read(tiny_blocks, tmp_path, read):
    rng = random.Random(3)

    def generate_rows(tokens):
        return [["id", "a", "b"]] * 20 + [
            [str(n), *("".join(rng.choices(tokens, k=rng.randint(0, 4))) for _ in "ab")]
            for n in range(150)
        ]

    plain_tokens = ["ação", " ", "€", ";"]
    multiline_tokens = ["é", '"', ";", ",", "\n", "\r\n", "\r", "\n\n"]
    contents = {
        "plain": build_csv_bytes(generate_rows(plain_tokens)),
        "windows": build_csv_bytes(
            generate_rows(plain_tokens), "|", "cp1252", "\n\n"
        ).rstrip(),
        "marked": build_csv_bytes(generate_rows(plain_tokens), ",", "utf-8-sig")
        + b"1,\xe9,2\r3,4,5",
        "line breaks [1]": build_csv_bytes(generate_rows(multiline_tokens)),
        "field over many blocks": build_csv_bytes(
            [
                *generate_rows(multiline_tokens),
                ["1", "x\n" * 1500, "2"],
                *generate_rows(multiline_tokens),
            ],
            ",",
        ),
        "left open": build_csv_bytes(generate_rows(plain_tokens)) + b'1;"x\n2;y\n',
        "text after quote": build_csv_bytes(generate_rows(multiline_tokens))
        + b'1;"x"y;2\n',
    }
    for name, content in contents.items():
        (tmp_path / f"{name}.csv").write_bytes(content)

    records_df = read(tiny_blocks, str(tmp_path))
    name = substring_index("file_path", ".", 1)
    actual_by_file = defaultdict(list)
    for file, *fields in collect_rows(
        records_df.select(
            name, "encoding", "row_no", "cells", "n_rows", isnull("problem")
        )
    ):
        actual_by_file[file].append(tuple(fields))
    for file, content in contents.items():
        encoding, reference_rows = (
            files.encoding(content)[0],
            files.csv_rows(content) or [],
        )
        expected = [
            (encoding, *row, len(reference_rows) - 1, True)
            for row in enumerate(reference_rows, -1)
        ]
        assert_same_rows(
            actual_by_file[file], expected or [(encoding, None, None, None, False)]
        )


def test_worksheet_cells_are_read_as_strings():
    rich_text_runs = '<r><t>Al</t></r><r><rPr/><t xml:space="preserve">íquota </t></r><rPh><t>hint</t></rPh>'
    cells = {
        " 0006000": " 0006000",
        "a_x000D_b": "a\rb",
        RawCell("><v>1.50</v>"): "1.50",
        RawCell('t="b"><v>0</v>'): "false",
        RawCell('s="1"><v>45656.999999</v>'): "2024-12-31 00:00:00",
        RawCell('s="1"><v>1e99</v>'): "1e99",
        RawCell('t="str"><f>A1</f><v>result</v>'): "result",
        RawCell(f't="inlineStr"><is>{rich_text_runs}</is>'): "Alíquota ",
    }
    rows = [[], list(cells), ["", RawCell('t="e"><v>#N/A</v>')], [None] * 27 + ["AB"]]
    assert read_worksheet(build_workbook_bytes({"Dados": rows})) == [
        dict(enumerate(cells.values())),
        {27: "AB"},
    ]


@pytest.mark.parametrize(
    ("is_1904", "moment"),
    [(False, "1900-04-09 12:00:00"), (True, "1904-04-10 12:00:00")],
)
def test_detects_custom_date_formats_in_both_date_systems(is_1904, moment):
    date_formats = [
        "dd/mm/yyyy",
        "[$-416]MMM-YY;@",
        'd" de "mmmm',
        "hh:mm",
        '"a;b" d',
        r"yyyy\-mm",
    ]
    non_date_formats = [
        "General",
        "#,##0.00",
        '0 "dias"',
        r"0\h",
        "[Red]0;[Red]d",
        "[h]:mm:ss",
        "[MM]:ss",
        "0.00E+00",
    ]
    row = [
        RawCell(f's="{style}"><v>100.5</v>')
        for style, _ in enumerate(date_formats + non_date_formats, 2)
    ]
    [actual] = read_worksheet(
        build_workbook_bytes({"Dados": [row]}, date_formats + non_date_formats, is_1904)
    )
    assert list(actual.values()) == [moment] * len(date_formats) + ["100.5"] * len(
        non_date_formats
    )


def test_worksheets_are_selected_by_tab_order_or_exact_name():
    data = build_workbook_bytes({"Capa": [["cover"]], "Dados": [["data"]]})
    assert [read_worksheet(data, name) for name in (None, "Dados", "dados")] == [
        [{0: "cover"}],
        [{0: "data"}],
        [],
    ]


@pytest.mark.parametrize("n_rows", [2, 400])
def test_workbook_parts_are_decompressed_once_regardless_of_size(n_rows):
    rows = [[f"{row}.{column}" for column in range(30)] for row in range(n_rows)]
    data = build_workbook_bytes({"Dados": rows})
    with patch.object(
        zipfile.ZipFile, "open", autospec=True, side_effect=zipfile.ZipFile.open
    ) as open_spy:
        assert read_worksheet(data) == [dict(enumerate(row)) for row in rows]
    assert set(Counter(call.args[1] for call in open_spy.call_args_list).values()) == {
        1
    }


def test_corrupt_workbooks_do_not_fail_the_batch(spark):
    data = build_workbook_bytes({"Dados": [["a"], [None, "2"]]})
    corrupt_workbooks = [
        data[:n] + bytes([data[n] ^ 0xFF]) + data[n + 1 :] for n in range(len(data))
    ]
    records_df = read_workbook_records(
        create_files_df(
            spark,
            *(
                ("a.xlsx", 1, content)
                for content in [data, data[:99], *corrupt_workbooks]
            ),
        )
    )
    actual = collect_rows(
        records_df.select("file_id", "row_no", "cells", isnull("problem"))
    )
    assert len({row[0] for row in actual}) == len(corrupt_workbooks) + 2
    expected = [
        (0, -1, ["a", None], True),
        (0, 0, [None, "2"], True),
        (1, None, None, False),
    ]
    assert_same_rows([row for row in actual if row[0] < 2], expected)
