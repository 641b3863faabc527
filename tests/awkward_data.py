"""Generate a small test dataset with far more edge cases and malformed values than real exports.

All names, tax IDs and corrupted bytes are synthetic.
"""

import csv
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from tests.brute_force import files, values
from tests.brute_force.sheets import normalize_column_names
from tests.made_up_files import build_csv_bytes, build_workbook_bytes

BLANK_VALUES = [None, "", " ", "\t", "\xa0", "\N{IDEOGRAPHIC SPACE}\n"]
EDGE_CASE_VALUES = [
    *"- -- --- nan NULL None () ( +5 (-5) (5)- -5- R$-5 R 5R5 1,2,3 1.2.3 12.34,5 ,5 5, .5 1e3 0x1 01/02 x".split(),
    *"0 -0 00 0,00- 0.000 1.000 1234.567 1.5 2,5 1.000.000 999.999,995 -0,004 32767 32768 -32768 -32769".split(),
    *"2147483648 9223372036854775807 9223372036854775808 -9223372036854775808 -9223372036854775809".split(),
    *"29/02/2024 29/02/2023 29/02/1900 29/02/2000 29/02/00 31/04/2025 01/01/0001 01/01/0000 1/8/2026".split(),
    *[
        "1582-10-10",
        "2025-01-01 24:00:00",
        "2025-01-01 23:59:60",
        "2018-11-04 00:30:00",
        "01-02-25",
        "1 2\n3",
    ],
    *[
        "٣",
        "５",
        "\N{ZERO WIDTH SPACE}",
        "na\N{COMBINING TILDE}o",
        "ſ",
        "SİM",
        "😀" * 41,
        "é" * 256,
        "x" * 2100,
    ],
    *[
        "0" * 30 + "7",
        "9" * 44,
        "9" * 40 + ",995",
        'a "b";\r\nc',
        '"',
        "Total",
        " subtotal 3",
        "Sub-total",
        "reſumo",
    ],
]
HEADERS = [
    *[
        "Valor",
        "valor",
        "Valor 2",
        "Cód. Cliente",
        "cod_item",
        "Data",
        "Ativo",
        "Taxa %",
        "Nº",
        "EAN",
        "Obs",
        "Qtd",
    ],
    *[
        None,
        "",
        " NaN ",
        "Unnamed: 3",
        "%",
        "file_path",
        "Row No",
        "arquivo_origem",
        "ΟΔΟΣ",
        "2025",
        "select",
        "rank",
    ],
]
FOLDERS = [
    "",
    "a/Vendas/",
    "b/VENDAS/",
    "a/Pedidos Diários/",
    "Pedidos-Diários/",
    "x//",
    "m³ (1.5)/",
    "a/Estoque/",
]
TYPE_NAMES = [
    *sorted(values.KNOWN_TYPES),
    "NUMERIC",
    "NUMERIC",
    "VARCHAR",
    "TEXT",
    "integer",
]
TIMESTAMPS = [
    datetime(2025, 11, 20) + timedelta(days=9 * step, microseconds=step % 2)
    for step in range(10)
]


class EdgeCaseGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def chance(self, probability):
        return self.random.random() < probability

    def digits(self, length):
        return "".join(self.random.choices("00123456789999", k=length))

    def checked(self, length, is_valid):
        base_digits = self.digits(length - 2)
        return next(
            (
                candidate
                for n in range(100)
                if is_valid(candidate := f"{base_digits}{n:02}")
            ),
            base_digits + "00",
        )

    def marked(self, number):
        return self.pick(
            ["{}"] * 6 + ["-{}", "{}-", "({})", "R$ {}", "{} %", "-€\xa0{}"]
        ).format(number)

    def moment(self, date_format):
        return f"{datetime(2024, 1, 1) + timedelta(seconds=self.random.randrange(10**8)):{date_format}}"

    def value_maker(self, kind):
        """Return a value generator for one column: numbers for kinds 0 to 5, dates for 6, booleans for 7, etc."""
        pick, digits = self.pick, self.digits
        width = pick([1, 2, 4, 5, 7, 10, 19, 41])
        scale = pick([1, 2, 3, 4, 9])
        date_format = pick(["%d/%m/%Y", "%d-%m-%Y", "%Y-%m-%d", "%d/%m/%y"]) + pick(
            ["", "", " %H:%M:%S", " 00:00:00"]
        )
        boolean_tokens = pick(
            [
                "S N",
                "Sim NÃO nao",
                "TRUE false",
                "Verdadeiro",
                "y n",
                "0 1",
                "0 1",
                "s y",
            ]
        ).split()
        ean_length = pick([8, 12, 13, 14])
        return [
            lambda: self.marked(digits(width)),
            lambda: digits(pick([1, 2, 3, 4])),
            lambda: self.marked(f"{digits(width)},{digits(scale)}"),
            lambda: self.marked(
                f"{digits(pick([1, 3, 4]))}.{digits(pick([3, scale]))}"
            ),
            lambda: self.marked(
                ".".join(digits(n) for n in [2, 3, 3][: pick([1, 2, 2, 2, 3])])
            ),
            lambda: self.marked(
                f"{digits(2)}.{digits(3)}" + pick(["", f",{digits(scale)}"])
            ),
            lambda: self.moment(date_format),
            lambda: pick(boolean_tokens),
            lambda: "{}{}{}.{}{}{}.{}{}{}-{}{}".format(
                *self.checked(11, values.is_cpf)
            ),
            lambda: (
                self.checked(14, values.is_cnpj) if self.chance(0.4) else digits(14)
            ),
            lambda: self.checked(ean_length, values.is_ean),
            lambda: " ".join(
                self.random.choices(
                    ["Café", "Ração", "Totalmix", "sabão", "€"], k=pick([1, 2, 9])
                )
            ),
            lambda: pick(BLANK_VALUES),
        ][kind]

    def column(self, n_rows, kind=None):
        generate_value = self.value_maker(
            self.random.randrange(13) if kind is None else kind
        )
        edge_case_rate = self.pick([0, 0, 0, 0.02, 0.05, 0.6])
        blank_rate = self.pick([0, 0, 0.1, 0.9])

        def generate_cell():
            value = (
                self.pick(EDGE_CASE_VALUES)
                if self.chance(edge_case_rate)
                else (
                    self.pick(BLANK_VALUES)
                    if self.chance(blank_rate)
                    else generate_value()
                )
            )
            return f"\xa0{value} " if value and self.chance(0.05) else value

        return [generate_cell() for _ in range(n_rows)]

    def sheet(self):
        headers = self.random.choices(HEADERS, k=self.pick([0, 1, 2, 5, 9, 9, 14]))
        n_rows = self.pick([0, 1, 2, 20, 20, 50, 100])
        kinds = [
            HEADERS.index(header) % 13 if self.chance(0.9) else None
            for header in headers
        ]
        columns = [self.column(n_rows, kind) for kind in [*kinds, None]]
        rows = []
        for cells in map(list, zip(*columns)):
            if self.chance(0.05):
                cells = [self.pick(BLANK_VALUES) for _ in headers] + cells[-1:]
            if self.chance(0.05):
                cells[self.random.randrange(len(cells))] = self.pick(
                    ["TOTAL GERAL", "\xa0resumo"]
                )
            rows.append(
                cells[
                    : (
                        self.random.randint(0, len(cells))
                        if self.chance(0.1)
                        else len(headers)
                    )
                ]
            )
        return headers, rows

    def versions(self, count, extensions):
        stems = ["rel 123", "0123.45", "Cópia+45", "_x", "sem"]
        paths = [
            self.pick(FOLDERS) + self.pick(stems) + self.pick(extensions)
            for _ in range(count * 2 // 3)
        ]
        return list(
            dict.fromkeys(
                (self.pick(paths), self.pick(TIMESTAMPS)) for _ in range(count)
            )
        )

    def file_bytes(self, path):
        headers, rows = self.sheet()
        if files.kind(path) == "workbook":
            sheet_names = self.random.sample(["Dados", "dados", "Capa"], 2)
            data = build_workbook_bytes(
                {
                    sheet_names[0]: [headers, *rows],
                    sheet_names[1]: [["a", None, "c"], [], [None, "2", "3", "4"]],
                }
            )
            return data[: len(data) // 2] if self.chance(0.1) else data
        data = build_csv_bytes(
            [headers, *rows],
            self.pick(";,\t|"),
            self.pick(["utf-8", "utf-8-sig", "cp1252", "ascii"]),
            self.pick(["\r\n", "\n", "\r", "\n\n"]),
            self.pick([csv.QUOTE_MINIMAL, csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        )
        offset = self.random.randint(0, len(data))
        noise = bytes(
            self.random.choices(
                b'";,\t|\r\n a\x00\x1f\x81\x80\xe9\xc3\xa0', k=self.pick([1, 3, 40])
            )
        )
        return self.pick(
            [data] * 7
            + [None, noise, data[:offset], data[:offset] + noise + data[offset:]]
        )

    def stored_type(self, type_names):
        pick = self.pick
        type_name = pick(type_names)
        omit_unused_sizes = self.chance(0.8)
        precision_and_scale = pick(
            [
                (8, 2),
                (4, 1),
                (3, 0),
                (2, 2),
                (20, 8),
                (44, 2),
                (42, 2),
                (5, None),
                (None, 2),
                (0, 0),
                (3, -1),
            ]
        )
        length = pick([None, 0, 3, 14, 300])
        return (
            type_name,
            *(
                (None, None)
                if omit_unused_sizes and type_name != "NUMERIC"
                else precision_and_scale
            ),
            None if omit_unused_sizes and type_name != "VARCHAR" else length,
            pick([None, False, False, True]),
            pick([None, None, "CPF", "EAN"]),
        )

    def invoice_lines(self):
        lines = []
        for version in self.versions(30, [".csv"]):
            n_rows = self.pick([1, 3, 30, 60])
            numeric_kinds = [self.random.randrange(6) for _ in range(4)]
            kinds = [
                numeric_kinds[0],
                1,
                9,
                8,
                10,
                11,
                *numeric_kinds[1:],
                6,
                6,
                7,
                None,
            ]
            lines += [
                (*version, *line)
                for line in zip(
                    range(n_rows), *(self.column(n_rows, kind) for kind in kinds)
                )
            ]
        lines += self.random.sample(lines, 20)
        self.random.shuffle(lines)
        return [(line_id, *line) for line_id, line in enumerate(lines)]

    def stored_invoice(self, path):
        pick = self.pick
        text_fields = pick([None, "007"]), "11222333000181", None, "Café"
        amounts = pick([None, -32768, 5]), pick(
            [None, Decimal("-999999.99"), Decimal("0.10")]
        )
        invoice_date = pick([None, date(1, 1, 1), date(2018, 11, 4)])
        return (
            path,
            files.name(path),
            pick([TIMESTAMPS[0]] * 9 + [None]),
            pick([None, -7, 0]),
            *text_fields,
            *amounts,
            invoice_date,
            True,
        )

    def control_row(self, control_id, path, modified_at):
        pick = self.pick
        table = pick([files.table(path), "t_faturamento"])
        counts = pick([None, 1, 2, 2]), pick([None, 0, 3]), pick([None, 1])
        load_result = pick(["SUCESSO"] * 3 + ["ERRO", "sucesso"]), *counts
        return (
            control_id,
            path,
            files.name(path),
            table,
            modified_at,
            pick(TIMESTAMPS),
            *load_result,
            None,
            None,
        )

    def tables(self):
        pick, sample = self.pick, self.random.sample
        sheets = [
            (n, *version, *self.sheet())
            for n, version in enumerate(self.versions(90, [".csv", ""]))
        ]
        extensions = [".csv"] * 8 + [
            ".CSV",
            ".xlsx",
            ".xlsx",
            ".XLSM",
            ".xls",
            ".xlsb",
            ".csv.bak",
            ".csv\n",
        ]
        versions = self.versions(110, extensions)
        lines = self.invoice_lines()
        stored_paths = sample(
            sorted({line[1] for line in lines} | {path for path, _ in versions}), 25
        )
        control_versions = dict.fromkeys(stored_paths[:20], TIMESTAMPS[0]) | dict(
            sample(versions, 60)
        )
        column_names = sorted(
            {normalize_column_names([header])[0] for header in HEADERS}
        )
        column_keys = [
            (table, name)
            for table in sorted({files.table(sheet[1]) for sheet in sheets})
            for name in column_names
        ]
        event_kinds = ["created", "modified", "modified", "Created", "moved", "deleted"]
        events = [
            (
                n,
                path,
                pick(event_kinds),
                self.chance(0.1),
                pick([modified_at] * 6 + [None, TIMESTAMPS[1]]),
                pick(TIMESTAMPS),
            )
            for n, (path, modified_at) in enumerate(
                self.random.choices(versions, k=250)
            )
        ]
        ddl_types = [
            "INT",
            "int8",
            " INT",
            "Numeric( 8 , 2 )",
            "decimal(4)",
            "NUMERIC(1,2,3)",
            "numeric(x)(3)",
            "BOOL",
        ]
        ddl_types += [
            "varchar(14,2)",
            "VARCHAR(1234567890)",
            "character varying",
            "DATETIME",
            "timestamp(3)",
        ]
        ddl_types += ["ſmallint"]
        logged_paths = [*sample(sorted(control_versions), 15), "gone.csv"]
        return {
            "raw_sheets": [sheet[:4] for sheet in sheets[1:]],
            "raw_rows": [
                (sheet[0], 3 * n, cells)
                for sheet in sheets
                for n, cells in enumerate(sheet[4])
            ][::-1],
            "export_files": [
                (n, *version, self.file_bytes(version[0]))
                for n, version in enumerate(versions)
            ],
            "file_events": events + sample(events, 30),
            "invoice_export": lines,
            "invoice_target": [
                self.stored_invoice(path) for path in stored_paths[3:] * 2
            ],
            "load_control": [
                self.control_row(n, *version)
                for n, version in enumerate(control_versions.items())
            ],
            "anomaly_log": [
                (
                    n,
                    pick(logged_paths),
                    2,
                    pick(column_names[:3]),
                    pick(["x", "X", "x ", "😀", "ｘ"]),
                    "DATE",
                    "none",
                    "made up",
                )
                for n in range(200)
            ],
            "locked_columns": [
                (*key, *self.stored_type([*TYPE_NAMES, None]))
                for key in sample(column_keys, 50)
            ],
            "column_registry": [
                (name, *self.stored_type(TYPE_NAMES), None, None)
                for name in sample(column_names, 6)
            ],
            "target_catalog": [
                (*key, 1, pick(ddl_types))
                for key in sample(column_keys, len(column_keys) * 3 // 4)
            ],
            "unit_codes": [
                (3, "123"),
                (2, ""),
                (5, "123"),
                (1, "\xa045 "),
                (4, "."),
                (6, "csv"),
            ],
        }


def write_tables(output_dir, tables, like):
    """Write each table's row tuples to Parquet in `output_dir`, using the schemas from the directory `like`."""
    for name, rows in tables.items():
        schema = pq.read_schema(f"{like}/{name}.parquet")
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        )
        pq.write_table(table, f"{output_dir}/{name}.parquet")
