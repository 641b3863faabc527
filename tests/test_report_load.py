"""Tests for loading a wide report of string columns with a locked schema."""

from decimal import Decimal

import pytest

from peneira import ColumnType, Warehouse, load_report
from peneira.operators.conversion import convert_table
from tests.comparison import assert_same_rows
from tests.frames import day, create_df

LINE_SCHEMA = "file_path string, modified_at timestamp_ntz, row_no bigint, peso string, nome string"
TARGET_SCHEMA = {
    "peso": ColumnType("NUMERIC", 6, 2),
    "nome": ColumnType("VARCHAR", varchar_len=3),
}


def test_new_file_version_replaces_rows_anomalies_and_control_row(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    initial_rows = [
        ("a/77.csv", day(1), 0, "1.255", "longo"),
        ("a/77.csv", day(1), 1, "0.5", " "),
        ("b/77.csv", day(1), 0, "1.255", None),
        ("b/77.csv", day(1), 5, "10.000", "ok"),
    ]
    for _ in range(2):
        load_report(
            create_df(spark, LINE_SCHEMA, initial_rows),
            TARGET_SCHEMA,
            warehouse,
            "t_pesos",
            ["77"],
        )
    table = warehouse.table("t_pesos")
    assert_same_rows(
        table.read().select("peso", "nome", "unb_arquivo"),
        [
            (Decimal("1.26"), None, "77"),
            (Decimal("0.5"), "", "77"),
            (1255, None, "77"),
            (None, "ok", "77"),
        ],
    )
    anomalies_df = warehouse.anomalies.read().select(
        "file_path", "line_no", "col_name", "bad_value"
    )
    assert_same_rows(
        anomalies_df,
        [("a/77.csv", 2, "nome", "longo"), ("b/77.csv", 7, "peso", "10.000")],
    )

    load_report(
        create_df(spark, LINE_SCHEMA, [("a/77.csv", day(2), 0, "2", "sal")]),
        TARGET_SCHEMA,
        warehouse,
        "t_pesos",
    )
    assert_same_rows(table.read().select("peso"), [(2,), (1255,), (None,)])
    assert_same_rows(warehouse.anomalies.read().select("file_path"), [("b/77.csv",)])
    control_df = warehouse.control.read().select(
        "file_path", "modified_at", "rows_loaded"
    )
    assert_same_rows(control_df, [("a/77.csv", day(2), 1), ("b/77.csv", day(1), 2)])


@pytest.mark.parametrize("width", [1, 30])
def test_conversion_is_consistent_across_column_counts(spark, width):
    col_names = [f"c{n}" for n in range(width)]
    schema = f"{LINE_SCHEMA}, {', '.join(f'{name} string' for name in col_names)}"
    raw_df = create_df(
        spark,
        schema,
        [("a", day(1), 0, None, None, *(f"{n}.000-" for n in range(1, width + 1)))],
    )
    typed_df = convert_table(raw_df, dict.fromkeys(col_names, ColumnType("INTEGER")))
    assert_same_rows(
        typed_df.select(*col_names), [tuple(-1000 * n for n in range(1, width + 1))]
    )
