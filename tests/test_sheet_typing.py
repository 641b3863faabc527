"""Tests for cleaning, type inference, schema reconciliation, conversion and quality verdicts on handcrafted sheets."""

import random
from dataclasses import astuple
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from peneira import ColumnType, SheetTyping, Thresholds
from peneira.functions import types
from peneira.operators import locking
from peneira.operators.profiling import estimate_checksum_rates
from peneira.operators.quality import build_anomaly_entries
from tests.awkward_data import TYPE_NAMES, EdgeCaseGenerator
from tests.brute_force import values
from tests.brute_force.sheets import Replay, Sheet
from tests.comparison import assert_same_rows, collect_rows
from tests.frames import create_df, create_sheet_dfs

# Synthetic tax IDs and barcode with valid check digits.
CPF = "111.444.777-35"
CNPJ = "11.222.333/0001-81"
EAN = "4006381333931"
CODE_TYPE = ColumnType("TEXT", is_identifier=True)
INFERENCE_CASES = {
    "fixed_width": ([f"{n:07}" for n in range(1, 50)], ColumnType("SMALLINT")),
    "cod_fixed_width": ([f"{n:07}" for n in range(1, 50)], CODE_TYPE),
    "variable_width": ([f"0{n}" for n in range(1, 101)], CODE_TYPE),
    "few_padded_values": (["01", "002"] * 10, ColumnType("SMALLINT")),
    "widened_by_a_stray": ([f"{n:03}" for n in range(40)] + ["x"], CODE_TYPE),
    "person": ([CPF] * 30, ColumnType("VARCHAR", None, None, 11, True, "CPF")),
    "company": (
        [CNPJ] + ["11222333000100"] * 9,
        ColumnType("VARCHAR", None, None, 14, True, "CNPJ"),
    ),
    "bar_code": ([EAN] * 30, ColumnType("VARCHAR", None, None, 13, True, "EAN")),
    "serial": ([str(10**12 + n) for n in range(100)], ColumnType("BIGINT")),
    "cpf": ([str(100_000 + n) for n in range(50)], ColumnType("INTEGER")),
    "answer": (["Sim", "NÃO", "nao"], ColumnType("BOOLEAN")),
    "mixed_answers": (["sim", "n"], ColumnType("VARCHAR", varchar_len=255)),
    "flag_ativo": (["0", "1"], ColumnType("BOOLEAN")),
    "quantidade": (["0", "1"], ColumnType("SMALLINT")),
    "day": (["01/08/2026"] * 19 + ["?"], ColumnType("DATE")),
    "mostly_days": (
        ["01/08/2026"] * 18 + ["?"],
        ColumnType("VARCHAR", varchar_len=255),
    ),
    "midnights": (
        ["2026-08-01 00:00:00", "x"] + ["2026-08-02 00:00:00"] * 30,
        ColumnType("DATE"),
    ),
    "moment": (["01/08/2026 14:30:00"], ColumnType("TIMESTAMP")),
    "amount": (["1.234,56", "6,5"], ColumnType("NUMERIC", 6, 2)),
    "dot_decimals": (["5844.9977", "13134.532", "1.250"], ColumnType("NUMERIC", 9, 4)),
    "conflict": (["1.234,56", "6.5"], ColumnType("TEXT")),
    "lowest": (["-32768"], ColumnType("SMALLINT")),
    "huge": (["9" * 25], ColumnType("NUMERIC", 25, 0)),
    "essay": (["x" * 256], ColumnType("TEXT")),
}


def type_single_column_sheets(spark, columns, **kwargs):
    sheets = [
        ("a/b.csv", [name], [[cell] for cell in cells])
        for name, cells in columns.items()
    ]
    return SheetTyping(*create_sheet_dfs(spark, sheets), **kwargs)


def create_locked_columns_df(spark, table, schema):
    return create_df(
        spark,
        "locked_columns",
        [(table, name, *astuple(col_type)) for name, col_type in schema.items()],
    )


def test_types_are_inferred_from_values(spark):
    typing = type_single_column_sheets(
        spark, {name: cells for name, (cells, _) in INFERENCE_CASES.items()}
    )
    expected = [
        (name, *astuple(col_type)) for name, (_, col_type) in INFERENCE_CASES.items()
    ]
    assert_same_rows(typing.inferred.select("col_name", "inferred.*"), expected)
    assert_same_rows(typing.replay().locks().select("col_name", "lock.*"), expected)


def test_thresholds_change_inference(spark):
    columns = {"ambiguous": ["6.000", "1.234"], "half": ["1,5", "x"]}
    typing = type_single_column_sheets(
        spark,
        columns,
        thresholds=Thresholds(min_match_share=0.5, assume_brazilian=False),
    )
    actual_df = typing.inferred.select("col_name", "inferred.type_name", "convention")
    assert_same_rows(
        actual_df, [("ambiguous", "TEXT", "UNKNOWN"), ("half", "NUMERIC", "BR")]
    )


def test_invalid_thresholds_are_rejected():
    with pytest.raises(ValueError, match="accept_share"):
        Thresholds(accept_share=0.5, warn_share=0.1)


def test_converts_wide_string_table_to_typed_table(spark):
    schema = "n int, `Cod. Item` string, Vazia string, Valor string, CNPJ string, Data string, Peso string"
    rows = [
        (0, "007", " ", "R$ 1.234,56", CNPJ, "01/08/2026", "82.5"),
        (1, "TOTAL", None, "1.734,56", None, None, None),
        (2, None, None, "", None, None, None),
        (3, "012", None, "(500,00)", CNPJ, "02/08/2026", "13134.5"),
    ]
    locks_df = create_locked_columns_df(
        spark, "t_vendas", {"peso": ColumnType("NUMERIC", 4, 1)}
    )
    typing = SheetTyping.of_table(
        create_df(spark, schema, rows), "n", "Vendas/agosto.csv", locks=locks_df
    )

    typed_df = typing.typed_table()
    assert typed_df.schema.simpleString() == (
        "struct<row_no:bigint,cod_item:string,valor:decimal(6,2),cnpj:string,data:date,peso:decimal(4,1)>"
    )
    expected_first_row = (
        0,
        "007",
        Decimal("1234.56"),
        "11222333000181",
        date(2026, 8, 1),
        Decimal("82.5"),
    )
    assert_same_rows(
        typed_df,
        [
            expected_first_row,
            (3, "012", Decimal("-500"), "11222333000181", date(2026, 8, 2), None),
        ],
    )
    assert collect_rows(typing.issues()) == [
        (0, 3, "peso", "13134.5", "NUMERIC", "out_of_range")
    ]
    assert collect_rows(typing.structure_report()) == [(0, 4, 6, 2, 5, 1, 1, ["vazia"])]


def test_summary_row_detection_checks_only_first_three_non_empty_columns(spark):
    rows = [
        ["1", None, "a", "b", "TOTAL"],
        [None, None, None, " Resumo", "x"],
        [None, None, None, None, "TOTAL"],
        ["Sub-total"],
        [None, None, None, None, None, "beyond the header"],
    ]
    typing = SheetTyping(
        *create_sheet_dfs(spark, [("a.csv", list("abcde"), rows), ("b.csv", ["z"], [])])
    )
    assert_same_rows(
        typing.structure_report(),
        [(0, 5, 5, 3, 4, 1, 1, ["b"]), (1, 0, 1, 0, 0, 0, 0, ["z"])],
    )


def test_verdicts_count_all_failures_while_anomaly_log_is_truncated(spark):
    failure_counts = {"strict": 0, "accept": 1, "warn": 10, "block": 11, "flood": 600}
    columns = {
        name: ["1"] * (1000 - n_bad) + [None] + ["x"] * n_bad
        for name, n_bad in failure_counts.items()
    }
    locks_df = create_locked_columns_df(
        spark, "t_a", dict.fromkeys(columns, ColumnType("INTEGER"))
    )
    typing = type_single_column_sheets(spark, columns, locks=locks_df)
    verdicts = ["STRICT_OK", "ACCEPT", "WARN", "BLOCK", "BLOCK"]
    expected = [
        (name, 1000, n_bad, verdict)
        for (name, n_bad), verdict in zip(failure_counts.items(), verdicts)
    ]
    assert_same_rows(
        typing.column_verdicts.select("col_name", "n_values", "n_bad", "verdict"),
        expected,
    )
    anomalies_df = build_anomaly_entries(typing.issues(), ["sheet_id"]).where(
        "col_name = 'flood'"
    )
    assert_same_rows(
        anomalies_df.select("line_no"), [(row_no + 2,) for row_no in range(401, 901)]
    )


def test_checksum_sampling_is_unbiased_for_sorted_column(spark):
    _, rows_df = create_sheet_dfs(
        spark, [("a.csv", ["cpf"], [[CPF]] * 6000 + [["111.444.777-00"]] * 14_000)]
    )
    [(_, _, n_digits, n_candidates, n_checked, rate)] = collect_rows(
        estimate_checksum_rates(rows_df)
    )
    assert (n_digits, n_candidates, n_checked) == (11, 20_000, 5000)
    assert rate == pytest.approx(0.3, abs=0.04)


def test_type_widening_matches_reference_for_random_pairs(spark):
    generator = EdgeCaseGenerator(seed=1)
    type_pairs = [
        (generator.stored_type(TYPE_NAMES), generator.stored_type([*TYPE_NAMES, None]))
        for _ in range(3000)
    ]
    registry_df = create_df(
        spark,
        "column_registry",
        [(str(n), *old_type) for n, (old_type, _) in enumerate(type_pairs)],
    )
    locked_columns_df = create_df(
        spark,
        "locked_columns",
        [("t", str(n), *new_type) for n, (_, new_type) in enumerate(type_pairs)],
    )
    locks_df = locking.lock_types(locked_columns_df)
    expected = [
        (
            str(n),
            *values.widen(
                *(values.Type(*type_fields).readable() for type_fields in pair)
            ),
        )
        for n, pair in enumerate(type_pairs)
    ]
    assert_same_rows(
        locking.widen_by_registry(locks_df, "lock", registry_df).select(
            "col_name", "widened.*"
        ),
        expected,
    )
    for lock, spark_type in collect_rows(
        locks_df.select("lock", types.spark_type(col("lock")))
    ):
        assert ColumnType(**lock).spark_type == spark_type


def test_replay_matches_sequential_reference(spark):
    rng = random.Random(5)
    generator = EdgeCaseGenerator(seed=5)
    type_families = [
        (["1", "70000", "1,5", "123,456", "9" * 17], ["SMALLINT", "BIGINT", "NUMERIC"]),
        (["01/08/2026", "01/08/2026 14:30:00"], ["DATE", "TIMESTAMP"]),
        (["abc", CPF, EAN], ["VARCHAR"]),
        (["1", "abc", "x" * 300], ["TEXT", "INTEGER"]),
    ]
    family_by_column = {f"c{n}": type_families[n % 4] for n in range(120)}
    sheets = []
    for n in range(25):
        headers = rng.sample(sorted(family_by_column), 20)
        sheets.append(
            (
                f"{rng.choice('abcd')}/{n}.csv",
                headers,
                [[rng.choice(family_by_column[h][0]) for h in headers]],
            )
        )
    stored_types = {
        (t, name): generator.stored_type(family_by_column[name][1])
        for t in ("t_a", "t_b", "")
        for name in family_by_column
    }
    stored_types = {
        key: values.Type(*col_type)
        for key, col_type in stored_types.items()
        if rng.random() < 0.5
    }
    locks = {key: col_type for key, col_type in stored_types.items() if key[0]}
    registry = {
        name: col_type for (table, name), col_type in stored_types.items() if not table
    }

    replay = SheetTyping(
        *create_sheet_dfs(spark, sheets),
        create_df(
            spark,
            "locked_columns",
            [(*key, *col_type) for key, col_type in locks.items()],
        ),
        create_df(
            spark,
            "column_registry",
            [(name, *col_type) for name, col_type in registry.items()],
        ),
    ).replay()

    ordered_sheets = [
        Sheet(n, path, n, headers, dict(enumerate(rows)))
        for n, (path, headers, rows) in enumerate(sheets)
    ]
    reference = Replay(ordered_sheets, locks, registry)
    assert_same_rows(
        replay.new_locks(),
        [
            (*key, *reference.locks[key], locked_by)
            for key, locked_by in reference.locked_by.items()
        ],
    )
    expected_entries = {
        column.name: (*entry, sheet.table)
        for sheet, column, _, entry, _ in reference.log
    }
    entries_df = replay.registry_entries().drop("updated_at", "n_sheets")
    assert_same_rows(
        entries_df, [(name, *entry) for name, entry in expected_entries.items()]
    )
    expected_log = [
        (s.id, column.name, s.table, lock.ddl, entry.ddl, sets_lock)
        for s, column, lock, entry, sets_lock in reference.log
    ]
    assert_same_rows(replay.decision_log(), expected_log)
