"""Integration tests for loading folders through the CLI and the Python API."""

import os
import time
from decimal import Decimal

import pyarrow.parquet as pq
from pyspark.sql.functions import col

from peneira import Folder, Warehouse, cli
from peneira.sinks.warehouse import LOCK_SCHEMA
from peneira.sources.files import parse_files
from tests.comparison import assert_same_rows
from tests.frames import create_df
from tests.made_up_files import build_csv_bytes, build_workbook_bytes


def write_files(root, files, at):
    for name, content in files.items():
        path = root / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(
            content.encode("cp1252") if isinstance(content, str) else content
        )
        os.utime(path, (at, at))


def test_folder_source_lists_and_reads_files(spark, tmp_path):
    root = tmp_path / "exports 100%"
    csv_rows = [["n", "text"], *([str(n), "two\nlines"] for n in range(400))]
    contents = {
        "a/b/c/large + [1].CSV": build_csv_bytes(csv_rows),
        "a/_large.csv": build_csv_bytes(csv_rows),
        "Preços/book.xlsx": build_workbook_bytes(
            {"Capa": [["x"]], "Dados": [["n"], ["1"]]}
        ),
        "empty.csv": "",
        "gone.csv": "a\n1",
        "notes.txt": "a\n1",
    }
    write_files(root, contents, at=1000)
    (root / "still being written.csv").write_text("a\n1")

    folder = Folder(
        spark, str(root), sheet_name="Dados", large_file_bytes=4000, settle_seconds=600
    )
    listing_df = folder.listing()
    (root / "gone.csv").unlink()
    parsed = parse_files(listing_df, folder.records(listing_df))

    outcomes = [
        (400, None),
        (400, None),
        (1, None),
        (None, "no_rows"),
        (None, "unreadable"),
        (None, "unsupported"),
    ]
    expected = [
        (name, "1970-01-01 00:16:40", *outcome)
        for name, outcome in zip(contents, outcomes)
    ]
    actual_df = parsed.files.select(
        "file_path", col("modified_at").cast("string"), "n_rows", "rejection"
    )
    assert_same_rows(actual_df, expected)
    assert_same_rows(
        parsed.rows.drop("sheet_id"),
        [*enumerate(csv_rows[1:]), *enumerate(csv_rows[1:]), (0, ["1"])],
    )


def test_incremental_load_reads_only_changed_files_and_applies_updated_locks(
    spark, tmp_path, capsys
):
    exports_dir = tmp_path / "exports"
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    command = ["load", str(exports_dir), warehouse.root, "--unit-codes", "817,260"]
    initial_files = {
        "norte/Vendas/jan_260.csv": "Produto;Preço\nPão;1,50\nSal;2,00\nTOTAL;3,50",
        "sul/Vendas/jan_260.csv": "Produto;Preço\nChá;9,99\nMel;123,45",
        "Metas/a.csv": "Meta\n70000",
        "Rotas/a.csv": "Rota\n1",
    }
    write_files(exports_dir, initial_files, at=1000)
    cli.main(command)
    assert_same_rows(
        warehouse.anomalies.read().select("line_no", "bad_value"), [(3, "123,45")]
    )

    lock_updates = [
        ("t_vendas", "preço", "NUMERIC", 9, 2),
        ("t_metas", "meta", "SMALLINT"),
    ]
    warehouse.locks.upsert(create_df(spark, LOCK_SCHEMA, lock_updates))
    changed_files = {
        "sul/Vendas/jan_260.csv": "Novo|Preço\nsim|123,45",
        "Metas/b.csv": "Meta\nx",
        "Rotas/a.csv": 'Rota\n"2',
    }
    write_files(exports_dir, changed_files, at=2000)
    write_files(
        exports_dir,
        {"norte/Vendas/jan_260.csv": "the time is the same, so this is never read"},
        at=1000,
    )
    cli.main(command)

    sales_df = warehouse.table("t_vendas").read()
    assert dict(sales_df.dtypes)["preço"] == "decimal(9,2)"
    assert_same_rows(
        sales_df.select("produto", "preço", "novo", "unb_arquivo"),
        [
            ("Pão", Decimal("1.5"), None, "260"),
            ("Sal", 2, None, "260"),
            (None, Decimal("123.45"), True, "260"),
        ],
    )
    assert warehouse.anomalies.read().isEmpty()
    assert_same_rows(warehouse.table("t_metas").read().select("meta"), [(70_000,)])
    assert_same_rows(warehouse.table("t_rotas").read().select("rota"), [(1,)])
    failed_df = warehouse.control.read().where("load_status = 'ERRO'")
    assert_same_rows(
        failed_df.select("file_path"), [("Metas/b.csv",), ("Rotas/a.csv",)]
    )

    cli.main(["compact", warehouse.root])
    assert warehouse.table("t_vendas").n_folders == 1
    capsys.readouterr()
    cli.main(["status", warehouse.root])
    assert "|t_vendas|2|0|3|1|" in capsys.readouterr().out.replace(" ", "")


def test_check_reports_without_loading(spark, tmp_path, capsys):
    write_files(
        tmp_path,
        {"a/good.csv": "n,m\n" + "1,2\n" * 30 + "x,2", "a/only totals.csv": "n\nTOTAL"},
        at=1000,
    )
    write_files(tmp_path, {f"many/{n}.csv": "n\n1" for n in range(150)}, at=1000)
    cli.main(["check", str(tmp_path), "--warn-share", "0.5"])
    output = capsys.readouterr().out.replace(" ", "")
    assert "|a/good.csv|cp1252|,|31|2|2|0|61|1|SUCCESS_WITH_WARNINGS|" in output
    assert "|a/onlytotals.csv|empty_after_cleaning|" in output
    assert all(f"|many/{n}.csv|" in output for n in range(150))
