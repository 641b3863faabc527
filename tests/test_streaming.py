"""Tests for streaming jobs across multiple batches, including restarts and last-batch replay."""

import pytest

from peneira import ColumnType, Warehouse
from peneira.operators.versions import VERSION_KEY
from peneira.sinks.stored_table import StoredTable
from peneira.sources.tables import stream_table
from peneira.streaming.landing import land_csv_files, read_landing
from peneira.streaming.newest_lines import sync_latest_lines
from peneira.streaming.type_registry import get_late_sheets_table, track_types
from peneira.streaming.verdicts import sync_verdicts
from peneira.streaming.work_queue import sync_work_queue
from tests.comparison import assert_same_rows
from tests.frames import day, create_df, create_sheet_dfs


class StreamHarness:
    """Feeds rows to a streaming job, restarting it from its checkpoint for each input batch."""

    def __init__(self, spark, folder, name, start):
        self.spark = spark
        self.folder = folder
        self.name = name
        self.start = start

    def deliver(self, *rows, **options):
        create_df(self.spark, self.name, rows).write.mode("append").parquet(
            f"{self.folder}/{self.name}.parquet"
        )
        self._run(**options)

    def replay_last_batch(self):
        """Rerun the last batch, simulating a crash after its writes but before the checkpoint commit."""
        commits_dir = self.folder / "checkpoint" / "commits"
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for path in (
            commits_dir / str(last_batch_id),
            *commits_dir.glob(f"*{last_batch_id}.crc*"),
        ):
            path.unlink()
        self._run()

    def _run(self, **options):
        stream_df = stream_table(self.spark, str(self.folder), self.name)
        self.start(
            stream_df, str(self.folder / "checkpoint"), **options
        ).awaitTermination()


def make_event(event_id, path, modified_day, seen=20, kind="modified"):
    return event_id, path, kind, False, day(modified_day), day(seen)


def make_invoice_line(line_id, path, modified_day, emissao=None):
    return line_id, path, day(modified_day), line_id, *[None] * 9, emissao


def test_work_queue_deduplicates_events(spark, tmp_path):
    queue = StoredTable(spark, str(tmp_path / "queue"), VERSION_KEY)
    harness = StreamHarness(
        spark,
        tmp_path,
        "file_events",
        lambda events_df, checkpoint: sync_work_queue(events_df, queue, checkpoint),
    )
    harness.deliver(
        make_event(1, "a.csv", 1),
        make_event(2, "b.csv", 1),
        make_event(3, "c.csv", 1, kind="moved"),
        make_event(4, "d.txt", 1),
    )
    harness.deliver(
        make_event(1, "a.csv", 1), make_event(5, "a.csv", 1, seen=2, kind="created")
    )
    harness.replay_last_batch()
    expected = [
        ("a.csv", day(1), 2, day(2), day(20), True),
        ("b.csv", day(1), 1, day(20), day(20), False),
    ]
    assert_same_rows(queue.read(), expected)
    assert (
        "RocksDBStateStoreProvider" in (tmp_path / "checkpoint/offsets/0").read_text()
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_each_file_is_ingested_exactly_once(spark, tmp_path):
    landing_path = str(tmp_path / "landing")
    harness = StreamHarness(
        spark,
        tmp_path,
        "export_files",
        lambda files_df, checkpoint: land_csv_files(files_df, landing_path, checkpoint),
    )
    harness.deliver(
        (1, "A/a.csv", day(1), b"x;y\n1;2"),
        (2, "A/broken.csv", day(1), b'x\n"'),
        (3, "b.csv", day(1), None),
    )
    harness.deliver((4, "A/a.csv", day(2), b"x,y\n3,"))
    harness.replay_last_batch()
    landed_df = read_landing(spark, landing_path).drop("file_path")
    assert_same_rows(landed_df, [(1, "t_a", 0, ["1", "2"]), (4, "t_a", 0, ["3", None])])


def test_keeps_only_latest_file_version(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "table"), ["file_path"])
    harness = StreamHarness(
        spark,
        tmp_path,
        "invoice_export",
        lambda lines_df, checkpoint: sync_latest_lines(lines_df, table, checkpoint),
    )
    harness.deliver(
        make_invoice_line(1, "a", 1),
        make_invoice_line(2, "a", 1),
        make_invoice_line(3, "b", 5),
        make_invoice_line(4, "c", 1),
    )
    harness.deliver(
        make_invoice_line(5, "a", 2),
        make_invoice_line(6, "a", 1),
        make_invoice_line(7, "b", 5),
        make_invoice_line(8, "b", 4),
    )
    harness.replay_last_batch()
    harness.deliver(make_invoice_line(9, "a", 1), make_invoice_line(10, "a", 2))
    assert_same_rows(table.read().select("line_id"), [(3,), (4,), (5,), (7,), (10,)])


def test_later_batches_update_verdict(spark, tmp_path):
    verdicts = StoredTable(spark, str(tmp_path / "verdicts"), VERSION_KEY)
    schema = {"emissao": ColumnType("DATE")}
    harness = StreamHarness(
        spark,
        tmp_path,
        "invoice_export",
        lambda lines_df, checkpoint: sync_verdicts(
            lines_df, schema, verdicts, checkpoint
        ),
    )
    harness.deliver(
        make_invoice_line(0, "a", 1, "01/08/2026"), make_invoice_line(1, "b", 1)
    )
    assert_same_rows(verdicts.read().select("verdict"), [("STRICT_OK",)] * 2)
    harness.deliver(
        *(make_invoice_line(n, "a", 1, "2026-08-01") for n in range(2, 101))
    )
    harness.replay_last_batch()
    verdicts_df = verdicts.read().select("file_path", "n_values", "n_bad", "verdict")
    assert_same_rows(verdicts_df, [("a", 100, 1, "WARN"), ("b", 0, 0, "STRICT_OK")])


def test_type_registry_persists_across_restarts(spark, tmp_path):
    input_sheets = [
        ("a/1.csv", ["n"], [["1"]]),
        ("b/1.csv", ["n"], [["1,5"]]),
        ("a/2.csv", ["n"], [["x"]]),
    ]
    sheets_df, rows_df = create_sheet_dfs(spark, input_sheets)
    warehouse = Warehouse(spark, str(tmp_path / "state"))
    log = StoredTable(spark, str(tmp_path / "log"), ["sheet_id"])
    harness = StreamHarness(
        spark,
        tmp_path,
        "raw_sheets",
        lambda stream_df, checkpoint: track_types(
            stream_df, rows_df, warehouse, log, checkpoint
        ),
    )
    first_sheet, *remaining_sheets = sorted(sheets_df.collect())
    harness.deliver(first_sheet)
    harness.deliver(*remaining_sheets)
    harness.replay_last_batch()
    assert_same_rows(
        log.read().select("sheet_id", "loaded_type", "registry_type", "set_lock"),
        [
            (0, "SMALLINT", "SMALLINT", True),
            (1, "NUMERIC(6,1)", "NUMERIC(6,1)", True),
            (2, "SMALLINT", "NUMERIC(6,1)", False),
        ],
    )
    assert get_late_sheets_table(log).read().isEmpty()
    harness.deliver((3, "a/0.csv", first_sheet.modified_at, ["n"]))
    assert_same_rows(
        get_late_sheets_table(log).read().select("file_path"), [("a/0.csv",)]
    )


def test_streaming_verdicts_reject_numeric_columns(spark, tmp_path):
    with pytest.raises(ValueError, match="nota"):
        sync_verdicts(
            create_df(spark, "invoice_export", []),
            {"nota": ColumnType("INTEGER")},
            None,
            str(tmp_path),
        )
