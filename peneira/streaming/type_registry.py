"""Maintain column type locks and the shared registry across micro-batches and stream restarts."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc
from pyspark.sql.streaming import StreamingQuery

from peneira.operators.locking import load_order
from peneira.operators.scaling import prune_scan
from peneira.options import DEFAULT_THRESHOLDS, Thresholds
from peneira.plans.sheet_typing import SheetTyping
from peneira.sinks.stored_table import BatchId, StoredTable
from peneira.sinks.warehouse import Warehouse
from peneira.streaming.batches import for_each_batch
from peneira.workspace import materialize, run_concurrently

log = logging.getLogger(__name__)

DECISION_LOG_SCHEMA = """sheet_id bigint, col_name string, target_table string, loaded_type string,
    registry_type string, set_lock boolean"""
_SHEET_ORDER_SCHEMA = "modified_at timestamp_ntz, file_path string, sheet_id bigint"


def get_late_sheets_table(decision_log: StoredTable) -> StoredTable:
    """Return the table of late-arriving sheets, which might have set different locks if processed in order."""
    return StoredTable(
        decision_log.spark,
        f"{decision_log.path}/late_sheets",
        ["sheet_id"],
        _SHEET_ORDER_SCHEMA,
    )


def _check_arrival_order(
    batch: DataFrame, batch_id: BatchId, decision_log: StoredTable
) -> None:
    """Report sheets behind the load order high-water mark, then store this batch's highest order key."""
    high_water_marks = StoredTable(
        decision_log.spark,
        f"{decision_log.path}/last_turns",
        ["sheet_id"],
        _SHEET_ORDER_SCHEMA,
    )
    order_keys = batch.select(load_order().alias("turn"))
    late_sheets = order_keys.where(
        col("turn") < high_water_marks.read().agg(F.max(load_order())).scalar()
    ).select("turn.*")
    if not high_water_marks.has_taken(batch_id) and (n_late := late_sheets.count()):
        log.warning("%d sheets arrived after younger ones had set their locks", n_late)
        get_late_sheets_table(decision_log).append(late_sheets, batch_id)
    high_water_marks.append(
        order_keys.orderBy(desc("turn")).limit(1).select("turn.*"), batch_id
    )


def track_types(
    sheets: DataFrame,
    rows: DataFrame,
    warehouse: Warehouse,
    decision_log: StoredTable,
    checkpoint: str,
    every: str | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> StreamingQuery:
    """Lock column types for a stream of `sheets` arriving in time order, and log each decision.

    `rows` is the table containing the sheets' rows. The log is written before the types, so it always
    reflects the state seen by the batch's first attempt. Order within a batch does not matter. A sheet
    older than one from an earlier batch cannot undo a lock; it is processed on arrival and recorded in
    the table returned by `get_late_sheets_table`.
    """

    def process_batch(batch: DataFrame, batch_id: BatchId) -> None:
        batch = materialize(batch, "sheets")
        batch_rows = prune_scan(rows, batch, "sheet_id")
        sheet_typing = SheetTyping(
            batch,
            batch_rows,
            warehouse.locks.read(),
            warehouse.registry.read(),
            thresholds,
        )
        replay, _ = run_concurrently(
            warehouse.spark,
            [
                sheet_typing.replay,
                partial(_check_arrival_order, batch, batch_id, decision_log),
            ],
        )
        decision_log.append(replay.decision_log(), batch_id)
        warehouse.save_types(replay)

    return for_each_batch(sheets, process_batch, checkpoint, every)
