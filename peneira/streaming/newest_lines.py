"""Sync a table to the latest version of each file, even when lines from different versions are interleaved."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull
from pyspark.sql.streaming import StreamingQuery

from peneira.operators.versions import (
    VERSION_KEY,
    join_lines_to_versions,
    get_latest_version_keys,
)
from peneira.sinks.stored_table import BatchId, StoredTable
from peneira.streaming.batches import for_each_batch
from peneira.workspace import materialize


def upsert_latest_lines(
    batch: DataFrame, batch_id: BatchId, table: StoredTable
) -> None:
    """Append the lines of each path's latest version, first deleting any stored lines from older versions.

    A small state table tracks the current version of each path, so the lines are never read back.
    That table is written last, so a replay sees the same versions until the batch is complete.
    """
    version_table = StoredTable(
        table.spark,
        f"{table.path}/versions",
        ["file_path"],
        "file_path string, held_at timestamp_ntz",
    )
    is_newer = isnull("held_at") | (col("modified_at") > col("held_at"))
    batch_versions = get_latest_version_keys(batch).join(
        version_table.read(), "file_path", "left"
    )
    accepted_versions = materialize(
        batch_versions.where(is_newer | (col("modified_at") == col("held_at"))),
        "versions",
    )
    newer_versions = accepted_versions.where(is_newer)
    table.delete_and_append(
        newer_versions,
        join_lines_to_versions(batch, accepted_versions.select(*VERSION_KEY)),
        batch_id,
    )
    version_table.upsert(
        newer_versions.select("file_path", col("modified_at").alias("held_at"))
    )


def sync_latest_lines(
    lines: DataFrame, table: StoredTable, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Sync `table`, keyed by `file_path`, to the latest version of each path in the stream."""
    return for_each_batch(
        lines,
        lambda batch, batch_id: upsert_latest_lines(batch, batch_id, table),
        checkpoint,
        every,
    )
