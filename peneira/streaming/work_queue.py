"""Aggregate the watcher's file events into one work item per file version."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, isnotnull
from pyspark.sql.streaming import StreamingQuery

from peneira.operators.versions import VERSION_KEY, filter_supported_files
from peneira.sinks.stored_table import StoredTable
from peneira.streaming.batches import upsert_changes

QUEUE_SCHEMA = """file_path string, modified_at timestamp_ntz, n_events bigint, first_observed timestamp_ntz,
    last_observed timestamp_ntz, was_created boolean"""


def announcements(events_df: DataFrame) -> DataFrame:
    """Filter to created and modified events for supported file versions, excluding moves and deletions."""
    is_file_write = col("event_kind").isin("created", "modified") & ~col("is_directory")
    return filter_supported_files(
        events_df.where(is_file_write & isnotnull("modified_at"))
    )


def sync_work_queue(
    events_df: DataFrame,
    queue: StoredTable,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert one row per reported file version into `queue`, a table keyed by version.

    Events are deduplicated by ID. There is no watermark because events can arrive days late and
    must never be dropped.
    """
    work_items_df = (
        announcements(events_df)
        .dropDuplicates(["event_id"])
        .groupBy(*VERSION_KEY)
        .agg(
            count("*").alias("n_events"),
            F.min("observed_at").alias("first_observed"),
            F.max("observed_at").alias("last_observed"),
            bool_or(col("event_kind") == "created").alias("was_created"),
        )
    )
    return upsert_changes(work_items_df, queue, checkpoint, trigger_interval)
