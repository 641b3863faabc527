"""Continuous folder ingestion, driven by file events or polling."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from peneira.operators.versions import (
    VERSION_KEY,
    get_latest_versions,
    drop_superseded_versions,
    drop_loaded_versions,
    filter_supported_files,
)
from peneira.plans.folder_load import Loader
from peneira.streaming.batches import for_each_batch
from peneira.streaming.work_queue import announcements


def load_files_from_events(loader: Loader, events_df: DataFrame) -> None:
    """Load the latest version of each file reported in `events_df`.

    The control table determines which versions are pending, so duplicate, late and replayed events are safe.
    """
    control_df = loader.control()
    versions_df = loader.source.look_up(
        announcements(events_df).select(*VERSION_KEY).distinct()
    )
    loader.load(
        drop_superseded_versions(
            drop_loaded_versions(get_latest_versions(versions_df), control_df),
            control_df,
        ),
        tried_by="watch",
    )


def watch_events(
    loader: Loader,
    events_df: DataFrame,
    checkpoint: str,
    trigger_interval: str | None = None,
    scan_first: bool = False,
) -> StreamingQuery:
    """Start a streaming query that loads the files reported in `events_df`.

    With `scan_first`, run an initial scan to load files that changed or moved without an event, or while
    the watcher was stopped. Events that arrive during the scan stay in the source and are not lost.
    """
    if scan_first:
        loader.scan()
    return for_each_batch(
        events_df,
        lambda batch_df, _: load_files_from_events(loader, batch_df),
        checkpoint,
        trigger_interval,
    )


def load_new_or_modified_files(loader: Loader) -> None:
    """Load new or modified files. Failed files are not retried unless they have changed."""
    latest_df = get_latest_versions(filter_supported_files(loader.source.listing()))
    loader.load(
        latest_df.join(loader.control(), VERSION_KEY, "left_anti"), tried_by="watch"
    )


def watch_by_polling(
    loader: Loader, checkpoint: str, trigger_interval: str
) -> StreamingQuery:
    """Run an initial scan, then poll for changes. Use this for storage that does not emit file events.

    Spark's file stream source is unsuitable because it does not reprocess a path when the file is modified.
    """
    loader.scan()
    trigger_df = (
        loader.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    return for_each_batch(
        trigger_df,
        lambda *_: load_new_or_modified_files(loader),
        checkpoint,
        trigger_interval,
    )
