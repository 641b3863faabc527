"""Select file versions for incremental loading. A *version* is identified by `file_path` and `modified_at`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnull, when

from peneira.functions.paths import has_extension
from peneira.operators.scaling import join_file_metadata, top_n_per_group

VERSION_KEY = ["file_path", "modified_at"]

# The two values of `load_status` in the control table.
LOADED = "SUCESSO"
FAILED = "ERRO"


def is_loaded() -> Column:
    return col("load_status") == LOADED


def filter_supported_files(files: DataFrame) -> DataFrame:
    return files.where(has_extension(col("file_path")))


def get_latest_versions(listing: DataFrame) -> DataFrame:
    """Return the latest version of each path, breaking ties by the highest `file_id`."""
    return top_n_per_group(
        listing, ["file_path"], [desc("modified_at"), desc("file_id")], 1
    ).drop("rank")


def get_earliest_versions(listing: DataFrame) -> DataFrame:
    return top_n_per_group(listing, ["file_path"], ["modified_at", "file_id"], 1).drop(
        "rank"
    )


def get_latest_version_keys(lines: DataFrame) -> DataFrame:
    """Return the latest version key for each path in `lines`."""
    return lines.groupBy("file_path").agg(F.max("modified_at").alias("modified_at"))


def join_lines_to_versions(lines: DataFrame, versions: DataFrame) -> DataFrame:
    """Inner join `lines` to `versions` on the version key."""
    return join_file_metadata(lines, versions, VERSION_KEY, "row_no")


def get_latest_attempts(control: DataFrame) -> DataFrame:
    """Return the latest control row per path. An externally maintained table may have duplicates."""
    return top_n_per_group(
        control, ["file_path"], [desc("processed_at"), desc("modified_at")], 1
    ).drop("rank")


def drop_loaded_versions(versions: DataFrame, control: DataFrame) -> DataFrame:
    """Drop the versions that the control table records as loaded. Failed versions are kept for retry."""
    return versions.join(
        control.where(is_loaded()).select(*VERSION_KEY), VERSION_KEY, "left_anti"
    )


def pending_files(listing: DataFrame, control: DataFrame) -> DataFrame:
    """Return supported files whose latest version has not been loaded, without reading their contents."""
    return drop_loaded_versions(
        get_latest_versions(filter_supported_files(listing)), control
    )


def explain_pending(pending: DataFrame, control: DataFrame) -> DataFrame:
    """Add `pending_reason`, and the latest control row's `modified_at` as `recorded_at`."""
    latest_attempts = get_latest_attempts(control).select(
        "file_path", col("modified_at").alias("recorded_at"), "load_status"
    )
    reason = (
        when(isnull("load_status"), "new")
        .when(is_loaded(), "modified")
        .otherwise("failed")
    )
    return (
        pending.join(latest_attempts, "file_path", "left")
        .withColumn("pending_reason", reason)
        .drop("load_status")
    )


def drop_superseded_versions(versions: DataFrame, control: DataFrame) -> DataFrame:
    """Drop versions older than one already attempted for that path, so late events cannot overwrite newer data."""
    attempts = control.select(
        col("file_path").alias("tried_path"), col("modified_at").alias("tried_at")
    )
    is_superseded = (col("tried_path") == col("file_path")) & (
        col("tried_at") > col("modified_at")
    )
    return versions.join(attempts, is_superseded, "left_anti")
