"""Materialize intermediate results in the cluster's shared directory so they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from peneira.filesystem import ManagedFolder

MAX_CONCURRENT_JOBS = 16
# Small row groups let downstream scans split a file written by a single task.
ROW_GROUP_BYTES = 4 << 20

_active_scratch_dir: ContextVar[str | None] = ContextVar("open_scratch", default=None)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in a single process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="peneira-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, label: str) -> str:
    """Return an unused path in the active scratch directory, falling back to the shared directory."""
    return ManagedFolder(
        spark, _active_scratch_dir.get() or get_shared_dir(spark), label
    ).path


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Delete all data materialized inside the block on exit.

    Jobs that write their results to stored tables use this so that a long-running watcher does
    not fill the shared directory. DataFrames built inside the block must not be used after it exits.
    """
    scratch_dir = ManagedFolder(spark, get_shared_dir(spark), "scratch")
    token = _active_scratch_dir.set(scratch_dir.path)
    try:
        yield
    finally:
        _active_scratch_dir.reset(token)
        scratch_dir.remove()


def materialize(
    df: DataFrame,
    label: str,
    partition_by: str | list[str] | None = None,
    uncompressed: bool = False,
    cells: str | None = None,
) -> DataFrame:
    """Write `df` to Parquet and read it back, so it is computed once and Spark knows its size.

    `cells` names an array column holding values from many source columns. Dictionary encoding and statistics
    are disabled for it because they add per-value overhead with little gain in compression or data skipping.
    """
    spark = df.sparkSession
    path = new_temp_path(spark, label)
    writer = df.write.option("parquet.block.size", ROW_GROUP_BYTES)
    if uncompressed:
        writer = writer.option("compression", "none").option(
            "parquet.enable.dictionary", False
        )
    if cells:
        for setting in (
            "parquet.enable.dictionary",
            "parquet.column.statistics.enabled",
        ):
            writer = writer.option(f"{setting}#{cells}.list.element", False)
    writer.parquet(path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path)


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], object]]) -> list:
    """Run independent Spark actions concurrently and return their results once all have finished."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]
