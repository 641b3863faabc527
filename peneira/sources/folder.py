"""File source for a directory tree on shared disk or any filesystem that PyArrow supports.

Tasks list and open the files directly. Spark's ``binaryFile`` source is unsuitable: it holds the
whole listing on the driver, skips empty files and names that start with an underscore, and cannot
read only the files selected by a join.
"""

import io
import logging
import math
import sys
import time
from codecs import BOM_UTF8
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from functools import partial, reduce
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    count_if,
    explode,
    lit,
    monotonically_increasing_id,
    sequence,
    split,
    when,
)

from peneira.functions.paths import CSV_EXTENSIONS, has_extension
from peneira.operators.scaling import join_file_metadata
from peneira.operators.versions import VERSION_KEY
from peneira.sources.files import LISTING_COLUMNS, read_records
from peneira.sources.large_csv import parse_csv_lines
from peneira.workspace import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

log = logging.getLogger(__name__)

_FILE = "file"
_FOLDER = "folder"
_UNREADABLE = "unreadable"
_ENTRY_DDL = (
    "file_path string, kind string, modified_at timestamp_ntz, size_bytes bigint"
)
_ENTRY_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "kind": pa.string(),
        "modified_at": pa.timestamp("us"),
        "size_bytes": pa.int64(),
    }
)
_ENTRIES_PER_BATCH = 10_000
_BYTES_PER_TASK = 64 << 20


def _build_entry(path: str, info: fs.FileInfo) -> dict:
    kind = _FOLDER if info.type == fs.FileType.Directory else _FILE
    return {
        "file_path": path,
        "kind": kind,
        "modified_at": (info.mtime_ns or 0) // 1000,
        "size_bytes": info.size or 0,
    }


def _batch_entries(entries: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    entries = iter(entries)
    while chunk := list(islice(entries, _ENTRIES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, _ENTRY_SCHEMA)


def _get_entry_name(info: fs.FileInfo) -> str:
    """Return the base name, escaping invalid UTF-8. Such entries cannot be opened and are reported as unreadable."""
    try:
        return info.base_name
    except UnicodeDecodeError as error:
        return error.object.decode(errors="backslashreplace")


def _list_folders(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = fs.FileSystem.from_uri(root)
    for batch in batches:
        for folder in batch["file_path"].to_pylist():
            try:
                infos = filesystem.get_file_info(
                    fs.FileSelector(f"{base_path}/{folder}".rstrip("/"))
                )
            except (OSError, UnicodeError):
                yield from _batch_entries([{"file_path": folder, "kind": _UNREADABLE}])
            else:
                yield from _batch_entries(
                    _build_entry(f"{folder}/{_get_entry_name(info)}".lstrip("/"), info)
                    for info in infos
                )


def _stat_files(
    root: str, settle_seconds: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = fs.FileSystem.from_uri(root)

    def iter_file_entries(paths: list[str]) -> Iterator[dict]:
        for path in paths:
            try:
                info = filesystem.get_file_info(f"{base_path}/{path}")
            except (OSError, ValueError):
                continue
            if info.is_file:
                yield _build_entry(path, info)

    for batch in batches:
        paths = batch["file_path"].to_pylist()
        entries = list(iter_file_entries(paths))
        ages = [time.time() - entry["modified_at"] / 1e6 for entry in entries]
        if recent_ages := [age for age in ages if 0 <= age < settle_seconds]:
            time.sleep(settle_seconds - min(recent_ages))
            entries = iter_file_entries(paths)
        yield from _batch_entries(entries)


def _read_file_contents(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = fs.FileSystem.from_uri(root)
    for batch in batches:
        for index, entry in enumerate(batch.to_pylist()):
            try:
                with _open_if_unchanged(filesystem, base_path, entry) as file:
                    data = file.read()
            except OSError:
                data = None
            yield batch.take([index]).append_column(
                "file_bytes", pa.array([data], pa.binary())
            )


def _open_if_unchanged(
    filesystem: fs.FileSystem, base_path: str, entry: dict
) -> pa.NativeFile:
    file = filesystem.open_input_file(f"{base_path}/{entry['file_path']}")
    if file.size() != entry["size_bytes"]:
        file.close()
        raise OSError("the file has changed since it was listed")
    return file


def _read_blocks(
    root: str, block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = fs.FileSystem.from_uri(root)
    for batch in batches:
        for index, entry in enumerate(batch.to_pylist()):
            try:
                with io.BufferedReader(
                    _open_if_unchanged(filesystem, base_path, entry)
                ) as file:
                    lines = _read_lines_in_range(
                        file, entry["block"], entry["block"] + block_bytes
                    )
            except OSError:
                lines = [None]
            yield batch.take(pa.repeat(index, len(lines))).append_column(
                "data", pa.array(lines, pa.binary())
            )


def _read_lines_in_range(file: io.BufferedReader, start: int, end: int) -> list[bytes]:
    if start:
        file.seek(start - 1)
        file.readline(end - start + 1)
    data = file.read(max(end - file.tell(), 0))
    if not data:
        return []
    if not data.endswith(b"\n"):
        data += file.readline()
    return (
        data.removeprefix(b"" if start else BOM_UTF8).removesuffix(b"\n").split(b"\n")
    )


def _assign_file_ids(files: DataFrame) -> DataFrame:
    return materialize(
        files.drop("kind").withColumn("file_id", monotonically_increasing_id()),
        "listing",
    )


@dataclass(frozen=True)
class Folder:
    """Source for the files under `root`, an absolute path or URI. Paths are relative to it and timestamps are UTC.

    A file of any size that is missing, locked or resized at read time fails without affecting other files.

    Attributes:
        sheet_name: The worksheet to read from workbooks. Defaults to the first.
        large_file_bytes: CSV files above this size are read in parallel, in blocks of this size.
        settle_seconds: Minimum file age. More recently modified files may still be being written and are deferred.
    """

    spark: SparkSession
    root: str
    sheet_name: str | None = None
    large_file_bytes: int = 32 << 20
    settle_seconds: float = 1.0

    def __post_init__(self) -> None:
        filesystem, base_path = fs.FileSystem.from_uri(self.root)
        if filesystem.get_file_info(base_path).type != fs.FileType.Directory:
            raise NotADirectoryError(f"{self.root} is not a folder")

    def listing(self) -> DataFrame:
        """List files with their `size_bytes`, excluding those modified in the last `settle_seconds`.

        The tree is traversed breadth-first, in parallel. Unreadable folders are logged and skipped
        until the next listing.
        """
        list_folders = partial(_list_folders, self.root)
        kind = col("kind")
        folders = self.spark.range(1, numPartitions=1).select(
            lit("").alias("file_path")
        )
        levels = []
        while folders is not None:
            levels.append(
                level := materialize(
                    folders.mapInArrow(list_folders, _ENTRY_DDL), "level"
                )
            )
            unreadable_path = when(kind == _UNREADABLE, col("file_path"))
            n_folders, n_unreadable, example_path = level.agg(
                count_if(kind == _FOLDER),
                count(unreadable_path),
                F.min(unreadable_path),
            ).first()
            if n_unreadable:
                log.warning(
                    "%d folders could not be read, such as %r",
                    n_unreadable,
                    example_path,
                )
            folders = (
                level.where(kind == _FOLDER).repartition(min(n_folders, self._cores))
                if n_folders
                else None
            )

        now = datetime.now(UTC).replace(tzinfo=None)
        since, until = (
            lit(str(now + timedelta(seconds=s))).cast("timestamp_ntz")
            for s in (-self.settle_seconds, 0)
        )
        is_stable = ~col("modified_at").between(since, until)
        return _assign_file_ids(
            reduce(DataFrame.union, levels).where((kind == _FILE) & is_stable)
        )

    def look_up(self, versions: DataFrame) -> DataFrame:
        """Return the files matching `versions`, checking only their paths and waiting for recently modified files."""
        is_under_root = ~array_contains(split("file_path", "/"), "..")
        paths = (
            versions.where(is_under_root)
            .select("file_path")
            .repartition(self._cores, "file_path")
            .distinct()
        )
        entries = paths.mapInArrow(
            partial(_stat_files, self.root, self.settle_seconds), _ENTRY_DDL
        )
        return _assign_file_ids(entries.join(versions, VERSION_KEY, "left_semi"))

    def records(self, versions: DataFrame) -> DataFrame:
        size = col("size_bytes")
        is_large = has_extension(col("file_path"), CSV_EXTENSIONS) & (
            size > self.large_file_bytes
        )
        small_bytes, large_bytes = versions.agg(
            F.sum(when(~is_large, size)), F.sum(when(is_large, size))
        ).first()
        records = read_records(
            versions.where(~is_large),
            self.sheet_name,
            partial(self._opened, small_bytes or 0),
        )
        if large_bytes:
            large_files = versions.where(is_large)
            read_lines = partial(self._lines, large_bytes, large_files)
            large_file_records = parse_csv_lines(read_lines).withColumnRenamed(
                "source", "file_id"
            )
            records = records.unionByName(
                join_file_metadata(
                    large_file_records,
                    large_files.select(*LISTING_COLUMNS),
                    ["file_id"],
                    "row_no",
                )
            )
        return records

    @property
    def _cores(self) -> int:
        return self.spark.sparkContext.defaultParallelism

    def _tasks(self, n_bytes: int) -> int:
        return max(self._cores, math.ceil(n_bytes / _BYTES_PER_TASK))

    def _opened(self, n_bytes: int, files: DataFrame) -> DataFrame:
        entries = files.select(*LISTING_COLUMNS, "size_bytes").repartition(
            self._tasks(n_bytes), "file_id"
        )
        return entries.mapInArrow(
            partial(_read_file_contents, self.root),
            f"{entries.schema.toDDL()}, file_bytes binary",
        )

    def _lines(
        self, n_bytes: int, files: DataFrame, selected_files: DataFrame | None
    ) -> DataFrame:
        files = files.select(col("file_id").alias("source"), "file_path", "size_bytes")
        offsets = sequence(lit(0), col("size_bytes") - 1, lit(self.large_file_bytes))
        blocks = (
            files if selected_files is None else files.join(selected_files, "source")
        ).withColumn("block", explode(offsets))
        read_blocks = partial(_read_blocks, self.root, self.large_file_bytes)
        partitioned_blocks = blocks.repartition(self._tasks(n_bytes), "source", "block")
        lines = partitioned_blocks.mapInArrow(
            read_blocks, f"{blocks.schema.toDDL()}, data binary"
        )
        return lines.withColumnRenamed("size_bytes", "n_bytes")
