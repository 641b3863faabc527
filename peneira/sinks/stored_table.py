"""A Parquet table that supports upserts and deletes by key.

Plain Parquet can only replace a file's rows by rewriting the table or by partitioning by source
file, and neither scales to millions of files. Instead, each write adds a new folder, followed by a
small commit file that lists the active folders. Writes are atomic and their cost is proportional to
the rows written. A failed job leaves the table unchanged, and data is never physically deleted.

Small, recent folders are compacted as they accumulate, which keeps reads fast under frequent writes
without rewriting large, old folders. A table supports only one writer at a time.
"""

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import IntegerType, StructField, StructType

from peneira import filesystem
from peneira.operators.scaling import join_file_metadata

MAX_FOLDERS = 16

# Cleaned headers never contain "#" or "-", so these cannot collide with a data column.
_WRITTEN_IN = "#written_in"
_REPLACED_IN = "#replaced_in"
_ROW_INDEX = "#row_index"
TABLE_LABEL = "table-label"


class BatchId(NamedTuple):
    """A micro-batch identifier for idempotent writes. A table skips batches it has already committed."""

    stream: str
    number: int


class StagedKeys(NamedTuple):
    """A folder of tombstone keys that take effect only when an upsert commits them with rows of the same `stamp`."""

    folder: str
    stamp: int


@dataclass(frozen=True)
class _Commit:
    """A commit log entry listing the active data folders (`rows`) and tombstone folders (`replacing`).

    A tombstone invalidates all rows with the same key and a lower sequence number (`stamp`).
    """

    number: int
    schema: dict
    rows: list[str] = field(default_factory=list)
    replacing: list[str] = field(default_factory=list)
    last_batches: dict[str, int] = field(default_factory=dict)
    stamp: int = 0

    def successor(self) -> "_Commit":
        return replace(
            self, number=self.number + 1, stamp=max(self.stamp, self.number) + 1
        )

    def with_keys(self, keys: StagedKeys) -> "_Commit":
        return replace(
            self,
            stamp=keys.stamp,
            replacing=[*self.replacing, keys.folder] if self.rows else [],
        )

    @property
    def columns(self) -> StructType:
        return StructType.fromJson(self.schema)


def conform_to_schema(
    df: DataFrame, schema: StructType, *extra_exprs: str
) -> DataFrame:
    """Cast `df` to `schema`, fill missing columns with null, and append the SQL expressions `extra_exprs`."""
    quoted_names = {name: f"`{name}`" for name in df.columns}
    types = {column.name: column.dataType.simpleString() for column in schema}
    casts = (
        f"CAST({quoted_names.get(name, 'NULL')} AS {data_type}) AS `{name}`"
        for name, data_type in types.items()
    )
    return df.selectExpr(*casts, *extra_exprs)


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    return conform_to_schema(
        spark.range(0).limit(0),
        StructType.fromDDL(schema) if isinstance(schema, str) else schema,
    )


class StoredTable:
    """A keyed Parquet table at `path`, with `schema` as its initial schema.

    Multiple rows may share a `key`. If `is_unique` is set, the caller guarantees unique keys and
    upserts skip writing a separate tombstone folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        schema: str | None = None,
        is_unique: bool = False,
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self._is_unique = is_unique
        self._last_seen = _Commit(
            0, (StructType.fromDDL(schema) if schema else StructType()).jsonValue()
        )

    @property
    def schema(self) -> StructType:
        return self._last_commit().columns

    @property
    def n_folders(self) -> int:
        """The number of folders a read must scan: 0 before the first write, 1 after `compact`."""
        commit = self._last_commit()
        return len({*commit.rows, *commit.replacing})

    def has_taken(self, batch: BatchId) -> bool:
        return batch.number <= self._last_commit().last_batches.get(batch.stream, -1)

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes."""
        commit = self._last_commit()
        if not commit.rows:
            return empty_frame(self.spark, commit.columns)
        return self._live_rows(commit, commit.rows).drop(_WRITTEN_IN)

    def declare(self, schema: StructType) -> None:
        """Set the schema of a table that has never held rows."""
        commit = self._begin()
        if commit.rows:
            raise ValueError(f"{self.path} has already been written")
        self._publish(replace(commit, schema=schema.jsonValue()))

    def overwrite(self, df: DataFrame) -> None:
        """Replace the table's data and schema with those of `df`."""
        empty_commit = replace(
            self._begin(), schema=StructType().jsonValue(), rows=[], replacing=[]
        )
        self._publish(self._with_rows(empty_commit, df))

    def append(self, df: DataFrame, batch: BatchId | None = None) -> None:
        """Append rows. New columns are added to the schema and read as null in existing rows."""
        if not (batch and self.has_taken(batch)):
            self._publish(self._with_rows(self._begin(batch), df))

    def upsert(
        self,
        df: DataFrame,
        unlisted: Sequence[str] = (),
        keys: StagedKeys | None = None,
    ) -> DataFrame:
        """Write `df`, replacing all stored rows with matching keys, and return the written rows.

        The `unlisted` columns are included in the result but not added to the table schema. Passing
        `keys` from `stage_keys` avoids reading the rows back to derive their keys.
        """
        commit = self._begin().with_keys(keys) if keys else self._begin()
        commit = self._with_rows(commit, df, unlisted)
        *existing_folders, folder = commit.rows
        written = self._scan(
            [folder], [*commit.columns, *(df.schema[name] for name in unlisted)]
        ).drop(_WRITTEN_IN)
        if existing_folders and self._is_unique:
            commit = replace(commit, replacing=[*commit.replacing, folder])
        elif existing_folders and not keys:
            commit = self._without_keys(commit, written.select(*self.key).distinct())
        self._publish(commit)
        return written

    @staticmethod
    def stage_keys(tables: Mapping[str, "StoredTable"], keys: DataFrame) -> StagedKeys:
        """Stage the keys for the next upsert into each of `tables` in a single write.

        The tables must share key columns and a filesystem. The `TABLE_LABEL` column maps each key to
        an entry in `tables`, and every table must receive at least one key. If no table has rows to
        replace, `keys` is not evaluated.
        """
        commits = {label: table._begin() for label, table in tables.items()}
        staged = StagedKeys(
            _new_folder_name("keys"),
            max((commit.stamp for commit in commits.values()), default=0),
        )
        if populated_tables := {
            label: tables[label] for label, commit in commits.items() if commit.rows
        }:
            _write_by_label(
                populated_tables,
                staged.folder,
                keys.withColumn(_WRITTEN_IN, lit(staged.stamp)),
            )
        return staged

    @staticmethod
    def upsert_each(
        tables: Mapping[str, "StoredTable"], df: DataFrame, keys: StagedKeys
    ) -> None:
        """Upsert into multiple tables using as many Spark jobs as a single `upsert`.

        The tables must share a schema, key columns and a filesystem. The `TABLE_LABEL` column maps
        each row to an entry in `tables`, and every table must receive at least one row.
        """
        commits = {
            label: _evolve_schema(table._begin(), df, [TABLE_LABEL])
            for label, table in tables.items()
        }
        schema = next(iter(commits.values())).columns
        folder = _new_folder_name("rows")
        _write_by_label(
            tables,
            folder,
            conform_to_schema(
                df, schema, f"`{TABLE_LABEL}`", f"{keys.stamp} AS `{_WRITTEN_IN}`"
            ),
        )
        for label, commit in commits.items():
            tables[label]._publish(
                replace(commit.with_keys(keys), rows=[*commit.rows, folder])
            )

    def delete(self, keys: DataFrame) -> None:
        """Delete all rows matching `keys`."""
        commit = self._begin()
        if commit.rows:
            self._publish(self._without_keys(commit, keys))

    def delete_and_append(
        self, keys: DataFrame, df: DataFrame, batch: BatchId | None = None
    ) -> None:
        """Delete the rows matching `keys` and append `df` in one atomic commit."""
        if not (batch and self.has_taken(batch)):
            commit = self._begin(batch)
            self._publish(
                self._with_rows(
                    self._without_keys(commit, keys) if commit.rows else commit, df
                )
            )

    def compact(self) -> None:
        """Rewrite the table as one folder so that reads avoid the tombstone join."""
        if self.n_folders > 1:
            self._publish(
                self._with_rows(
                    replace(self._begin(), rows=[], replacing=[]), self.read()
                )
            )

    def _last_commit(self) -> _Commit:
        """Find the latest commit by exponential search. Commit numbers are contiguous, so no listing is needed."""
        commit = self._last_seen
        number, step = commit.number, 1
        while step:
            commit_exists = filesystem.exists(
                self.spark, self._commit_path(number + step)
            )
            number, step = (
                (number + step, 2 * step) if commit_exists else (number, step // 2)
            )
        if number > commit.number:
            commit_json = filesystem.read_text(self.spark, self._commit_path(number))
            commit = self._last_seen = _Commit(**json.loads(commit_json))
        return commit

    def _commit_path(self, number: int) -> str:
        return f"{self.path}/commits/{number:010}.json"

    def _begin(self, batch: BatchId | None = None) -> _Commit:
        commit = self._last_commit().successor()
        return (
            replace(
                commit, last_batches=commit.last_batches | {batch.stream: batch.number}
            )
            if batch
            else commit
        )

    def _publish(self, commit: _Commit) -> None:
        commit = self._merged(commit)
        filesystem.write_text_atomically(
            self.spark, self._commit_path(commit.number), json.dumps(asdict(commit))
        )
        self._last_seen = commit

    def _merged(self, commit: _Commit) -> _Commit:
        """Compact data and tombstones into fewer than `MAX_FOLDERS` folders each, preserving sequence numbers."""
        if len(commit.replacing) >= MAX_FOLDERS:
            retained, to_compact = self._split_by_size(commit.replacing)
            keys = self._replaced_keys(commit, to_compact).withColumnRenamed(
                _REPLACED_IN, _WRITTEN_IN
            )
            commit = replace(commit, replacing=[*retained, self._write("keys", keys)])
        if len(commit.rows) >= MAX_FOLDERS:
            retained, to_compact = self._split_by_size(commit.rows)
            compacted_folder = self._write(
                "rows", self._live_rows(commit, to_compact).hint("rebalance")
            )
            commit = replace(
                commit,
                rows=[*retained, compacted_folder],
                replacing=commit.replacing if retained else [],
            )
        return commit

    def _split_by_size(self, folders: list[str]) -> tuple[list[str], list[str]]:
        """Split `folders` into those to retain and those to compact.

        Compaction covers the newer half and extends to older folders while each is no larger than
        the combined size of those already selected.
        """
        sizes = [
            filesystem.get_folder_size(self.spark, f"{self.path}/{folder}")
            for folder in folders
        ]
        split_index = len(folders) // 2
        while split_index and sizes[split_index - 1] <= sum(sizes[split_index:]):
            split_index -= 1
        return folders[:split_index], folders[split_index:]

    def _replaced_keys(self, commit: _Commit, folders: list[str]) -> DataFrame:
        keys = self._scan(folders, [commit.columns[name] for name in self.key])
        return keys.groupBy(*self.key).agg(F.max(_WRITTEN_IN).alias(_REPLACED_IN))

    def _live_rows(self, commit: _Commit, folders: list[str]) -> DataFrame:
        df = self._scan(folders, commit.columns.fields)
        if not commit.replacing:
            return df
        indexed = df.withColumn(_ROW_INDEX, df.metadataColumn("_metadata").row_index)
        joined = join_file_metadata(
            indexed,
            self._replaced_keys(commit, commit.replacing),
            self.key,
            _ROW_INDEX,
            "left",
        )
        return joined.where(col(_WRITTEN_IN) >= coalesce(_REPLACED_IN, lit(0))).select(
            df.columns
        )

    def _with_rows(
        self, commit: _Commit, df: DataFrame, unlisted: Sequence[str] = ()
    ) -> _Commit:
        commit = _evolve_schema(commit, df, unlisted)
        folder = self._write(
            "rows",
            conform_to_schema(
                df, commit.columns, *unlisted, f"{commit.stamp} AS `{_WRITTEN_IN}`"
            ),
        )
        return replace(commit, rows=[*commit.rows, folder])

    def _without_keys(self, commit: _Commit, keys: DataFrame) -> _Commit:
        key_schema = StructType([commit.columns[name] for name in self.key])
        folder = self._write(
            "keys",
            conform_to_schema(keys, key_schema, f"{commit.stamp} AS `{_WRITTEN_IN}`"),
        )
        return replace(commit, replacing=[*commit.replacing, folder])

    def _write(self, prefix: str, df: DataFrame) -> str:
        folder = _new_folder_name(prefix)
        df.write.parquet(f"{self.path}/{folder}")
        return folder

    def _scan(self, folders: list[str], columns: list[StructField]) -> DataFrame:
        schema = StructType([*columns, StructField(_WRITTEN_IN, IntegerType())])
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{folder}" for folder in folders)
        )


def _new_folder_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex}"


def _write_by_label(
    tables: Mapping[str, StoredTable], folder: str, df: DataFrame
) -> None:
    """Write `df` partitioned by `TABLE_LABEL`, then move each partition to `folder` under its table."""
    first_table = next(iter(tables.values()))
    staging_folder = filesystem.ManagedFolder(
        first_table.spark, first_table.path, "staged"
    )
    df.write.parquet(staging_folder.path, partitionBy=TABLE_LABEL)
    for label, table in tables.items():
        staging_folder.hand_over(f"{TABLE_LABEL}={label}", f"{table.path}/{folder}")
    staging_folder.remove()


def _evolve_schema(commit: _Commit, df: DataFrame, unlisted: Sequence[str]) -> _Commit:
    schema = commit.columns
    for column in df.schema:
        if column.name not in schema.names and column.name not in unlisted:
            schema.add(column.name, column.dataType, metadata=column.metadata)
    return replace(commit, schema=schema.jsonValue())
