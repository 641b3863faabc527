"""Regroup exploded cells into rows without a shuffle.

After ``explode``, a row's cells are still contiguous within their partition. Spark does not know that,
so ``groupBy`` would sort and shuffle all of them. Here NumPy only computes indices and offsets for each
Arrow batch; the values themselves are never processed in Python.
"""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

# Serialize this module with the task closure, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _non_null_indices(array: pa.Array) -> np.ndarray:
    return np.flatnonzero(array.is_valid().to_numpy(zero_copy_only=False))


def _regroup_batch(cells: pa.RecordBatch) -> pa.RecordBatch:
    row_starts = _non_null_indices(cells.column(0))
    slots = cells["slot"].to_numpy()
    row_bounds = np.append(row_starts, len(cells))
    offsets = np.append(0, np.cumsum(np.maximum.reduceat(slots, row_starts) + 1))
    source_indices = np.full(offsets[-1], -1)
    source_indices[np.repeat(offsets[:-1], np.diff(row_bounds)) + slots] = np.arange(
        len(cells)
    )

    values = pa.ListArray.from_arrays(
        offsets, cells["value"].take(pa.array(source_indices, mask=source_indices < 0))
    )
    notes = pa.ListArray.from_arrays(
        np.searchsorted(_non_null_indices(cells["note"]), row_bounds),
        cells["note"].drop_null(),
    )
    rows = cells.drop_columns(["slot", "value", "note"]).take(row_starts)
    return rows.append_column("values", values).append_column("notes", notes)


def _regroup_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        cells = pa.concat_batches([*buffered, batch])
        last_row_start = _non_null_indices(cells.column(0))[-1]
        buffered = [cells.slice(last_row_start)]
        if last_row_start:
            yield _regroup_batch(cells.slice(0, last_row_start))
    yield from map(_regroup_batch, buffered)


def regroup(
    cells: DataFrame,
    passthrough_cols: Sequence[str],
    is_row_start: Column,
    slot: Column,
    value: Column,
    note: Column,
) -> DataFrame:
    """Regroup contiguous cells into rows. There must be no shuffle between their ``explode`` and this call.

    Each row takes `passthrough_cols` from the cell where `is_row_start` is true; the first of these columns
    must never be null. The `values` array holds each string `value` at index `slot`, with null in the gaps.
    The `notes` array holds each non-null string `note`.
    """
    projected = cells.select(
        *(when(is_row_start, col(name)).alias(name) for name in passthrough_cols),
        slot.alias("slot"),
        value.alias("value"),
        note.alias("note"),
    )
    schema = f"{projected.select(*passthrough_cols).schema.toDDL()}, values array<string>, notes array<string>"
    return projected.mapInArrow(_regroup_batches, schema)
