"""Mergeable sketches that identify candidate duplicate keys in a corpus, with no false negatives.

A sketch grows with the corpus, so it is split into fixed-size shards, with all cells for a key in the
same shard. Each partition shuffles only the cells it updated, and each shard is merged by one task.
The result is a bitmap marking the cells that were hit at least twice.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, isnotnull, isnull

from peneira.llm.arrays import (
    split_batches,
    from_byte_planes,
    hash_range_index,
    mix64,
    run_starts,
    iter_runs,
    generate_seeds,
    to_byte_planes,
)
from peneira.workspace import materialize

SHARD_CELLS = 1 << 20
N_HASHES = 4
# Gives a false positive rate of about 1%.
CELLS_PER_KEY = 10
MAX_BROADCAST_BYTES = 32 << 20
_KEYS_PER_FLUSH = 1 << 19

# Maps a block of texts to the row index and 64-bit value of each key.
KeyFinder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
# Partial sketches for one shard: the cells each partition updated, and their values.
SketchParts = Iterable[tuple[np.ndarray, np.ndarray]]


class CountMinSketch:
    """Count-min sketch with saturating 8-bit counters. A key's minimum counter never undercounts, up to saturation."""

    fold = np.add

    @staticmethod
    def cells(hashes: np.ndarray) -> np.ndarray:
        width = SHARD_CELLS // N_HASHES
        return (hashes % width).view(np.int64) + width * np.arange(N_HASHES)[:, None]

    @staticmethod
    def merge(parts: SketchParts) -> np.ndarray:
        counters = np.zeros(SHARD_CELLS, np.uint8)
        for cells, counts in parts:
            counters[cells] += np.minimum(counts, 255 - counters[cells])
        return counters >= 2


class BloomFilterPair:
    """Two Bloom filters: one for keys seen at least once and one for keys seen at least twice."""

    fold = np.maximum

    @staticmethod
    def cells(hashes: np.ndarray) -> np.ndarray:
        return (hashes % SHARD_CELLS).view(np.int64)

    @staticmethod
    def merge(parts: SketchParts) -> np.ndarray:
        seen_once, seen_twice = np.zeros((2, SHARD_CELLS), bool)
        for cells, counts in parts:
            seen_twice[cells] |= seen_once[cells] | (counts >= 2)
            seen_once[cells] = True
        return seen_twice


class Prefilter(NamedTuple):
    """The input texts for a second pass, and a predicate that flags candidate duplicate keys in each block."""

    texts: DataFrame
    suspects: Callable[[pa.RecordBatch, np.ndarray], np.ndarray]


def build_duplicate_prefilter(
    texts: DataFrame,
    find_keys: KeyFinder,
    sketch_type: type[CountMinSketch | BloomFilterPair],
    n_keys: float,
    max_broadcast_bytes: int,
) -> Prefilter:
    """Build a duplicate-key prefilter for `texts` (`doc_id`, `version`, `text`), sized for about `n_keys` keys.

    The merged sketch is broadcast if it fits in `max_broadcast_bytes`. Otherwise it stays sharded and
    the keys are shuffled to their shards. Both strategies flag the same keys.
    """
    sketch = _Sketch(
        sketch_type,
        find_keys,
        n_shards=max(1, math.ceil(n_keys * CELLS_PER_KEY / SHARD_CELLS)),
    )
    partial_sketches = texts.select("text").mapInArrow(
        sketch.of_partition, "shard long, cells binary, values binary"
    )
    shards = partial_sketches.groupBy("shard").applyInArrow(
        lambda parts: sketch.merge(parts), "shard long, bits binary"
    )
    can_broadcast = sketch.n_shards * SHARD_CELLS // 8 <= max_broadcast_bytes
    return (_build_broadcast_prefilter if can_broadcast else _build_sharded_prefilter)(
        texts, sketch, shards
    )


class _Sketch(NamedTuple):
    kind: type[CountMinSketch | BloomFilterPair]
    find_keys: KeyFinder
    n_shards: int

    def cells(self, keys: np.ndarray) -> np.ndarray:
        """Return the keys' global cell indices across shards, with one row per hash function."""
        local_cells = self.kind.cells(mix64(keys + generate_seeds(N_HASHES)[:, None]))
        return local_cells + SHARD_CELLS * hash_range_index(keys, self.n_shards)

    def of_partition(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        key_buffer = []
        for block in split_batches(batches):
            key_buffer.append(self.find_keys(block["text"])[1])
            if sum(map(len, key_buffer)) >= _KEYS_PER_FLUSH:
                yield self.of_keys(np.concatenate(key_buffer))
                key_buffer.clear()
        if any(map(len, key_buffer)):
            yield self.of_keys(np.concatenate(key_buffer))

    def of_keys(self, keys: np.ndarray) -> pa.RecordBatch:
        keys, counts = np.unique(keys, return_counts=True)
        entries = np.sort(self.cells(keys) << 8 | np.minimum(counts, 255), axis=None)
        first_indices = run_starts(entries >> 8)
        values = np.minimum(
            self.kind.fold.reduceat(entries & 255, first_indices), 255
        ).astype(np.uint8)
        shard_ids, cells = np.divmod(entries[first_indices] >> 8, SHARD_CELLS)
        cells = cells.astype(np.int32)
        rows = [
            (shard_ids[run.start], to_byte_planes(cells[run]), values[run].tobytes())
            for run in iter_runs(shard_ids)
        ]
        return pa.record_batch(
            list(map(list, zip(*rows))), ["shard", "cells", "values"]
        )

    def merge(self, parts: pa.Table) -> pa.Table:
        cells = (from_byte_planes(data.as_py(), np.int32) for data in parts["cells"])
        values = (np.frombuffer(data.as_py(), np.uint8) for data in parts["values"])
        bits = np.packbits(self.kind.merge(zip(cells, values)), bitorder="little")
        return pa.table({"shard": parts["shard"][:1], "bits": [bits.tobytes()]})


def _all_bits_set(bits: np.ndarray, cells: np.ndarray) -> np.ndarray:
    return (bits[cells >> 3] >> (cells & 7) & 1).all(axis=0)


def _build_broadcast_prefilter(
    texts: DataFrame, sketch: _Sketch, shards: DataFrame
) -> Prefilter:
    bits = np.zeros((sketch.n_shards, SHARD_CELLS // 8), np.uint8)
    for shard_id, data in shards.collect():
        bits[shard_id] = np.frombuffer(data, np.uint8)
    broadcast_bits = texts.sparkSession.sparkContext.broadcast(bits.ravel())
    return Prefilter(
        texts, lambda _, keys: _all_bits_set(broadcast_bits.value, sketch.cells(keys))
    )


def _build_sharded_prefilter(
    texts: DataFrame, sketch: _Sketch, shards: DataFrame
) -> Prefilter:
    """Build a prefilter by shuffling keys to their shards and probing each shard's bitmap.

    Keys duplicated within a block skip the lookup, which limits skew from hot keys. Each shard's bitmap
    is sorted ahead of its keys, so the remaining keys are streamed and never have to fit in memory.
    """
    join_cols = ["doc_id", "version"]
    schema = "doc_id long, version int, key long"

    def extract_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_batches(batches):
            row_indices, keys = sketch.find_keys(block["text"])
            _, inverse, counts = np.unique(
                keys, return_inverse=True, return_counts=True
            )
            shard_ids = pa.array(
                hash_range_index(keys, sketch.n_shards), mask=counts[inverse] > 1
            )
            join_values = {name: block[name].take(row_indices) for name in join_cols}
            yield pa.record_batch(
                {**join_values, "key": keys.view(np.int64), "shard": shard_ids}
            )

    def probe_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_batch in (
            batch[run]
            for batch in batches
            for run in iter_runs(batch["shard"].to_numpy())
        ):
            if shard_batch["bits"][0].is_valid:
                bits = np.frombuffer(shard_batch["bits"][0].as_py(), np.uint8)
                shard_batch = shard_batch[1:]
            cells = (
                sketch.cells(shard_batch["key"].to_numpy().view(np.uint64))
                % SHARD_CELLS
            )
            yield shard_batch.select([*join_cols, "key"]).filter(
                _all_bits_set(bits, cells)
            )

    keys = materialize(texts.mapInArrow(extract_keys, f"{schema}, shard long"), "keys")
    keys_and_bitmaps = keys.where(isnotnull("shard")).unionByName(
        shards, allowMissingColumns=True
    )
    matched_keys = (
        keys_and_bitmaps.repartition("shard")
        .sortWithinPartitions("shard", isnull("bits"))
        .mapInArrow(probe_shards, schema)
    )
    candidate_keys = keys.where(isnull("shard")).drop("shard").unionByName(matched_keys)
    candidates_by_text = candidate_keys.groupBy(*join_cols).agg(
        collect_set("key").alias("suspects")
    )
    return Prefilter(
        texts.join(candidates_by_text.hint("shuffle_hash"), join_cols),
        lambda block, keys: np.isin(
            keys.view(np.int64), block["suspects"].flatten().to_numpy()
        ),
    )
