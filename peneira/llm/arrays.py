"""NumPy and Arrow helpers for the inside of tasks."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20


def iter_text_blocks(texts: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Row ranges of about `max_bytes` of text, which bound a task's working arrays. No text is cut."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + 1
    return iter_runs(sizes_to_offsets(sizes)[:-1] // max_bytes)


def split_batches(
    batches: Iterator[pa.RecordBatch], max_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows, in batches of about `max_bytes` of their `text` column."""
    for batch in batches:
        for rows in iter_text_blocks(batch["text"], max_bytes):
            yield batch[rows]


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """The texts as bytes, with null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def sizes_to_offsets(sizes) -> np.ndarray:
    """Where each part starts if parts of these sizes lie end to end, followed by the total."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """``range(start, start + size)`` for every pair, end to end."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """The rows that differ from the row before them in any column."""
    differs = np.ones(len(columns[0]), bool)
    differs[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(differs)


def iter_runs(values: np.ndarray) -> Iterator[slice]:
    """The stretches of equal values."""
    return (
        slice(*ends) for ends in pairwise([*run_starts(values).tolist(), len(values)])
    )


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of half-open spans, as ordered spans that do not touch."""
    order = np.argsort(starts)
    starts = starts[order]
    reach = np.maximum.accumulate(ends[order])
    apart = np.ones(len(starts) + 1, bool)
    apart[1:-1] = starts[1:] > reach[:-1]
    return starts[apart[:-1]], reach[apart[1:]]


def look_up(ordered: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The indices of the `keys` that are in the sorted array, and the first place of each in it."""
    places = np.searchsorted(ordered, keys)
    found = np.flatnonzero(places < len(ordered))
    found = found[ordered[places[found]] == keys[found]]
    return found, places[found]


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one, with the constants of SplitMix64."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def generate_seeds(count: int) -> np.ndarray:
    """Fixed, well-spread values that turn `mix` into as many independent hash functions."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * 0x9E3779B97F4A7C15)


def hash_range_index(hashes: np.ndarray, n_ranges: int) -> np.ndarray:
    """Which of `n_ranges` equal ranges each hash lies in. Sorted hashes give sorted answers."""
    return ((hashes >> 32) * np.uint64(n_ranges) >> 32).astype(np.int64)


def sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce every `width` consecutive values, in log(width) steps that combine two shorter windows."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def to_byte_planes(values: np.ndarray) -> bytes:
    """All first bytes, then all second bytes and so on, so that sorted or small numbers compress in a shuffle."""
    return (
        np.ascontiguousarray(values)
        .view(np.uint8)
        .reshape(-1, values.itemsize)
        .T.tobytes()
    )


def from_byte_planes(data: bytes, dtype: type) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(np.dtype(dtype).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(dtype).ravel()
