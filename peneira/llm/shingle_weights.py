"""TF-IDF and TF vectors of word shingles, with exact document frequencies over the whole corpus.

Distinct texts are hash-partitioned into evenly sized *blocks*, and shingle hashes into the same number of
*ranges*. Each block sends each range one row with its distinct shingles and their counts, and receives
the totals for shingles that occur in more than one text. This limits skew: a shingle that occurs in every
document adds only one entry per block to its range.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import first, isnotnull

from peneira.llm.arrays import (
    from_byte_planes,
    hash_range_index,
    look_up,
    sizes_to_offsets,
    concat_ranges,
    run_starts,
    iter_runs,
    to_byte_planes,
)
from peneira.llm.frames import hash_bucket
from peneira.llm.words import NORMALISED_WORD_PATTERN, WordSpans, window_hashes
from peneira.operators.scaling import shuffle_partition_count

_BLOCK_BYTES = 6 << 20
# Above 400 GB, blocks grow so that each row still covers this many bytes of text (100 MB blocks at 100 TB).
_MIN_BYTES_PER_ROW = 100
_COUNTS_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "range": pa.int64(),
        "shingles": pa.binary(),
        "counts": pa.binary(),
    }
)
_COUNTS_DDL = "block long, range long, shingles binary, counts binary"
WEIGHTING_SCHEMES = ("tf_idf", "tf")
_WEIGHTS_TYPE = pa.struct(
    {"weights": pa.binary(), "shared_weight": pa.float64(), "own_weight": pa.float64()}
)
_WEIGHTS_DDL = "struct<weights: binary, shared_weight: double, own_weight: double>"
_VECTORS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "shingles": pa.binary()}
    | dict.fromkeys(WEIGHTING_SCHEMES, _WEIGHTS_TYPE)
)
_VECTORS_DDL = ", ".join(
    [
        "doc_id long",
        "shingles binary",
        *(f"{scheme} {_WEIGHTS_DDL}" for scheme in WEIGHTING_SCHEMES),
    ]
)


class Weighting(NamedTuple):
    """Weighting parameters. TF-IDF is ``tf * (1 + ln((1 + n_texts) / (1 + df)))``, where df counts distinct texts."""

    shingle_words: int
    n_texts: int
    n_bytes: int
    min_shared: float


def build_shingle_vectors(texts: DataFrame, weighting: Weighting) -> DataFrame:
    """Build one vector per distinct `digest` in `texts`, keyed by its smallest `doc_id`.

    `shingles` (uint64) holds the shingles shared with other texts. Each of the `WEIGHTING_SCHEMES` stores
    their `weights` (float32), which sum to `shared_weight`. Shingles unique to the text cannot match, so
    only their total weight is stored, as `own_weight`.
    A text that shares less than `min_shared` of its weight cannot reach that similarity with any other
    text, so that scheme is null. The text is dropped if both schemes are null.
    """
    block_bytes = max(_BLOCK_BYTES, math.isqrt(_MIN_BYTES_PER_ROW * weighting.n_bytes))
    n_blocks = max(
        shuffle_partition_count(texts.sparkSession),
        math.ceil(weighting.n_bytes / block_bytes),
    )
    blocks = (
        texts.sortWithinPartitions("digest", "doc_id")
        .mapInArrow(_deduplicate_by_digest, texts.schema)
        .withColumn("block", hash_bucket(n_blocks, "digest"))
        .repartition("block")
        .groupBy("block", "digest")
        .agg(F.min("doc_id").alias("doc_id"), first("text").alias("text"))
        .groupBy("block")
    )
    counts = blocks.applyInArrow(
        lambda block: _count_block_shingles(block, weighting.shingle_words, n_blocks),
        _COUNTS_DDL,
    )
    totals = (
        counts.groupBy("range")
        .applyInArrow(_aggregate_range_counts, _COUNTS_DDL)
        .groupBy("block")
    )
    cogrouped = blocks.cogroup(totals)
    return cogrouped.applyInArrow(
        lambda block, global_counts: _compute_weights(
            block, global_counts, weighting, n_blocks
        ),
        _VECTORS_DDL,
    )


def select_weighting_scheme(vectors: DataFrame, scheme: str) -> DataFrame:
    """Select the `build_shingle_vectors` rows where `scheme` is not null and flatten its fields into columns."""
    return vectors.where(isnotnull(scheme)).select("doc_id", "shingles", f"{scheme}.*")


def _deduplicate_by_digest(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate a sorted partition by digest, so each distinct text is shuffled only once per task."""
    last_digest = None
    for batch in batches:
        digests = [last_digest, *batch["digest"].to_pylist()]
        last_digest = digests[-1]
        yield batch.filter(
            pa.array(
                [
                    current != previous
                    for previous, current in zip(digests, digests[1:])
                ],
                pa.bool_(),
            )
        )


def _term_frequencies(
    texts: pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, hash and count of each text's distinct shingles.

    A text with at least one word but fewer than `width` is padded to a single shingle.
    """
    words = WordSpans(texts, NORMALISED_WORD_PATTERN)
    padded_lengths = np.where(words.counts > 0, np.maximum(words.counts, width), 0)
    offsets = sizes_to_offsets(padded_lengths)
    padded_hashes = np.zeros(offsets[-1], np.uint64)
    padded_hashes[concat_ranges(offsets[:-1], words.counts)] = words.hashes()
    n_shingles = np.maximum(padded_lengths - width + 1, 0)
    shingles = window_hashes(padded_hashes, width)[
        concat_ranges(offsets[:-1], n_shingles)
    ]
    row_indices = np.repeat(np.arange(len(padded_lengths)), n_shingles)
    for run in iter_runs(row_indices):
        shingles[run].sort()
    first_indices = run_starts(row_indices, shingles)
    return (
        row_indices[first_indices],
        shingles[first_indices],
        np.diff(first_indices, append=len(row_indices)),
    )


def _count_block_shingles(texts: pa.Table, width: int, n_ranges: int) -> pa.Table:
    shingles, counts = np.unique(
        _term_frequencies(texts["text"], width)[1], return_counts=True
    )
    block_id = texts["block"][0].as_py()
    range_ids = hash_range_index(shingles, n_ranges)
    rows = [
        (
            block_id,
            range_ids[run.start],
            to_byte_planes(shingles[run]),
            to_byte_planes(counts[run]),
        )
        for run in iter_runs(range_ids)
    ]
    return _to_arrow_table(rows, _COUNTS_SCHEMA)


def _aggregate_range_counts(asked: pa.Table) -> pa.Table:
    """Sum one hash range's counts across blocks and return the totals of each block's shared shingles.

    Each block can recompute its own hashes, so the output `shingles` is only a bitmap of which are shared.
    """
    shingles = [
        from_byte_planes(data, np.uint64) for data in asked["shingles"].to_pylist()
    ]
    inverse = np.unique(np.concatenate(shingles), return_inverse=True)[1]
    totals = np.bincount(inverse, _decode_counts(asked)).astype(np.int64)[inverse]
    totals_by_block = zip(
        asked["block"].to_pylist(),
        np.split(totals, sizes_to_offsets(list(map(len, shingles)))[1:]),
    )
    range_id = asked["range"][0].as_py()
    rows = [
        (
            block_id,
            range_id,
            np.packbits(counts > 1).tobytes(),
            to_byte_planes(counts[counts > 1]),
        )
        for block_id, counts in totals_by_block
    ]
    return _to_arrow_table(rows, _COUNTS_SCHEMA)


def _to_arrow_table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_struct_array(pa.array(rows, pa.struct(schema)))


def _decode_counts(table: pa.Table) -> np.ndarray:
    return np.concatenate(
        [from_byte_planes(data, np.int64) for data in table["counts"].to_pylist()]
    )


def _compute_weights(
    texts: pa.Table, global_counts: pa.Table, weighting: Weighting, n_ranges: int
) -> pa.Table:
    if not len(global_counts):
        return _VECTORS_SCHEMA.empty_table()
    row_indices, shingles, tf = _term_frequencies(
        texts["text"], weighting.shingle_words
    )
    sorted_shingles = np.sort(shingles)
    global_counts = global_counts.sort_by("range")
    distinct_shingles = sorted_shingles[run_starts(sorted_shingles)]
    range_bitmaps = zip(
        global_counts["shingles"].to_pylist(),
        iter_runs(hash_range_index(distinct_shingles, n_ranges)),
        strict=True,
    )
    shared_masks = [
        np.unpackbits(np.frombuffer(bits, np.uint8), count=run.stop - run.start)
        for bits, run in range_bitmaps
    ]
    shared, count_indices = look_up(
        distinct_shingles[np.concatenate(shared_masks).view(bool)], shingles
    )
    doc_freq = np.ones(len(shingles))
    doc_freq[shared] = _decode_counts(global_counts)[count_indices]
    idf = 1 + np.log((1 + weighting.n_texts) / (1 + doc_freq))
    weights = np.array([tf * idf, tf], np.float32)
    own_weight, shared_weight = (
        np.array([np.bincount(row_indices, w * mask) for w in weights])
        for mask in (doc_freq == 1, doc_freq > 1)
    )
    may_match = shared_weight >= weighting.min_shared * (shared_weight + own_weight)

    row_indices, shingles, weights = (
        row_indices[shared],
        shingles[shared],
        weights[:, shared],
    )
    doc_ids, vectors = texts["doc_id"].to_numpy(), []
    for run in iter_runs(row_indices):
        row_index = row_indices[run.start]
        if may_match[:, row_index].any():
            schemes = zip(
                map(np.ndarray.tobytes, weights[:, run]),
                shared_weight[:, row_index],
                own_weight[:, row_index],
            )
            masked_schemes = (
                scheme if meets_threshold else None
                for scheme, meets_threshold in zip(schemes, may_match[:, row_index])
            )
            vectors.append(
                (doc_ids[row_index], shingles[run].tobytes(), *masked_schemes)
            )
    return _to_arrow_table(vectors, _VECTORS_SCHEMA)
