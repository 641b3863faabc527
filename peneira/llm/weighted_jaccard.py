"""Tiled computation of exact weighted Jaccard similarity between the two sides of a candidate group.

Each side is partitioned into slices of bounded size, and a tile pairs a left slice with a right slice. Tiles are
distributed across all tasks and emit only the edges that merge two components, rather than all similar pairs.
"""

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from peneira.llm.arrays import sizes_to_offsets, concat_ranges
from peneira.llm.frames import hash_bucket, map_sorted_groups, with_group_aggregates
from peneira.operators.scaling import shuffle_partition_count

SLICE_SHINGLES = 1 << 19
# Short texts count as this many shingles, which bounds the number of rows per slice.
_MIN_SHINGLES = 256
# Candidate groups with too few tiles to occupy all tasks use slices up to this many times smaller.
_REFINEMENT_FACTOR = 16
_TILE_KEY = ["circle", "left_slice", "right_slice"]


def find_verified_edges(
    left: DataFrame, right: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    """Return edges (`a`, `b`) connecting the leaders of all similar left and right documents in each candidate group.

    Both sides have `circle` (the group key), `doc_id`, `n_shingles` and `leader`, a representative already
    known to be in the row's connected component. If a group has a single left document, `a` is its leader.
    """
    columns = ["circle", "doc_id", "n_shingles", "leader"]
    is_left = col("is_left")
    candidates = left.select(*columns, lit(True).alias("is_left")).union(
        right.select(*columns, lit(False))
    )
    cost = greatest("n_shingles", lit(_MIN_SHINGLES))
    size_aggs = {
        "on_left": (F.sum(when(is_left, cost)), F.sum),
        "on_right": (F.sum(when(~is_left, cost)), F.sum),
    }
    candidates = with_group_aggregates(
        candidates, ["circle"], "doc_id", **size_aggs
    ).dropna(subset=list(size_aggs))

    def assign_slices(size_col: str, is_own_side: Column) -> Column:
        min_slices = col(size_col) / SLICE_SHINGLES
        n_slices = ceil(
            greatest(
                min_slices,
                least(
                    _REFINEMENT_FACTOR * min_slices,
                    lit(math.isqrt(shuffle_partition_count(left.sparkSession))),
                ),
            )
        )
        hashed_slice = array(hash_bucket(n_slices, "doc_id"))
        return explode(
            when(is_own_side, hashed_slice).otherwise(sequence(lit(0), n_slices - 1))
        )

    tiles = (
        candidates.join(vectors.hint("merge"), "doc_id")
        .withColumn("left_slice", assign_slices("on_left", is_left))
        .withColumn("right_slice", assign_slices("on_right", ~is_left))
        .select(
            *_TILE_KEY,
            "is_left",
            "leader",
            "shingles",
            "weights",
            "shared_weight",
            "own_weight",
            "doc_id"
        )
        .repartition(*_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY, "doc_id")
    )
    return map_sorted_groups(
        tiles,
        _TILE_KEY,
        lambda tile: _find_tile_edges(list(tile), threshold),
        "a long, b long",
    )


def _find_tile_edges(rows: list[dict], threshold: float) -> Iterator[tuple[int, int]]:
    is_left, leaders, shared_weight, unique_weight = (
        np.array([row[name] for row in rows])
        for name in ("is_left", "leader", "shared_weight", "own_weight")
    )
    shingles = np.frombuffer(b"".join(row["shingles"] for row in rows), np.uint64)
    weights = np.frombuffer(b"".join(row["weights"] for row in rows), np.float32)
    sizes = np.array([len(row["shingles"]) // shingles.itemsize for row in rows])
    starts = sizes_to_offsets(sizes)
    total_weight = shared_weight + unique_weight
    distinct_shingles, feature_ids = np.unique(shingles, return_inverse=True)
    probe = np.zeros(len(distinct_shingles), np.float32)

    for i in np.flatnonzero(is_left):
        # overlap / (left total + right total - overlap) >= threshold, solved for the overlap.
        min_overlap = (total_weight + total_weight[i]) * threshold / (1 + threshold)
        candidates = np.flatnonzero(
            ~is_left
            & (leaders != leaders[i])
            & (np.minimum(shared_weight, shared_weight[i]) >= min_overlap)
        )
        if not len(candidates):
            continue
        left_idx = slice(starts[i], starts[i + 1])
        right_idx = concat_ranges(starts[candidates], sizes[candidates])
        probe[feature_ids[left_idx]] = weights[left_idx]
        min_weights = np.minimum(probe[feature_ids[right_idx]], weights[right_idx])
        probe[feature_ids[left_idx]] = 0
        overlap = np.add.reduceat(
            min_weights, sizes_to_offsets(sizes[candidates])[:-1], dtype=np.float64
        )
        matched_leaders = np.unique(
            leaders[candidates[overlap >= min_overlap[candidates]]]
        )
        yield from ((int(leaders[i]), other) for other in matched_leaders.tolist())
        leaders[np.isin(leaders, matched_leaders)] = leaders[i]
