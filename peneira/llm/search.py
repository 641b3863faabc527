"""Exact top-k search by integer inner product, with pivot-based pruning (LAESA; Micó et al., 1994).

Each vector's distances to a few dozen pivots are precomputed. By the triangle inequality, the largest
difference between two vectors' distances to a pivot is a lower bound on their distance d. Since
``2 q.x = |q|^2 + |x|^2 - d^2``, this gives an upper bound on their score. Candidates are scored in
descending order of that bound until none of the remaining ones can enter the top k.

Queries and candidates are hash-partitioned into blocks of bounded size. Each pair of blocks (a tile) is
searched in one call, which returns only k rows per query.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    isnotnull,
    lit,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from peneira.llm.arrays import concat_ranges
from peneira.llm.frames import hash_bucket
from peneira.operators.scaling import top_n_per_group
from peneira.workspace import materialize

PIVOT_SAMPLE_ROWS = 2048
_BLOCK_COMPONENTS = 1 << 19
# With squared norms below this, no inner product can overflow a long.
_MAX_SQUARED_NORM = 2.0**62
# Relative margin added to the floating-point bounds so that rounding never prunes a valid candidate.
_ROUNDING_TOLERANCE = 1e-9
_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


def quantize(embedding: Column | str, scale: int = 256) -> Column:
    """Quantize each component to ``floor(scale * x)``, or null if it is null, non-finite or overflows a long."""

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    return transform(embedding, quantize_component)


def top_k_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    n_pivots: int = 32,
    block_rows: int | None = None,
) -> DataFrame:
    """Return the top `k` candidates for each query, excluding the query's own id.

    Both inputs need `vec_id` and an integer `vector`; other columns are ignored. The output has
    `query_id`, `rank`, `vec_id` and `score`. Ranks start at 1, and ties are broken by ascending `vec_id`.
    Pivots are selected from a sample of `PIVOT_SAMPLE_ROWS` candidates, which affects performance but
    not the result.

    A row is skipped if its id, its vector or any component is null, or if its scores could overflow a
    long. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the lexicographically
    smallest vector. If there are fewer than `k` candidates, all are returned. Empty input produces an
    empty result.
    """
    valid_dfs = [
        materialize(_get_valid_vectors(df), "vectors") for df in (queries, candidates)
    ]
    counts, widths = zip(
        *(df.agg(F.count("*"), F.max(size("vector"))).first() for df in valid_dfs)
    )
    width = max(1, *(width or 0 for width in widths))
    n_query_blocks, n_candidate_blocks = (
        max(1, math.ceil(count / (block_rows or math.ceil(_BLOCK_COMPONENTS / width))))
        for count in counts
    )
    sample = valid_dfs[1].orderBy(xxhash64("vec_id")).limit(PIVOT_SAMPLE_ROWS).toArrow()
    pivots = _select_farthest_pivots(
        _to_matrix(sample["vector"].combine_chunks(), width).astype(float), n_pivots
    )

    schema = "vec_id long, vector array<long>, distances array<double>"
    queries, candidates = (
        df.mapInArrow(partial(_add_pivot_distances, pivots=pivots), schema)
        for df in valid_dfs
    )
    queries = _group_by_tile(
        queries,
        hash_bucket(n_query_blocks, "vec_id"),
        _explode_block_ids(n_candidate_blocks),
    )
    candidates = _group_by_tile(
        candidates,
        _explode_block_ids(n_query_blocks),
        hash_bucket(n_candidate_blocks, "vec_id"),
    )
    hits = queries.cogroup(candidates).applyInArrow(
        lambda left, right: _search_tile(left, right, k, *pivots.shape),
        "query_id long, vec_id long, score long",
    )
    return top_n_per_group(hits, ["query_id"], [desc("score"), "vec_id"], k).select(
        "query_id", "rank", "vec_id", "score"
    )


class PivotTable:
    """A block of candidates with precomputed pivot distances. `n_scored` counts the scores computed."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, distances: np.ndarray):
        self.ids = ids
        self.vectors = vectors
        self.n_scored = 0
        self.by_pivot = np.ascontiguousarray(distances.T)
        self.squared_norms = np.square(vectors, dtype=float).sum(axis=1)
        self.scale = self.squared_norms.max() + distances.max() ** 2

    def search(
        self, query_id: int, query: np.ndarray, distances: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top `k` candidates, scoring in batches that double in size."""
        distance_diffs = self.by_pivot - distances[:, None]
        distance_bounds = np.abs(distance_diffs, out=distance_diffs).max(axis=0)
        squared_norm = np.square(query, dtype=float).sum()
        score_bounds = (
            squared_norm + self.squared_norms - distance_bounds**2
        ) / 2 + _ROUNDING_TOLERANCE * (self.scale + squared_norm)
        remaining = np.argsort(-score_bounds)
        remaining = remaining[self.ids[remaining] != query_id]
        ids, scores = np.empty((2, 0), np.int64)
        batch_size = 4 * k
        while len(remaining) and (
            len(scores) < k or score_bounds[remaining[0]] >= scores[-1]
        ):
            batch = remaining[:batch_size]
            remaining = remaining[batch_size:]
            batch_size = 2 * batch_size
            batch_scores = self.vectors[batch] @ query
            self.n_scored += len(batch)
            if len(scores) == k:
                batch = batch[batch_scores >= scores[-1]]
                batch_scores = batch_scores[batch_scores >= scores[-1]]
            ids = np.append(ids, self.ids[batch])
            scores = np.append(scores, batch_scores)
            top_indices = np.lexsort((ids, -scores))[:k]
            ids = ids[top_indices]
            scores = scores[top_indices]
        return ids, scores


def _get_valid_vectors(vectors: DataFrame) -> DataFrame:
    vectors = vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    valid_vectors = vectors.where(
        isnotnull("vec_id") & (squared_norm < _MAX_SQUARED_NORM)
    )
    return valid_vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _explode_block_ids(n_blocks: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(n_blocks - 1)))


def _group_by_tile(
    df: DataFrame, query_block: Column, candidate_block: Column
) -> GroupedData:
    block_cols = {"query_block": query_block, "candidate_block": candidate_block}
    return df.withColumns(block_cols).groupBy(*block_cols)


def _to_matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    values = lists.flatten().to_numpy()
    sizes = lists.value_lengths().to_numpy()
    matrix = np.zeros((len(lists), width), values.dtype)
    matrix.ravel()[concat_ranges(np.arange(len(lists)) * width, sizes)] = values
    return matrix


def _select_farthest_pivots(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    """Select pivots by farthest-first traversal, with the origin as the first pivot."""
    pivots = [np.zeros(sample.shape[1])]
    min_distances = np.full(len(sample), np.inf)
    for _ in range(min(n_pivots - 1, len(sample))):
        min_distances = np.minimum(
            min_distances, np.linalg.norm(sample - pivots[-1], axis=1)
        )
        pivots.append(sample[min_distances.argmax()])
    return np.array(pivots)


def _add_pivot_distances(
    batches: Iterator[pa.RecordBatch], pivots: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = _to_matrix(batch["vector"], pivots.shape[1])
        distances = np.column_stack(
            [np.linalg.norm(vectors - pivot, axis=1) for pivot in pivots]
        ).ravel()
        offsets = np.arange(len(batch) + 1) * len(pivots)
        yield batch.append_column(
            "distances", pa.ListArray.from_arrays(offsets, distances)
        )


def _search_tile(
    queries: pa.Table, candidates: pa.Table, k: int, n_pivots: int, width: int
) -> pa.Table:
    def to_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        vectors = table["vector"].combine_chunks()
        distances = table["distances"].combine_chunks()
        return (
            table["vec_id"].to_numpy(),
            _to_matrix(vectors, width),
            _to_matrix(distances, n_pivots),
        )

    if not len(queries) or not len(candidates):
        return _HITS_SCHEMA.empty_table()
    pivot_table = PivotTable(*to_arrays(candidates))
    ids, scores = zip(
        *(pivot_table.search(*query, k) for query in zip(*to_arrays(queries)))
    )
    query_ids = np.repeat(queries["vec_id"].to_numpy(), list(map(len, ids)))
    return pa.table(
        [query_ids, np.concatenate(ids), np.concatenate(scores)], schema=_HITS_SCHEMA
    )
