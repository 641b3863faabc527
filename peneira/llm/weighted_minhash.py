"""Weighted MinHash using improved consistent weighted sampling (Ioffe, 2010), with LSH banding.

Two weighted sets draw the same sample with a probability equal to their weighted Jaccard similarity.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from peneira.llm.arrays import mix64, generate_seeds

_FEATURE_BATCH_SIZE = 128


def consistent_samples(
    features: np.ndarray, weights: np.ndarray, n_samples: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sampled feature index and its quantised weight level for each of `n_samples` independent draws."""
    draws = np.arange(n_samples)
    seeds = generate_seeds(n_samples)
    min_log_a = np.full(n_samples, np.inf, np.float32)
    sampled_idx, levels = np.zeros((2, n_samples), np.int64)
    log_weights = np.log(weights).astype(np.float32)
    for start in range(0, len(features), _FEATURE_BATCH_SIZE):
        batch = slice(start, start + _FEATURE_BATCH_SIZE)
        r, c, beta = _random_variables(mix64(seeds[:, None] + features[batch]))
        level = np.floor(log_weights[batch] / r + beta)
        log_a = np.log(c) - r * (level - beta + 1)
        best = log_a.argmin(axis=1)
        improved = draws[log_a[draws, best] < min_log_a]
        min_log_a[improved], sampled_idx[improved], levels[improved] = (
            log_a[improved, best[improved]],
            start + best[improved],
            level[improved, best[improved]],
        )
    return sampled_idx, levels


def _random_variables(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Derive two Gamma(2, 1) variates and one uniform variate deterministically from each (feature, draw) hash."""

    def to_uniform(hashes: np.ndarray, lane: int) -> np.ndarray:
        return (hashes.view(np.uint16)[:, lane::4] + np.float32(0.5)) * np.float32(
            2**-16
        )

    r, c = (
        -np.log(to_uniform(bits, lane) * to_uniform(bits, lane + 1)) for lane in (0, 2)
    )
    return r, c, to_uniform(mix64(bits), 0)


def band_keys(n_bands: int, band_rows: int) -> Column:
    """Compute the LSH band hashes for each row returned by `select_weighting_scheme`.

    Shingles unique to a document are sampled as one feature with their total weight, which preserves all
    collision probabilities. A band that samples this feature cannot match another document and is dropped.
    """
    n_samples = n_bands * band_rows

    def hash_vector(
        unique_feature: np.uint64, shingles: bytes, weights: bytes, unique_weight: float
    ) -> np.ndarray:
        features = np.frombuffer(shingles, np.uint64)
        weights = np.frombuffer(weights, np.float32)
        n_shared = len(features)
        if unique_weight > 0:
            features = np.append(features, unique_feature)
            weights = np.append(weights, unique_weight)
        sampled_idx, levels = consistent_samples(features, weights, n_samples)
        signature = mix64(
            mix64(features[sampled_idx] ^ generate_seeds(n_samples))
            + levels.view(np.uint64)
        )
        keys = signature.reshape(n_bands, band_rows).sum(axis=1).view(np.int64)
        return keys[(sampled_idx < n_shared).reshape(n_bands, band_rows).all(axis=1)]

    @arrow_udf("array<long>")
    def hash_batch(
        doc_ids: pa.Array,
        shingles: pa.Array,
        weights: pa.Array,
        unique_weights: pa.Array,
    ) -> pa.Array:
        unique_features = mix64(doc_ids.to_numpy().view(np.uint64))
        rows = zip(unique_features, shingles, weights, unique_weights)
        keys = [
            hash_vector(feature, *(value.as_py() for value in vector))
            for feature, *vector in rows
        ]
        return pa.array(keys, pa.list_(pa.int64()))

    return hash_batch("doc_id", "shingles", "weights", "own_weight")
