"""Vectorised word splitting and n-gram hashing for a block of texts, without a Python object per word."""

import re

import numpy as np
import pyarrow as pa

from peneira.llm.arrays import (
    mix64,
    sizes_to_offsets,
    concat_ranges,
    sliding_reduce,
    to_utf8_bytes,
)

# Raw words are delimited by ASCII whitespace.
RAW_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# A normalised word is a run of digits, a-z and non-ASCII characters, after lowercasing A-Z.
NORMALISED_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_WORD_BYTES = {
    pattern: bytes(bool(re.match(pattern, chr(byte))) for byte in range(256))
    for pattern in (RAW_WORD_PATTERN, NORMALISED_WORD_PATTERN)
}
_LANE_BYTES = 8
# Odd multipliers, one for each independent window hash.
_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


class WordSpans:
    """Word byte offsets: word i is ``data[starts[i]:ends[i]]``, and text t has `counts[t]` words from index `first[t]`."""

    def __init__(self, texts: pa.Array, pattern: str):
        utf8_texts = to_utf8_bytes(texts)
        data = b"\n".join([b"", *utf8_texts, b"\n" * _LANE_BYTES])
        self.data = data.lower() if pattern == NORMALISED_WORD_PATTERN else data
        self.text_starts = sizes_to_offsets([len(text) + 1 for text in utf8_texts]) + 1
        is_word_byte = np.frombuffer(self.data.translate(_WORD_BYTES[pattern]), bool)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.first = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.first)
        self._parts = utf8_texts

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word by summing the hashes of its 8-byte lanes."""
        lanes = np.ndarray(
            len(self.data) - _LANE_BYTES + 1, "<u8", self.data, strides=(1,)
        )

        def hash_lanes(offsets: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
            return mix64(
                lanes[offsets]
                << (8 * np.maximum(_LANE_BYTES - n_bytes, 0)).view(np.uint64)
            )

        sizes = self.ends - self.starts
        hashes = hash_lanes(self.starts, sizes) + sizes.view(np.uint64)
        long_words = np.flatnonzero(sizes > _LANE_BYTES)
        n_tail_lanes = (sizes[long_words] - 1) // _LANE_BYTES
        word_idx = np.repeat(long_words, n_tail_lanes)
        offset = _LANE_BYTES * concat_ranges(1, n_tail_lanes)
        tail_hashes = mix64(
            hash_lanes(self.starts[word_idx] + offset, sizes[word_idx] - offset)
            + offset.view(np.uint64)
        )
        hashes[long_words] += np.add.reduceat(
            tail_hashes, sizes_to_offsets(n_tail_lanes)[:-1]
        )
        return mix64(hashes)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every window of `width` words within a single text."""
        n_windows = np.maximum(self.counts - width + 1, 0)
        return np.repeat(np.arange(len(n_windows)), n_windows), concat_ranges(
            self.first[:-1], n_windows
        )

    def without(self, text_idx: int, starts: np.ndarray, ends: np.ndarray) -> bytes:
        """Return the original text with the given sorted word spans, and the delimiters after each, removed."""
        word_slice = slice(self.first[text_idx], self.first[text_idx + 1])
        boundaries = (
            np.append(self.starts[word_slice], self.ends[word_slice][-1:])
            - self.text_starts[text_idx]
        )
        retained_ranges = zip(
            [0, *boundaries[ends].tolist()], [*boundaries[starts].tolist(), None]
        )
        return b"".join(
            self._parts[text_idx][start:end] for start, end in retained_ranges
        )


def window_hashes(word_hashes: np.ndarray, width: int, variant: int = 0) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of `width` words. Variants 0 and 1 are independent."""
    multiplier = np.uint64(_MULTIPLIERS[variant])
    return sliding_reduce(
        word_hashes, width, lambda left, right: mix64(left * multiplier + right)
    )
