"""Substring deduplication: remove passages that already occur in an earlier document.

1. Each partition counts its windows in a count-min sketch, and the sketches are merged. A window is
   keyed by its *anchor* (minimizer), the minimum hash of its half-length word n-grams. Identical windows
   have the same anchor, so counts are never underestimated. Adjacent windows usually share an anchor,
   so the sketch needs only 1/13 as many counters.
2. A second pass shuffles only the candidate duplicate windows and groups them by a 128-bit
   fingerprint of their words to find the first document containing each.
3. The positions of all later occurrences are joined back to the texts.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, isnull, octet_length

from peneira.llm.arrays import (
    split_batches,
    merge_spans,
    mix64,
    run_starts,
    sliding_reduce,
)
from peneira.llm.frames import (
    SPANS_DDL,
    block_udf,
    select_versioned_texts,
    materialize_and_release,
    temp_column_name,
    with_struct_fields,
    join_findings,
)
from peneira.llm.sketches import (
    MAX_BROADCAST_BYTES,
    CountMinSketch,
    build_duplicate_prefilter,
)
from peneira.llm.words import RAW_WORD_PATTERN, WordSpans, window_hashes

# Used only to size the sketch. Shorter words raise its false positive rate but do not affect the result.
_ESTIMATED_BYTES_PER_WORD = 6


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = 50,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Remove every window of `window_words` consecutive words that also occurs under a smaller `doc_id`.

    Words are split on ASCII whitespace and compared without normalisation. Windows are matched against
    the original input, not the text left after removal. Returns every row with its remaining `text`
    (spacing preserved), `n_words` (before removal), `n_removed` and `removed_spans` (zero-based word
    positions, end exclusive).

    Null, empty and short texts are unchanged, and long texts are not truncated. Repeats within one
    `doc_id` are ignored, so duplicate rows get identical results. Rows with a null id are excluded from
    matching and keep their text. Empty input produces an empty result.
    Other columns are preserved unless an output column has the same name.
    """
    find_duplicates = partial(
        _find_duplicate_windows,
        select_versioned_texts(docs),
        window_words,
        max_broadcast_bytes,
    )
    starts_col = temp_column_name()
    docs_with_starts = join_findings(
        docs,
        materialize_and_release(docs.sparkSession, "repeated-windows", find_duplicates),
        starts_col,
    )
    result_schema = (
        f"text string, n_words long, n_removed long, removed_spans {SPANS_DDL}"
    )
    remove_windows_udf = block_udf(
        partial(_remove_windows, width=window_words), result_schema
    )
    return with_struct_fields(
        docs_with_starts, remove_windows_udf("text", starts_col)
    ).drop(starts_col)


def _find_duplicate_windows(
    texts: DataFrame, window_words: int, max_broadcast_bytes: int
) -> DataFrame:
    """Return the start positions of windows that occur in an earlier document, grouped by text."""
    n_words = (
        texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) / _ESTIMATED_BYTES_PER_WORD
    n_anchors = 2 * n_words / (window_words // 2 + 2)
    prefilter = build_duplicate_prefilter(
        texts,
        partial(_find_anchors, width=window_words),
        CountMinSketch,
        n_anchors,
        max_broadcast_bytes,
    )

    # Sorting makes the blocks deterministic, so a retried task resolves the same windows locally.
    windows = prefilter.texts.sortWithinPartitions("doc_id", "version").mapInArrow(
        partial(
            _find_candidate_windows, suspects=prefilter.suspects, width=window_words
        ),
        "high long, low long, doc_id long, version int, start int",
    )
    first_doc_id = F.min("doc_id").over(Window.partitionBy("high", "low"))
    duplicates = windows.withColumn(
        "is_later", isnull("low") | (col("doc_id") > first_doc_id)
    ).where("is_later")
    return duplicates.groupBy("doc_id", "version").agg(
        collect_list("start").alias("finding")
    )


class _Windows:
    """Sliding word windows over a block of texts, grouped into consecutive runs with the same anchor."""

    def __init__(self, texts: pa.Array, width: int):
        self.words = WordSpans(texts, RAW_WORD_PATTERN)
        self.word_hashes = self.words.hashes()
        self.row, self.first_word = self.words.windows(width)
        half_window_hashes = window_hashes(self.word_hashes, width - width // 2)
        anchors = sliding_reduce(half_window_hashes, width // 2 + 1, np.minimum)[
            self.first_word
        ]
        self.run_starts = run_starts(self.row, anchors)
        # Rehash the anchors: minimum hashes are small and would skew towards the sketch's first shards.
        self.anchors = mix64(anchors[self.run_starts])


def _find_anchors(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    windows = _Windows(texts, width)
    return windows.row[windows.run_starts], windows.anchors


def _find_candidate_windows(
    batches: Iterator[pa.RecordBatch], suspects, width: int
) -> Iterator[pa.RecordBatch]:
    """Yield the fingerprint (`high`, `low`) and position of every candidate duplicate window.

    A window that occurs in an earlier document of the same block is resolved locally: it gets a null
    `low` and is partitioned by `doc_id`. This limits skew, since each block sends even a very common
    passage to its fingerprint group only once.
    """
    for block in split_batches(batches):
        windows = _Windows(block["text"], width)
        is_candidate = np.repeat(
            suspects(block, windows.anchors),
            np.diff(windows.run_starts, append=len(windows.row)),
        )
        row_indices, word_indices = (
            windows.row[is_candidate],
            windows.first_word[is_candidate],
        )
        high, low = (
            window_hashes(windows.word_hashes, width, variant)[word_indices].view(
                np.int64
            )
            for variant in (0, 1)
        )
        doc_ids = block["doc_id"].to_numpy()[row_indices]
        _, first_indices, inverse = np.unique(
            high, return_index=True, return_inverse=True
        )
        is_local_duplicate = (low == low[first_indices][inverse]) & (
            doc_ids > doc_ids[first_indices][inverse]
        )
        yield pa.record_batch(
            {
                "high": np.where(is_local_duplicate, doc_ids, high),
                "low": pa.array(low, mask=is_local_duplicate),
                "doc_id": doc_ids,
                "version": block["version"].take(row_indices),
                "start": (word_indices - windows.words.first[row_indices]).astype(
                    np.int32
                ),
            }
        )


def _remove_windows(
    texts: pa.Array, window_starts: pa.Array, width: int
) -> list[tuple]:
    words = WordSpans(texts, RAW_WORD_PATTERN)
    rows = []
    for row_index, (text, duplicate_starts) in enumerate(
        zip(texts.cast(pa.large_binary()).to_pylist(), window_starts)
    ):
        spans = []
        if duplicate_starts.is_valid:
            starts = duplicate_starts.values.to_numpy()
            starts, ends = merge_spans(starts, starts + width)
            text, spans = words.without(row_index, starts, ends), list(
                zip(starts.tolist(), ends.tolist())
            )
        rows.append(
            (
                text,
                words.counts[row_index],
                sum(end - start for start, end in spans),
                spans,
            )
        )
    return rows
