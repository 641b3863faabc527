"""Benchmark decontamination: find and remove passages of test items in training documents.

The hashes of the benchmark's normalised n-grams are broadcast. Each document's n-grams are looked up
map-side, and every hash match is verified word by word. No document text is shuffled.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import aggregate, array, col, length, lit, struct

from peneira.llm.arrays import look_up, merge_spans
from peneira.llm.frames import (
    SPANS_DDL,
    block_udf,
    temp_column_name,
    with_struct_fields,
)
from peneira.llm.words import NORMALISED_WORD_PATTERN, WordSpans, window_hashes
from peneira.workspace import materialize

# The index for a benchmark part is about eight times the size of its text.
MAX_PART_CHARS = 16 << 20
# A bitmap keyed on this many leading hash bits filters out most windows before the binary search.
_PREFIX_BITS = 24
_HITS_DDL = f"n_words long, hit_spans {SPANS_DDL}, item_ids array<string>"


def find_contamination(
    docs_df: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_percent: int = 5,
    max_part_chars: int = MAX_PART_CHARS,
) -> DataFrame:
    """Flag the words in `docs_df` covered by an n-gram from an item in `benchmark` (`item_id`, `text`).

    Words are runs of letters and digits, with A-Z lower-cased. An n-gram is `window_words` consecutive
    words of an item, or the whole item if it is shorter. Returns every row with `n_words`, `n_hit`,
    `hit_spans` (zero-based word positions, end exclusive), `item_ids` (distinct, sorted as strings) and
    `contaminated`, which is true if at least one word and at least `min_percent` of the words match.

    A benchmark larger than `max_part_chars` is broadcast in parts, with one scan per part.

    Null and empty texts have no words in either input, and long texts are scanned in full. Each row is
    evaluated independently, regardless of its id. An item with a null id still matches but is omitted
    from `item_ids`. An empty benchmark matches nothing, and an empty `docs_df` gives an empty result.
    Benchmark items are deduplicated. Other columns pass through unless an output column overwrites them.
    """
    empty_hits = {
        "hit_spans": array().cast(SPANS_DDL),
        "item_ids": array().cast("array<string>"),
    }
    hits_df = docs_df.withColumns(empty_hits)
    for part_number, items in enumerate(_parts(benchmark, max_part_chars)):
        if part_number:
            hits_df = materialize(hits_df, "hits")
        index = docs_df.sparkSession.sparkContext.broadcast(
            _build_benchmark_index(items, window_words)
        )
        hits_df = with_struct_fields(
            hits_df,
            block_udf(partial(_scan, index=index), _HITS_DDL)("text", *empty_hits),
        )
    n_hit = aggregate(
        "hit_spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    is_contaminated = (col("n_hit") > 0) & (
        100 * col("n_hit") >= min_percent * col("n_words")
    )
    return hits_df.withColumn("n_hit", n_hit).withColumn(
        "contaminated", is_contaminated
    )


def drop_contaminated(docs_df: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows that `find_contamination` flags as contaminated and return the rest unchanged."""
    row_column = temp_column_name()
    hits_df = find_contamination(
        docs_df.select(struct("*").alias(row_column), "text"), benchmark, **options
    )
    return hits_df.where(~col("contaminated")).select(f"{row_column}.*")


def remove_contaminated_spans(
    docs_df: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Return the result of `find_contamination` with all matched words removed from `text`."""
    hits_df = find_contamination(docs_df, benchmark, **options)
    return with_struct_fields(
        hits_df, block_udf(_remove_spans, "text string")("text", "hit_spans")
    )


def _parts(benchmark: DataFrame, max_chars: int) -> Iterator[list[tuple[str, str]]]:
    """Yield the distinct benchmark items in parts of at most `max_chars` characters.

    An oversized item gets its own part. Always yields at least one part, which may be empty.
    """
    items_df = (
        benchmark.select(col("item_id").cast("string"), "text")
        .where(length("text") > 0)
        .distinct()
    )
    part, n_chars = [], 0
    for item_id, text in items_df.toLocalIterator():
        if part and n_chars + len(text) > max_chars:
            yield part
            part, n_chars = [], 0
        part.append((item_id, text))
        n_chars += len(text)
    yield part


def _build_benchmark_index(items: list[tuple[str, str]], window_words: int) -> dict:
    """Index the items' words and, per window width, the sorted hashes with each one's item and first word."""
    words = WordSpans(
        pa.array([text for _, text in items], pa.large_string()),
        NORMALISED_WORD_PATTERN,
    )
    word_hashes = words.hashes()
    item_widths = np.minimum(words.counts, window_words)
    prefix_bitmap = np.zeros(1 << _PREFIX_BITS, bool)
    by_width = {}
    for width in set(item_widths.tolist()) - {0}:
        item_indices, window_starts = words.windows(width)
        item_indices, window_starts = (
            column[item_widths[item_indices] == width]
            for column in (item_indices, window_starts)
        )
        hashes = window_hashes(word_hashes, width)[window_starts]
        order = np.argsort(hashes)
        by_width[width] = hashes[order], item_indices[order], window_starts[order]
        prefix_bitmap[hashes >> (64 - _PREFIX_BITS)] = True
    return {
        "item_ids": [item_id for item_id, _ in items],
        "words": (words.data, words.starts, words.ends),
        "prefixes": np.packbits(prefix_bitmap, bitorder="little"),
        "by_width": by_width,
    }


def _get_window_words(
    data: bytes, starts: np.ndarray, ends: np.ndarray, first_word: int, width: int
) -> list[bytes]:
    window = slice(first_word, first_word + width)
    return [
        data[start:end]
        for start, end in zip(starts[window].tolist(), ends[window].tolist())
    ]


def _find_verified_hits(
    words: WordSpans, index: dict
) -> Iterator[tuple[int, int, int, set[str]]]:
    """Yield the row, word span and item ids of each matching window, comparing words to rule out hash collisions."""
    word_hashes = words.hashes()
    item_ids_by_ngram = {}
    for width, (benchmark_hashes, item_indices, window_starts) in index[
        "by_width"
    ].items():
        hashes = window_hashes(word_hashes, width)
        prefix = (hashes >> (64 - _PREFIX_BITS)).view(np.int64)
        candidates = np.flatnonzero(index["prefixes"][prefix >> 3] >> (prefix & 7) & 1)
        matches, positions = look_up(benchmark_hashes, hashes[candidates])
        rows = np.searchsorted(words.first, candidates[matches], "right") - 1
        for row, first_word, position in zip(
            rows.tolist(), candidates[matches].tolist(), positions.tolist()
        ):
            start = first_word - int(words.first[row])
            if start + width > words.counts[row]:
                continue
            ngram = _get_window_words(
                words.data, words.starts, words.ends, first_word, width
            )
            if (key := b" ".join(ngram)) not in item_ids_by_ngram:
                hash_matches = range(
                    position,
                    np.searchsorted(
                        benchmark_hashes, benchmark_hashes[position], "right"
                    ),
                )
                exact_matches = (
                    i
                    for i in hash_matches
                    if _get_window_words(*index["words"], window_starts[i], width)
                    == ngram
                )
                item_ids_by_ngram[key] = {
                    index["item_ids"][item_indices[i]] for i in exact_matches
                }
            if item_ids_by_ngram[key]:
                yield row, start, start + width, item_ids_by_ngram[key]


def _scan(
    texts: pa.Array, earlier_spans: pa.Array, earlier_items: pa.Array, index: Broadcast
) -> list[tuple]:
    words = WordSpans(texts, NORMALISED_WORD_PATTERN)
    spans = [
        [(span["start"], span["end"]) for span in row_spans]
        for row_spans in earlier_spans.to_pylist()
    ]
    item_ids_by_row = list(map(set, earlier_items.to_pylist()))
    for row, start, end, item_ids in _find_verified_hits(words, index.value):
        spans[row].append((start, end))
        item_ids_by_row[row] |= item_ids
    merged_spans = (
        row_spans and list(zip(*merge_spans(*np.array(row_spans).T)))
        for row_spans in spans
    )
    return list(
        zip(
            words.counts.tolist(),
            merged_spans,
            (sorted(ids - {None}) for ids in item_ids_by_row),
        )
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> list[tuple]:
    words = WordSpans(texts, NORMALISED_WORD_PATTERN)
    return [
        (
            (
                words.without(
                    row, *(bounds.to_numpy() for bounds in row_spans.values.flatten())
                )
                if len(row_spans)
                else texts[row].as_py()
            ),
        )
        for row, row_spans in enumerate(spans)
    ]
