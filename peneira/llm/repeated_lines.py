"""Line deduplication: drop boilerplate lines, such as menus and footers, that appear in many documents.

A pair of Bloom filters, tracking line hashes seen once and seen twice, rules out most lines before the
shuffle. Only candidate duplicates are shuffled, with their text, to compute exact document counts and
find their first occurrence.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    count_distinct,
    get,
    isnull,
    lit,
    regexp_count,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from peneira.llm.arrays import split_batches, concat_ranges, to_utf8_bytes
from peneira.llm.frames import (
    select_versioned_texts,
    materialize_and_release,
    temp_column_name,
    with_struct_fields,
    join_findings,
    with_group_aggregates,
)
from peneira.llm.sketches import (
    MAX_BROADCAST_BYTES,
    BloomFilterPair,
    build_duplicate_prefilter,
)
from peneira.workspace import materialize


def remove_repeated_lines(
    docs: DataFrame,
    min_documents: int = 10,
    keep_first: bool = False,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Drop every line whose deduplication key appears in at least `min_documents` documents.

    Lines are split on ``\\n``. The key is the line with surrounding ASCII whitespace stripped and A-Z
    lowercased. Blank lines have no key and are always kept. With `keep_first`, each key's first occurrence
    in the lowest `doc_id` is also kept. Returns every row with its remaining `text`, `n_lines` (the
    original line count) and `n_dropped`.

    A null or empty text counts as one blank line and is unchanged. Long texts are not truncated. Rows that
    share a `doc_id` count as one document, and duplicate rows get identical results. Rows with a null id
    are neither counted nor modified. Empty input produces an empty result.
    Other columns are preserved unless an output column has the same name.
    """
    if min_documents < 2:
        raise ValueError("a repeated line needs at least 2 documents")
    find_duplicates = partial(
        _find_lines_to_drop,
        select_versioned_texts(docs),
        min_documents,
        keep_first,
        max_broadcast_bytes,
    )
    drop_indices_col = temp_column_name()
    return _drop_lines(
        join_findings(
            docs,
            materialize_and_release(
                docs.sparkSession, "repeated-lines", find_duplicates
            ),
            drop_indices_col,
        ),
        drop_indices_col,
    )


def _find_lines_to_drop(
    texts: DataFrame, min_documents: int, keep_first: bool, max_broadcast_bytes: int
) -> DataFrame:
    n_lines = texts.agg(F.sum(regexp_count("text", lit("\n")) + 1)).first()[0] or 0
    prefilter = build_duplicate_prefilter(
        texts, _compute_line_hashes, BloomFilterPair, n_lines, max_broadcast_bytes
    )
    candidates_df = prefilter.texts.mapInArrow(
        partial(_find_candidate_lines, suspects=prefilter.suspects),
        "key binary, doc_id long, version int, line_no long",
    )

    line_position = struct("doc_id", "line_no", "version")
    line_stats_df = with_group_aggregates(
        materialize(candidates_df, "suspected-lines"),
        ["key"],
        "doc_id",
        n_documents=(count_distinct("doc_id"), F.sum),
        first_place=(F.min(line_position), F.min),
    )
    duplicates_df = line_stats_df.where(col("n_documents") >= min_documents)
    if keep_first:
        duplicates_df = duplicates_df.where(line_position != col("first_place"))
    return duplicates_df.groupBy("doc_id", "version").agg(
        collect_set(col("line_no").cast("int")).alias("finding")
    )


class _KeyedLines:
    """Deduplication keys, hashes and positions of the non-blank lines in a block of texts."""

    def __init__(self, texts: pa.Array):
        lines_by_text = [text.lower().split(b"\n") for text in to_utf8_bytes(texts)]
        keys = [line.strip() for lines in lines_by_text for line in lines]
        line_counts = np.fromiter(map(len, lines_by_text), np.int64)
        has_key = np.fromiter(map(bool, keys), bool)
        self.row = np.repeat(np.arange(len(lines_by_text)), line_counts)[has_key]
        self.line_no = concat_ranges(0, line_counts)[has_key]
        self.keys = list(filter(None, keys))
        self.hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, self.keys), np.uint64)


def _compute_line_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    lines = _KeyedLines(texts)
    return lines.row, lines.hashes


def _find_candidate_lines(
    batches: Iterator[pa.RecordBatch], suspects
) -> Iterator[pa.RecordBatch]:
    for block in split_batches(batches):
        lines = _KeyedLines(block["text"])
        doc_columns = {
            name: block[name].take(lines.row) for name in ("doc_id", "version")
        }
        lines_batch = pa.record_batch(
            {
                "key": pa.array(lines.keys, pa.binary()),
                **doc_columns,
                "line_no": lines.line_no,
            }
        )
        yield lines_batch.filter(suspects(block, lines.hashes))


def _drop_lines(docs: DataFrame, drop_indices_col: str) -> DataFrame:
    lines_col = temp_column_name()
    docs = docs.withColumn(lines_col, split(coalesce("text", lit("")), "\n"))
    keep_indices = array_except(sequence(lit(0), size(lines_col) - 1), drop_indices_col)
    deduplicated_text = array_join(
        transform(keep_indices, lambda line_no: get(lines_col, line_no)), "\n"
    )
    result = struct(
        when(isnull(drop_indices_col), col("text"))
        .otherwise(deduplicated_text)
        .alias("text"),
        size(lines_col).cast("long").alias("n_lines"),
        coalesce(array_size(drop_indices_col), lit(0)).cast("long").alias("n_dropped"),
    )
    return with_struct_fields(docs, result).drop(lines_col, drop_indices_col)
