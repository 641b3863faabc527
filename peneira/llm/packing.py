"""Shortest-pack-first histogram packing (Krell et al., 2021) of token pieces into training sequences.

The packing plan uses only the histogram of piece lengths, so its size depends on the sequence length
rather than the corpus size. Each piece is then assigned to a sequence by its rank among pieces of equal length.
"""

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    expr,
    lit,
    row_number,
    struct,
    transform,
    when,
)

from peneira.llm.frames import hash_bucket
from peneira.llm.tokens import ID_BYTES
from peneira.operators.scaling import shuffle_partition_count
from peneira.workspace import materialize

_BUCKETS_PER_TASK = 8
_SLOT_COLUMNS = [
    "length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "per_sequence",
    "first_offset",
]


def plan_patterns(
    histogram: Mapping[int, int], max_tokens: int
) -> list[tuple[tuple[int, ...], int]]:
    """Return (pattern, sequence count) pairs, where a pattern lists the piece lengths in one sequence.

    Lengths are processed longest first. Each piece is added to the current shortest pack, or to a new
    pack if it does not fit. Packs with the same pattern are updated together.
    """
    pack_heap: list[tuple[int, tuple[int, ...], int]] = []

    def push_pattern(pattern: tuple[int, ...], count: int) -> None:
        if pattern and count:
            heapq.heappush(pack_heap, (sum(pattern), pattern, count))

    for length, n_remaining in sorted(histogram.items(), reverse=True):
        while n_remaining and pack_heap and pack_heap[0][0] + length <= max_tokens:
            _, pattern, count = heapq.heappop(pack_heap)
            n_assigned = min(count, n_remaining)
            push_pattern((*pattern, length), n_assigned)
            push_pattern(pattern, count - n_assigned)
            n_remaining -= n_assigned
        per_pack = max_tokens // length
        push_pattern((length,) * per_pack, n_remaining // per_pack)
        push_pattern((length,) * (n_remaining % per_pack), 1)
    return [(pattern, count) for _, pattern, count in sorted(pack_heap, reverse=True)]


def pack_pieces(pieces: DataFrame, max_tokens: int = 1024) -> DataFrame:
    """Assign each piece from `tokenize_into_pieces` a `sequence_id` and an `offset` within that sequence.

    Sequences are numbered from 0, hold at most `max_tokens` and are filled without gaps. Only `doc_id`,
    `start` and `length` are read; other columns are preserved. Pieces of equal length are ordered by a hash
    of `doc_id` and `start`, so results are deterministic and sequences mix pieces from across the corpus.
    Duplicate rows and rows with a null id each get their own position. Empty input produces an empty result.
    """
    pieces = materialize(pieces, "pieces")
    histogram = dict(pieces.groupBy("length").count().limit(max_tokens + 1).collect())
    if not all(length and 0 < length <= max_tokens for length in histogram):
        raise ValueError(f"every piece must have 1 to {max_tokens} tokens")
    slots_df = _create_dataframe(
        pieces, _SLOT_COLUMNS, list(_iter_slots(plan_patterns(histogram, max_tokens)))
    )

    assigned_df = _rank_pieces_by_length(pieces, histogram).join(
        broadcast(slots_df), "length"
    )
    assigned_df = assigned_df.where("rank >= first_rank AND rank < end_rank")
    position_fields = {
        "sequence_id": expr("first_sequence + (rank - first_rank) div per_sequence"),
        "offset": expr("first_offset + (rank - first_rank) % per_sequence * length"),
    }
    piece = col("piece")
    for name, value in position_fields.items():
        piece = piece.withField(name, value)
    return assigned_df.select(piece.alias("piece")).select("piece.*")


def assemble_sequences(
    packed_pieces: DataFrame, max_tokens: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Group `pack_pieces` output into one row per sequence: `sequence_id`, `n_tokens`, `token_ids` and `pieces`.

    Token ids are padded to `max_tokens` unless the token count is a power of two. `pieces` lists each
    piece's `offset`, `doc_id`, `start` and `length`, which a trainer uses to build its attention mask.
    """
    sorted_pieces = array_sort(
        collect_list(struct("offset", "doc_id", "start", "length", "token_ids"))
    )
    sequences_df = packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("parts")
    )
    token_ids = aggregate(
        "parts.token_ids", lit(b""), lambda acc, piece: concat(acc, piece)
    )
    padded_length = (
        when(bit_count("n_tokens") == 1, col("n_tokens"))
        .otherwise(max_tokens)
        .cast("int")
    )
    padded_ids = call_function(
        "rpad",
        token_ids,
        padded_length * ID_BYTES,
        lit(pad_id.to_bytes(ID_BYTES, "little")),
    )
    piece_metadata = transform("parts", lambda piece: piece.dropFields("token_ids"))
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        padded_ids.alias("token_ids"),
        piece_metadata.alias("pieces"),
    )


def _iter_slots(
    patterns: list[tuple[tuple[int, ...], int]],
) -> Iterator[tuple[int, ...]]:
    """Yield a `_SLOT_COLUMNS` row per length in each pattern, mapping a rank range to sequences and offsets."""
    next_rank, sequence_id = Counter(), 0
    for pattern, count in patterns:
        offset = 0
        for length, group in groupby(pattern):
            per_sequence = len(list(group))
            yield length, next_rank[length], next_rank[
                length
            ] + per_sequence * count, sequence_id, per_sequence, offset
            next_rank[length] += per_sequence * count
            offset += per_sequence * length
        sequence_id += count


def _create_dataframe(
    reference_df: DataFrame, column_names: list[str], rows: list[tuple[int, ...]]
) -> DataFrame:
    columns = {
        name: pa.array([row[index] for row in rows], pa.int64())
        for index, name in enumerate(column_names)
    }
    return reference_df.sparkSession.createDataFrame(pa.table(columns))


def _rank_pieces_by_length(
    pieces: DataFrame, histogram: Mapping[int, int]
) -> DataFrame:
    """Return each `piece` with its `length` and its zero-based `rank` among pieces of that length.

    Most pieces are full length, so to avoid skew, common lengths are ranked per hash bucket and offset by the
    sizes of preceding buckets. At most one bucket per length plus a few per task keeps both broadcasts bounded.
    """
    rows_per_bucket = (
        sum(histogram.values())
        // (_BUCKETS_PER_TASK * shuffle_partition_count(pieces.sparkSession))
        + 1
    )
    buckets_per_length = [
        (length, -(-count // rows_per_bucket)) for length, count in histogram.items()
    ]
    bucketed_df = (
        pieces.select(col("length").cast("long"), struct("*").alias("piece"))
        .join(
            broadcast(
                _create_dataframe(pieces, ["length", "n_slices"], buckets_per_length)
            ),
            "length",
        )
        .withColumn(
            "slice", hash_bucket(col("n_slices"), "piece.doc_id", "piece.start")
        )
    )
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("slice")
    ) - col("count")
    offsets_df = (
        bucketed_df.groupBy("length", "slice")
        .count()
        .select("length", "slice", rank_offset.alias("before"))
    )
    piece_keys = ["piece.doc_id", "piece.start"]
    rank_in_bucket = row_number().over(
        Window.partitionBy("length", "slice").orderBy(F.hash(*piece_keys), *piece_keys)
    )
    ranked_df = bucketed_df.withColumn("in_slice", rank_in_bucket).join(
        broadcast(offsets_df), ["length", "slice"]
    )
    return ranked_df.selectExpr("piece", "length", "before + in_slice - 1 AS rank")
