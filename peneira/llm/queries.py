"""Predefined corpus jobs with the signature ``query(spark, data_dir)``.

Each job applies one operator to a full table in `data_dir`: `documents`, `embeddings`, `benchmark` or
`labels`. Large outputs such as texts and token ids are reported as digests so that runs can be compared.
"""

import hashlib
from collections import Counter
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    struct,
    transform,
    trim,
)

from peneira.llm.chat import format_chats, extract_loss_text, parse_turns
from peneira.llm.decontamination import find_contamination
from peneira.llm.frames import map_sorted_groups, with_struct_fields
from peneira.llm.license_templates import COMMON_NAME_TEMPLATES, TEMPLATES
from peneira.llm.licenses import find_licenses
from peneira.llm.packing import pack_pieces
from peneira.llm.repeated_lines import remove_repeated_lines
from peneira.llm.repeated_passages import remove_repeated_passages
from peneira.llm.search import quantize, top_k_neighbours
from peneira.llm.secret_scan import PATTERN_KINDS, find_secrets
from peneira.llm.tokens import tokenize_into_pieces
from peneira.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from peneira.operators.scaling import repartition_small_input

TOXICITY_THRESHOLD = 0.3
QUERY_ID_STEP = 50


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(
        read_table(spark, data_dir, "documents"), "doc_id"
    ).select("doc_id", "text")


def _sha256(text: Column | str) -> Column:
    return sha2(coalesce(text, lit("")), 256)


def _is_holdout() -> Column:
    return crc32(col("doc_id").cast("string")) % 4 == 2


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and token id checksum."""
    pieces = tokenize_into_pieces(_read_texts(spark, data_dir))
    checksum = crc32("token_ids").alias("ids_crc32")
    return pack_pieces(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents and return word counts and a digest of the remaining words."""
    normalized_text = trim(regexp_replace("text", r"\x20\s+|[\x09-\x0D]\s*", " "))
    deduplicated_df = remove_repeated_passages(_read_texts(spark, data_dir))
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", _sha256(normalized_text).alias("kept_sha256")
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines found in ten or more documents and return line counts and a digest of the remaining text."""
    deduplicated_df = remove_repeated_lines(_read_texts(spark, data_dir))
    return deduplicated_df.select(
        "doc_id", "n_lines", "n_dropped", _sha256("text").alias("kept_sha256")
    )


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Format conversations, parse them back, and return counts and digests of the turns and loss text.

    Each conversation's parts are hashed incrementally in order, so it does not have to fit in memory.
    """
    formatted = col("formatted")
    parts_df = with_struct_fields(
        format_chats(turns), struct(parse_turns(formatted).alias("turns"))
    )
    serialized_turns = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    parsed_df = parts_df.select(
        "conv_id",
        "part",
        size("turns").alias("n_turns"),
        array_join(serialized_turns, "").alias("lines"),
        extract_loss_text(formatted, col("loss_spans")).alias("loss"),
        length(formatted).alias("formatted_chars"),
    )
    sorted_df = parsed_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", asc_nulls_last("part")
    )
    schema = """conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,
        formatted_chars long"""
    return map_sorted_groups(sorted_df, ["conv_id"], _hash_conversation, schema)


def _hash_conversation(parts: Iterator[dict]) -> Iterator[tuple]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = Counter()
    for part in parts:
        turns_hash.update(part["lines"].encode())
        loss_hash.update(part["loss"].encode())
        totals.update(
            turns=part["n_turns"],
            loss=len(part["loss"]),
            formatted=part["formatted_chars"],
        )
    yield part["conv_id"], totals["turns"], turns_hash.hexdigest(), totals[
        "loss"
    ], loss_hash.hexdigest(), totals["formatted"]


def licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and the count and first/last offsets of MIT, Apache and GPL mentions."""
    base_template_indices = [
        TEMPLATES.index(template) for template in COMMON_NAME_TEMPLATES
    ]
    base_matches = F.filter(
        "matches", lambda match: match["template"].isin(base_template_indices)
    )
    return find_licenses(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["start"]).alias("first_word"),
        array_max(base_matches["start"]).alias("last_word"),
        array_join(array_sort(array_distinct(base_matches["label"])), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of every fiftieth embedding, by inner product of the quantized vectors."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding").alias("vector")
    )
    return top_k_neighbours(vectors.where(col("vec_id") % QUERY_ID_STEP == 0), vectors)


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Train a toxicity model on the `labels` table, holding out a quarter of the ids for evaluation."""
    return fit_toxicity(
        docs, read_table(spark, data_dir, "labels").where(~_is_holdout())
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    model = train_toxicity_model(
        spark, read_table(spark, data_dir, "documents"), data_dir
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scored_df = score_toxicity(_read_texts(spark, data_dir), model)
    return scored_df.select(
        "doc_id", _is_holdout().alias("held_out"), "score", predicted
    )


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark contamination metrics and a digest of the matched item ids."""
    return find_contamination(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _sha256(array_join("item_ids", ",")).alias("items_sha256"),
        "contaminated",
    )


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the pattern-based matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column | str) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(entries, ",")

    return find_secrets(_read_texts(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        _sha256(serialize_spans(filter_by_kind(*PATTERN_KINDS))).alias("base_sha256"),
        serialize_spans("secrets").alias("spans"),
    )
