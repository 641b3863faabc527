"""Join and top-N helpers for skewed data, where a single file holds a large share of all rows."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from peneira.workspace import materialize

# Spark's broadcast threshold is meant for compressed files; uncompressed data may be this many times larger.
_TYPICAL_COMPRESSION_RATIO = 4
# Size estimates are also based on compressed files, and repetitive data can expand by this factor.
_MAX_COMPRESSION_RATIO = 32
# Hot keys are split into salt buckets, sized so that this many fill an average shuffle partition.
_SLICES_PER_PARTITION = 16

MAX_IDS_IN_FILTER = 1000
# Maximum Bloom filter size in 64-bit words. The false positive rate is under 1% for up to ten million keys.
_BLOOM_FILTER_WORDS = 1 << 21
_BLOOM_BITS_PER_KEY = 5

_MIN_SCAN_SPLIT_BYTES = 4 << 20
_MIN_BYTES_PER_TASK = 448 << 10


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the size estimate Spark uses to plan joins with `df`. It is exact for a plain file scan."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def broadcast_limit(spark: SparkSession) -> int:
    """The most uncompressed bytes to broadcast, going by ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        _TYPICAL_COMPRESSION_RATIO
        * spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    )


def shuffle_partition_count(spark: SparkSession) -> int:
    """Return the configured shuffle partition count or the default parallelism, whichever is greater."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def repartition_small_input(
    df: DataFrame, *keys: Column | str, task_bytes: int = _MIN_BYTES_PER_TASK
) -> DataFrame:
    """Repartition an input across cores if it is too small for the scan to split. Large inputs are unchanged."""
    if df.isStreaming:
        return df
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df)
    n_partitions = min(n_cores, size_bytes // task_bytes)
    n_scan_partitions = max(1, size_bytes // _MIN_SCAN_SPLIT_BYTES)
    return (
        df.repartition(n_partitions, *keys)
        if n_partitions > 2 * n_scan_partitions
        else df
    )


def check_broadcastable(df: DataFrame) -> tuple[DataFrame, bool]:
    """Return `df` and whether it fits `broadcast_limit`, materializing it to measure unless clearly small enough."""
    limit = broadcast_limit(df.sparkSession)
    if _MAX_COMPRESSION_RATIO * estimate_size_bytes(df) <= limit:
        return df, True
    df = materialize(df, "facts", uncompressed=True)
    return df, estimate_size_bytes(df) <= limit


def join_file_metadata(
    rows: DataFrame,
    metadata: DataFrame,
    keys: Sequence[str],
    row_id: Column | str,
    how: str = "inner",
    n_rows: str | None = None,
) -> DataFrame:
    """Join each row to its file's metadata.

    `metadata` has one row per join key, so it grows with the data. It is broadcast if it passes
    `check_broadcastable`; otherwise this falls back to `salted_join`.
    """
    metadata, is_broadcastable = check_broadcastable(metadata)
    if is_broadcastable:
        return rows.join(broadcast(metadata), list(keys), how)
    return salted_join(rows, metadata, keys, row_id, how, n_rows)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    row_id: Column | str,
    how: str = "inner",
    n_rows: str | None = None,
) -> DataFrame:
    """Run an inner or left shuffle join, salting hot keys to spread their rows across tasks.

    A key is hot if it exceeds one salt bucket, which holds a fixed share of all rows. The broadcast list
    of hot keys is therefore bounded by the number of buckets. Only their `lookup` rows are replicated.
    The salt is a hash of `row_id` rather than random, so task retries send each row to the same partition.

    If `n_rows` names a `lookup` column with each key's approximate row count, `rows` is scanned only
    once. For inner joins, a Bloom filter drops nearly all unmatched rows before the shuffle.
    """
    spark, keys = rows.sparkSession, list(keys)
    if how == "inner":
        rows = filter_by_bloom(rows, lookup, keys)
    if n_rows:
        key_counts = lookup.select(*keys, col(n_rows).alias("#rows"))
    else:
        key_counts = materialize(
            rows.groupBy(*keys).agg(count("*").alias("#rows")), "key-sizes"
        )
    rows_per_bucket = (key_counts.agg(F.sum("#rows")).first()[0] or 0) // (
        shuffle_partition_count(spark) * _SLICES_PER_PARTITION
    ) + 1
    hot_keys = key_counts.where(col("#rows") > rows_per_bucket).select(
        *keys, ceil(col("#rows") / rows_per_bucket).alias("#slices")
    )

    hot_keys, n_buckets = broadcast(hot_keys), coalesce("#slices", lit(1))
    rows = rows.join(hot_keys, keys, "left").withColumn(
        "#slice", pmod(xxhash64(row_id), n_buckets)
    )
    lookup = lookup.join(hot_keys, keys, "left").withColumn(
        "#slice", explode(sequence(lit(0), n_buckets - 1))
    )
    return (
        rows.drop("#slices")
        .join(lookup.drop("#slices"), [*keys, "#slice"], how)
        .drop("#slice")
    )


def filter_by_bloom(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep rows whose `keys` are in `lookup`, plus a few false positives, without shuffling `df`.

    Builds a bounded-size Bloom filter from the lookup keys and broadcasts its non-zero words.
    """
    key_hash = xxhash64(*(col(key).cast(df.schema[key].dataType) for key in keys))
    word_index = pmod(shiftright(key_hash, 32), lit(_BLOOM_FILTER_WORDS))
    bit_positions = (
        shiftright(key_hash, 6 * index).bitwiseAND(63).cast("int")
        for index in range(_BLOOM_BITS_PER_KEY)
    )
    masks = (call_function("shiftleft", expr("1L"), pos) for pos in bit_positions)
    key_mask = reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)
    bloom_filter = lookup.groupBy(word_index.alias("#word")).agg(
        bit_or(key_mask).alias("#bits")
    )
    might_contain = (word_index == col("#word")) & (
        col("#bits").bitwiseAND(key_mask) == key_mask
    )
    return df.join(broadcast(bloom_filter), might_contain, "left_semi")


def prune_scan(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Keep rows whose integer `key` is in `lookup`, plus at most a few false positives, without shuffling `df`.

    Unlike a join, a filter can skip Parquet row groups. Uses an IN list for a few ids and a range for many.
    """
    ids = [str(row[0]) for row in lookup.select(key).take(MAX_IDS_IN_FILTER + 1)]
    if len(ids) <= MAX_IDS_IN_FILTER:
        return df.where(f"{key} IN ({', '.join(set(ids)) or 'NULL'})")
    in_range = df.where(col(key).between(*lookup.agg(F.min(key), F.max(key)).first()))
    return filter_by_bloom(in_range, lookup, [key])


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group, with a 1-based `rank`.

    For limits up to 1,000, Spark applies the group limit in each task before the shuffle, so group
    size does not matter.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).where(col("rank") <= limit)


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive derived columns without predicate pushdown.

    Spark pushes a filter below projections by inlining their expressions, which would recompute
    them at every reference. Generators are not pushed down, so this filters with ``explode``.
    """
    return df.withColumn("#kept", explode(when(condition, array(lit(True))))).drop(
        "#kept"
    )
