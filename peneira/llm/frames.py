"""DataFrame utilities shared by the corpus operators."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    explode,
    isnotnull,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from peneira.llm.arrays import iter_text_blocks
from peneira.operators.scaling import shuffle_partition_count
from peneira.workspace import new_temp_path, scratch_space

SPANS_DDL = "array<struct<start: bigint, end: bigint>>"
_ROWS_PER_BATCH = 256


def temp_column_name() -> str:
    """Return a unique column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def materialize_and_release(
    spark: SparkSession, label: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute` to shared storage and release its intermediate tables and shuffle files."""
    path = new_temp_path(spark, label)
    with scratch_space(spark):
        result_df = compute()
        result_df.write.parquet(path)
    # Spark deletes shuffle files when their plan is garbage collected, which can take half an hour unless forced.
    spark._jvm.System.gc()
    return spark.read.schema(result_df.schema).parquet(path)


def hash_bucket(n_buckets: Column | int, *columns: Column | str) -> Column:
    """Hash `columns` to a bucket in [0, `n_buckets`). Deterministic, so retried tasks assign the same buckets."""
    return pmod(xxhash64(*columns), lit(n_buckets))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of `struct` as columns, replacing existing columns with the same names.

    The struct is wrapped in a generator (`explode`) to stop Spark from inlining its expensive expression
    into every downstream filter and lambda.
    """
    struct_col = temp_column_name()
    df = df.withColumn(struct_col, explode(array(struct)))
    return df.withColumns(
        {
            field: col(struct_col)[field]
            for field in df.schema[struct_col].dataType.names
        }
    ).drop(struct_col)


def block_udf(func: Callable[..., list], schema: str) -> Callable[..., Column]:
    """Create an Arrow UDF that takes a text column, plus any additional columns, and returns a struct.

    `func` receives the columns as Arrow arrays, a few megabytes of text at a time, and returns a tuple per row.
    """
    spark_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(spark_type)

    def process_blocks(*columns: pa.Array) -> pa.Array:
        blocks = (
            func(*(column[rows] for column in columns))
            for rows in iter_text_blocks(columns[0])
        )
        return pa.chunked_array(
            [pa.array(block, arrow_type) for block in blocks], arrow_type
        ).combine_chunks()

    return arrow_udf(process_blocks, spark_type)


def map_sorted_groups(
    rows: DataFrame,
    keys: Sequence[str],
    func: Callable[[Iterator[dict]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Stream each group of consecutive rows with equal `keys` through `func`, which yields rows of `schema`.

    Unlike a grouped map, this does not require a group to fit in memory and has minimal per-group overhead.
    """
    arrow_type = to_arrow_type(StructType.fromDDL(schema))

    def process_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch.slice(offset, _ROWS_PER_BATCH)
            for batch in batches
            for offset in range(0, len(batch), _ROWS_PER_BATCH)
        )
        groups = groupby(
            (row for batch_slice in slices for row in batch_slice.to_pylist()),
            itemgetter(*keys),
        )
        results = (result for _, group in groups for result in func(group))
        while chunk := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, arrow_type))

    return rows.mapInArrow(process_groups, schema)


def select_versioned_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id`, `version` and `text` for non-null ids. The `version` hash distinguishes texts sharing an id."""
    columns = col("doc_id").cast("long"), F.hash("text").alias("version"), "text"
    return docs.where(isnotnull("doc_id")).select(*columns)


def join_findings(docs: DataFrame, findings: DataFrame, output_col: str) -> DataFrame:
    """Left join `findings` on `doc_id` and `version`, adding `finding` as `output_col` (null if unmatched).

    Findings grow with the corpus, so they are never broadcast. Regardless of input size, the shuffle hash
    join shuffles the texts once, by id, without sorting them.
    """
    findings = findings.select("doc_id", "version", "finding")
    doc_id_col = temp_column_name()
    version_col = temp_column_name()
    join_condition = (col("doc_id") == col(doc_id_col)) & (
        F.hash("text") == col(version_col)
    )
    return docs.join(
        findings.toDF(doc_id_col, version_col, output_col).hint("shuffle_hash"),
        join_condition,
        "left",
    ).drop(doc_id_col, version_col)


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    **aggregates: tuple[Column, Callable[[str], Column]],
) -> DataFrame:
    """Add per-group aggregates to each row, like a window function, but salted to avoid data skew.

    Groups are salted by `salt_by`. Each aggregate is a pair: the partial aggregate over one salt bucket, and
    the function that merges the partials. The merge only sees one row per bucket. Keys must not be null.
    """
    salted_keys = [*keys, "salt"]
    rows = rows.withColumn(
        "salt", hash_bucket(shuffle_partition_count(rows.sparkSession), salt_by)
    )
    partial_df = rows.groupBy(*salted_keys).agg(
        *(aggregate.alias(name) for name, (aggregate, _) in aggregates.items())
    )
    group_window = Window.partitionBy(*keys)
    merged_df = partial_df.withColumns(
        {
            name: merge(name).over(group_window)
            for name, (_, merge) in aggregates.items()
        }
    )
    return rows.join(merged_df.hint("shuffle_hash"), salted_keys).drop("salt")
