"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Its result
is written to Parquet before the next stage starts. All stages but the last preserve the input columns.

Every stage treats null text as empty, never truncates long text, accepts extra columns with any name
or with null values, and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct, when

from peneira.llm.decontamination import drop_contaminated
from peneira.llm.near_duplicates import drop_near_duplicates
from peneira.llm.packing import pack_pieces
from peneira.llm.queries import TOXICITY_THRESHOLD, read_table, train_toxicity_model
from peneira.llm.repeated_lines import remove_repeated_lines
from peneira.llm.tokens import tokenize_into_pieces
from peneira.llm.toxicity import drop_toxic
from peneira.operators.scaling import repartition_small_input
from peneira.workspace import materialize


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, scoring each row's text with a lexicon trained on the `labels` table in `sf_dir`."""
    return drop_toxic(
        repartition_small_input(docs, "doc_id"),
        train_toxicity_model(spark, docs, sf_dir),
        TOXICITY_THRESHOLD,
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents, and recompute `n_chars` where the text changed.

    All rows are kept, even if their text becomes empty. Duplicate rows count as one document.
    """
    deduped_df = remove_repeated_lines(
        docs.select("doc_id", "text", struct("*").alias("row"))
    )
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(col("n_dropped") > 0, n_chars).otherwise(col("row.n_chars"))
        )
    return deduped_df.select(row.alias("row")).select("row.*")


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact duplicates, near duplicates and repeated rows, keeping the smallest id in each group.

    Empty texts are duplicates of each other. Rows with a null id are kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows where at least 5% of the words overlap passages from the `benchmark` table in `sf_dir`."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row into pieces and return their token ids, checksum and position in 1,024-token sequences."""
    return pack_pieces(tokenize_into_pieces(docs)).withColumn(
        "ids_crc32", crc32("token_ids")
    )


STAGES = [
    ("toxicity", filter_toxicity),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_documents),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, writing each output to the cluster's shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
