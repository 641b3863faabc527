"""Stream raw records from incoming CSV files into a landing table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from peneira.operators.schemas import with_target_table
from peneira.sources.csv_files import HEADER_ROW, read_csv_records
from peneira.streaming.batches import start

LANDING_SCHEMA = "file_id bigint, file_path string, target_table string, row_no bigint, cells array<string>"


def land_csv_files(
    files: DataFrame, landing_path: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Append the raw data records of each incoming CSV file to the Parquet table at `landing_path`.

    The query is stateless and has no shuffle, and Spark's file sink commits each batch exactly once.
    """
    records = read_csv_records(with_target_table(files)).where(
        col("row_no") > HEADER_ROW
    )
    landing_records = records.select(
        "file_id", "file_path", "target_table", "row_no", "cells"
    )
    return start(
        landing_records.writeStream.format("parquet").option("path", landing_path),
        checkpoint,
        every,
    )


def read_landing(spark: SparkSession, landing_path: str) -> DataFrame:
    return spark.read.schema(LANDING_SCHEMA).parquet(landing_path)
