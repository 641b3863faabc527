"""Helpers for comparing query results as multisets of rows."""

from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from peneira.sources.tables import SCHEMAS

FREE_TEXT_COLUMNS = ("error_message", "reason")


def _to_hashable(value):
    if isinstance(value, float):
        return round(value, 10)
    return tuple(map(_to_hashable, value)) if isinstance(value, list | tuple) else value


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def mask_free_text(df: DataFrame) -> DataFrame:
    """Replace free-text columns with not-null flags, since their wording may vary."""
    return df.withColumns(
        {name: isnotnull(name) for name in FREE_TEXT_COLUMNS if name in df.columns}
    )


def run_sql(statement: str, data_dir: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).fetchall()


def assert_same_rows(actual: DataFrame | list[tuple], expected) -> None:
    """Assert that the rows match, ignoring order but counting duplicates."""
    rows = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    actual_counts = Counter(map(_to_hashable, rows))
    expected_counts = Counter(map(_to_hashable, expected))
    surplus = sorted((actual_counts - expected_counts).elements(), key=repr)
    missing = sorted((expected_counts - actual_counts).elements(), key=repr)
    if surplus or missing:
        raise AssertionError(
            f"{len(surplus)} surplus rows: {surplus[:4]}\n{len(missing)} missing rows: {missing[:4]}"
        )
