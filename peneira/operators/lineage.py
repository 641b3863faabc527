"""Lineage columns that identify each row's source."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    get,
    length,
    lit,
    min_by,
    sequence,
    substr,
)

from peneira.functions.paths import file_name, file_stem
from peneira.functions.text import WHITE_SPACE, strip
from peneira.operators.scaling import join_file_metadata

# The source file name, the business unit code in that name, and the file's modification time.
LINEAGE_COLUMNS = ("arquivo_origem", "unb_arquivo", "arquivo_atualizado_em")

# Business unit codes in priority order, or a lookup table of `unit_no` and `unit_code`.
UnitCodes = Sequence[str] | DataFrame

_MAX_INLINED_CODES = 200


def collect_unit_codes_if_small(unit_codes: DataFrame) -> UnitCodes:
    """Collect a small code table into a list to avoid a join on every load. Return a large one unchanged."""
    rows = (
        unit_codes.orderBy("unit_no").select("unit_code").take(_MAX_INLINED_CODES + 1)
    )
    return (
        unit_codes
        if len(rows) > _MAX_INLINED_CODES
        else [row.unit_code for row in rows]
    )


def _with_unit_from_list(files: DataFrame, unit_codes: Sequence[str]) -> DataFrame:
    codes = lit(
        [code for raw_code in unit_codes if (code := raw_code.strip(WHITE_SPACE))]
    ).cast("array<string>")
    return files.withColumn(
        "unit", get(F.filter(codes, lambda code: col("file_stem").contains(code)), 0)
    )


def _with_unit_from_table(files: DataFrame, unit_codes: DataFrame) -> DataFrame:
    """Add `unit` by joining the codes to every substring of the file stem whose length matches a code's."""
    codes = unit_codes.select("unit_no", strip(col("unit_code")).alias("unit")).where(
        "unit != ''"
    )
    code_lengths = lit(codes.agg(collect_set(length("unit"))).first()[0]).cast(
        "array<int>"
    )
    matched_units = (
        files.select("file_stem")
        .distinct()
        .withColumn("start", explode(sequence(lit(1), length("file_stem"))))
        .withColumn("length", explode(code_lengths))
        .withColumn("unit", substr("file_stem", "start", "length"))
        .join(codes, "unit")
        .groupBy("file_stem")
        .agg(min_by("unit", "unit_no").alias("unit"))
    )
    return join_file_metadata(files, matched_units, ["file_stem"], "file_path", "left")


def with_lineage(files: DataFrame, unit_codes: UnitCodes) -> DataFrame:
    """Add `LINEAGE_COLUMNS` to rows with `file_path` and `modified_at`.

    The business unit is the first of `unit_codes` that occurs in the file name, excluding the extension.
    """
    path = col("file_path")
    with_unit = (
        _with_unit_from_table
        if isinstance(unit_codes, DataFrame)
        else _with_unit_from_list
    )
    files_with_unit = with_unit(
        files.withColumn("file_stem", file_stem(path)), unit_codes
    )
    values = (file_name(path), col("unit"), col("modified_at"))
    return files_with_unit.withColumns(dict(zip(LINEAGE_COLUMNS, values))).drop(
        "file_stem", "unit"
    )
