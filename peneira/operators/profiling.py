"""Human-readable column profiles, and approximate statistics for tables too large to count exactly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline_outer,
    isnotnull,
    least,
    length,
    lit,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)

from peneira.functions import identifiers
from peneira.functions.fields import Fields, derive_columns, add_codegen_barrier
from peneira.functions.text import content, extract_digits
from peneira.functions.verdicts import safe_ratio
from peneira.operators import findings, measures
from peneira.operators.cells import (
    column_values,
    filter_non_blank_cells,
    explode_sheet_cells,
    repartition_sheet_rows,
    unpivot_table,
    with_values,
)
from peneira.operators.scaling import top_n_per_group, filter_without_pushdown

SAMPLE_SIZE = 6
MAX_CHECKED_VALUES = 5000
# 2 ** 15 registers give a standard error of 0.6%.
SKETCH_BITS = 15
# Oversampling by this factor puts the expected sample size 13 standard deviations above MAX_CHECKED_VALUES.
_OVERSAMPLING = 1.2

# Derived from `aggregate_metrics_with_distinct` over `VALUES` and `LENGTHS`.
COUNT_FIELDS: Fields = {
    "n_blank": lambda stats: stats.n_total - stats.n_null - stats.n_values,
    "fixed_width": lambda stats: coalesce(stats.min_len == stats.max_len, lit(False)),
    "min_len": lambda stats: coalesce(stats.min_len, lit(0)),
    "max_len": lambda stats: coalesce(stats.max_len, lit(0)),
}
# Derived from `FLAGS`.
FLAG_FIELDS: Fields = {
    "digits_only_share": lambda stats: safe_ratio(stats.n_digits_only, stats.n_values)
}
# Derived from `SHAPES`.
SHAPE_FIELDS: Fields = findings.convention_fields() | {
    "integer_share": lambda stats: safe_ratio(stats.n_integer, stats.n_values),
    "decimal_share": lambda stats: safe_ratio(
        stats.n_decimal_comma + stats.n_decimal_dot, stats.n_values
    ),
    "has_decimal_comma": lambda stats: stats.n_decimal_comma > 0,
    "has_decimal_dot": lambda stats: stats.n_decimal_dot > 0,
    "has_thousands_dot": lambda stats: stats.n_multi_dot + stats.n_ambiguous > 0,
}
_KIND_FIELDS: Fields = findings.DATE_FORMAT_FIELDS | {
    "is_boolean": lambda stats: coalesce(stats.vocabularies != 0, lit(False)),
    "date_share": lambda stats: safe_ratio(stats.n_dates, stats.n_values),
}

COUNT_COLUMNS = (
    "n_total",
    "n_null",
    "n_blank",
    "n_values",
    "n_distinct",
    "min_len",
    "max_len",
    "fixed_width",
)
FLAG_COLUMNS = (
    "has_leading_zero",
    "has_alpha",
    "has_currency",
    "has_percent",
    "digits_only_share",
)
SHAPE_COLUMNS = (
    "numeric_share",
    "integer_share",
    "decimal_share",
    "has_decimal_comma",
    "has_decimal_dot",
    "has_thousands_dot",
)


def first_values(
    cells: DataFrame, keys: Sequence[str], row_id: str, limit: int = SAMPLE_SIZE
) -> DataFrame:
    """Return the first `limit` non-blank values of each column by `row_id`, with a 1-based `rank`."""
    return top_n_per_group(
        filter_non_blank_cells(cells).select(*keys, row_id, "value"),
        keys,
        [row_id],
        limit,
    )


def profile_columns(cells: DataFrame, keys: Sequence[str], row_id: str) -> DataFrame:
    """Compute an exact profile of each column: counts, flags, number formats, type indicators and samples."""
    all_metrics = (
        measures.LENGTHS
        | measures.FLAGS
        | measures.SHAPES
        | measures.WORDS
        | measures.DATES
    )
    stats = measures.aggregate_metrics_with_distinct(
        with_values(cells), keys, all_metrics
    )
    samples = (
        first_values(cells, keys, row_id)
        .groupBy(*keys)
        .agg(
            sort_array(collect_list(struct("rank", "value")))["value"].alias(
                "sample_values"
            )
        )
    )
    return (
        derive_columns(stats, COUNT_FIELDS | FLAG_FIELDS | SHAPE_FIELDS | _KIND_FIELDS)
        .join(samples, list(keys), "left")
        .withColumn("sample_values", coalesce("sample_values", array()))
        .select(
            *keys,
            *COUNT_COLUMNS,
            *FLAG_COLUMNS,
            *SHAPE_COLUMNS,
            "is_boolean",
            "date_share",
            "sample_values"
        )
    )


def profile_table(df: DataFrame, columns: Sequence[str], row_id: str) -> DataFrame:
    """Run `profile_columns` on a wide table's string columns. Each gets a row, even if the table is empty."""
    names = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(columns))).alias("col_name")
    )
    profiles = names.join(
        profile_columns(unpivot_table(df, [row_id], columns), ["col_name"], row_id),
        "col_name",
        "left",
    )
    return (
        profiles.fillna(0)
        .fillna(False)
        .withColumn("sample_values", coalesce("sample_values", array()))
    )


def estimate_distinct(
    df: DataFrame, columns: Sequence[str], period_col: str, overall_label: str = "all"
) -> DataFrame:
    """Compute `n_values` and `approx_distinct` for each column, per period and overall (as `overall_label`).

    Only HyperLogLog sketches are shuffled. The overall sketch is the union of the per-period sketches.
    """
    values = df.select(period_col, *columns)
    for name in columns:
        values = add_codegen_barrier(values).withColumn(name, content(col(name)))
    summaries = (
        struct(
            lit(name).alias("col_name"),
            count(name).alias("n_values"),
            hll_sketch_agg(when(isnotnull(name), xxhash64(name)), SKETCH_BITS).alias(
                "sketch"
            ),
        )
        for name in columns
    )
    per_period = values.groupBy(period_col).agg(array(*summaries).alias("summaries"))
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return (
        per_period.select(period_col, inline_outer("summaries"))
        .where("n_values > 0")
        .withColumn(period_col, explode(array(period_col, lit(overall_label))))
        .groupBy("col_name", period_col)
        .agg(
            F.sum("n_values").alias("n_values"),
            greatest(lit(1), least(estimate, F.sum("n_values"))).alias(
                "approx_distinct"
            ),
        )
    )


def estimate_checksum_rates(
    rows: DataFrame, max_checked: int = MAX_CHECKED_VALUES
) -> DataFrame:
    """Estimate the checksum pass rate of each identifier-like sheet column from a sample.

    The sample is the `max_checked` candidates with the lowest row number hash. Unlike taking the first
    rows, this is unbiased for sorted files. Most values in a very large column are never parsed.
    """
    keys = ["sheet_id", "pos"]
    rows = repartition_sheet_rows(rows)
    digit_counts = measures.aggregate_metrics(
        filter_non_blank_cells(explode_sheet_cells(rows)), keys, measures.DIGIT_COUNTS
    )
    identifier_columns = derive_columns(
        digit_counts, findings.DOMINANT_LENGTH_FIELDS
    ).where(isnotnull("usual_digits"))

    sampling_hash = shiftrightunsigned(
        xxhash64("sheet_id", "row_no", "pos"), 1
    ) / float(1 << 63)
    sampled = (
        column_values(
            rows,
            identifier_columns.select(*keys, "usual_digits.*"),
            "n_digits",
            "n_candidates",
        )
        .withColumn("lottery", sampling_hash)
        .where(col("lottery") * col("n_candidates") <= max_checked * _OVERSAMPLING)
        .withColumn("digits", extract_digits(col("value")))
    )
    n_digits = col("n_digits")
    packed = col("packed")
    is_valid = (
        when(n_digits == identifiers.CPF_LENGTH, identifiers.is_cpf(packed))
        .when(n_digits == identifiers.CNPJ_LENGTH, identifiers.is_cnpj(packed))
        .otherwise(identifiers.is_ean(packed))
    )
    candidates = filter_without_pushdown(sampled, length("digits") == n_digits)
    return (
        top_n_per_group(candidates, keys, ["lottery"], max_checked)
        .withColumn("packed", identifiers.pack_digits(col("digits")))
        .groupBy(*keys, "n_digits", "n_candidates")
        .agg(
            count("*").alias("n_checked"), avg(is_valid.cast("int")).alias("valid_rate")
        )
    )
