"""Scalability tests covering large inputs, data skew and cluster execution."""

import os
import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode, repeat, spark_partition_id, when

from peneira import FileTable, SheetTyping, workspace
from peneira.operators import structure
from peneira.operators.lineage import collect_unit_codes_if_small, with_lineage
from peneira.operators.regrouping import regroup
from peneira.operators.scaling import (
    join_file_metadata,
    top_n_per_group,
    prune_scan,
    salted_join,
)
from peneira.queries import bookkeeping, conversions
from peneira.sources.files import parse_files
from tests.brute_force import sheet_queries
from tests.brute_force.data_folder import DataFolder
from tests.comparison import assert_same_rows, collect_rows
from tests.frames import create_files_df, create_df, create_sheet_dfs

MAX_JIT_METHOD_BYTES = 8000


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffled_columns(df):
    """Return the input columns of each shuffle exchange in the physical plan."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return re.findall(r"\) Exchange\nInput [^:]*: (.*)", plan)


def test_salted_join_distributes_skewed_key_and_preserves_rows(without_broadcast):
    without_broadcast.conf.set("spark.sql.adaptive.enabled", False)
    without_broadcast.conf.set("spark.sql.shuffle.partitions", 16)
    key = when(col("id") >= 15_000, col("id") % 500).otherwise(0)
    skewed_df = without_broadcast.range(30_000).withColumn("key", key)
    lookup_df = without_broadcast.range(400).select(
        col("id").alias("key"), (col("id") * 2).alias("fact")
    )
    joined_df = salted_join(skewed_df, lookup_df, ["key"], "id", "left")
    assert_same_rows(
        joined_df,
        [
            (key, n, key * 2 if key < 400 else None)
            for n, key in collect_rows(skewed_df)
        ],
    )
    assert (
        max(
            size
            for _, size in collect_rows(joined_df.groupBy(spark_partition_id()).count())
        )
        < 30_000 / 8
    )


def test_metadata_is_broadcast_only_within_threshold(spark):
    session = spark.newSession()
    rows_df = session.range(10).withColumn("n", col("id"))
    metadata_df = session.range(5000).withColumn("fact", F.hash("id"))
    assert "SortMergeJoin" not in get_executed_plan(
        join_file_metadata(rows_df, metadata_df, ["id"], "n", "left")
    )
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", 1000)
    assert "SortMergeJoin" in get_executed_plan(
        join_file_metadata(rows_df, metadata_df, ["id"], "n", "left")
    )


def test_broadcast_decision_uses_uncompressed_size(spark):
    metadata_df = spark.range(5000).withColumn(
        "fact", repeat((col("id") % 2).cast("string"), 20_000)
    )
    metadata_df = metadata_df.join(spark.range(5000), "id")
    assert "SortMergeJoin" in get_executed_plan(
        join_file_metadata(
            spark.range(10).withColumn("n", col("id")), metadata_df, ["id"], "n", "left"
        )
    )


def test_typing_matches_reference_without_broadcast(without_broadcast, awkward_dir):
    typed_df = conversions.type_sheets(without_broadcast, awkward_dir)
    assert "#slice" in get_executed_plan(typed_df)
    assert_same_rows(typed_df, sheet_queries.type_sheets(DataFolder(awkward_dir)))


def test_conversion_codegen_stays_within_jit_method_limit(spark, awkward_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    issues_df = conversions.collect_conversion_issues(session, awkward_dir)
    generated_code = session._jvm.PythonSQLUtils.explainString(
        issues_df._jdf.queryExecution(), "codegen"
    )
    assert (
        0
        < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code)))
        < MAX_JIT_METHOD_BYTES
    )
    assert "Python" not in get_executed_plan(issues_df)


def test_cleaning_and_aggregation_do_not_shuffle_cells(spark):
    plan = get_executed_plan(
        structure.aggregate_cleaned_columns(
            *create_sheet_dfs(spark, [("a.csv", ["a"], [["1"]])])
        )
    )
    below_first_aggregate = plan[plan.rindex("partial_sum") :].split(
        "BroadcastExchange"
    )[0]
    assert "Generate posexplode" in below_first_aggregate
    assert "Exchange" not in below_first_aggregate


def test_top_n_applies_partial_limit_before_shuffle(spark):
    plan = get_executed_plan(
        top_n_per_group(
            spark.range(10_000).withColumn("key", col("id") % 2), ["key"], ["id"], 500
        )
    )
    assert "Partial" in plan[plan.index("Exchange") :]


@pytest.mark.parametrize("n_wanted", [0, 3, 2000])
def test_prune_scan_filters_to_requested_keys(spark, n_wanted):
    keys_df = spark.range(0, 2 * n_wanted, 2)
    pruned_df = prune_scan(spark.range(-5, 10_000), keys_df, "id")
    assert (pruned_df.count(), pruned_df.join(keys_df, "id").count()) == (
        n_wanted,
        n_wanted,
    )


def test_reading_many_pending_files_does_not_shuffle_file_bytes(
    without_broadcast, tmp_path
):
    files_df = create_files_df(
        without_broadcast, *((f"a/{n}.csv", 1, f"n\n{n}") for n in range(3000))
    )
    files_df.write.parquet(f"{tmp_path}/files")
    source = FileTable(without_broadcast.read.parquet(f"{tmp_path}/files"))
    pending_df = source.listing().where("file_id % 2 = 0")
    shuffles = get_shuffled_columns(source.records(pending_df))
    assert shuffles and not any("file_bytes" in columns for columns in shuffles)
    assert_same_rows(
        parse_files(pending_df, source.records(pending_df)).rows,
        [(n, 0, [str(n)]) for n in range(0, 3000, 2)],
    )


def test_unlisted_files_produce_no_sheets(spark):
    source = FileTable(
        create_files_df(spark, ("a.csv", 1, "n\n1"), ("b.csv", 1, "n\n2"))
    )
    parsed = parse_files(
        source.listing().where("file_id = 1"), source.records(source.listing())
    )
    assert_same_rows(parsed.sheets.select("file_path"), [("b.csv",)])


def test_typing_scans_rows_three_times_and_does_not_shuffle_locked_code_columns(
    without_broadcast,
):
    codes = [["007"], ["08"], ["9"]]
    sheets_df, rows_df = create_sheet_dfs(
        without_broadcast, [("locked/a.csv", ["n"], codes), ("new/a.csv", ["n"], codes)]
    )
    scanned_row_count = without_broadcast.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            scanned_row_count.add(len(batch))
            yield batch

    locks_df = create_df(
        without_broadcast, "locked_columns", [("t_locked", "n", "INTEGER")]
    )
    requested_columns = []
    typing = SheetTyping(
        sheets_df, rows_df.mapInArrow(count_rows, rows_df.schema), locks_df
    )
    vars(typing)["_cells_of"] = lambda columns_df: requested_columns.append(
        columns_df
    ) or SheetTyping._cells_of(typing, columns_df)
    typed_rows = collect_rows(typing.values().select("sheet_id", "typed_value"))
    assert_same_rows(
        typed_rows, [(0, "7"), (0, "8"), (0, "9"), (1, "007"), (1, "08"), (1, "9")]
    )
    assert scanned_row_count.value == 3 * len(typed_rows)
    assert_same_rows(requested_columns[0].select("sheet_id"), [(1,)])


def test_lineage_supports_many_unit_codes(spark):
    unit_codes = [(n, f" {9000 - n}\t") for n in range(1500)] + [(-1, ""), (2000, "é")]
    files_df = create_files_df(
        spark,
        *(
            (path, 1, "")
            for path in ("a/7600_8000.csv", "9000/x.8999", "é7000.csv", ".csv")
        ),
    )
    lineage_df = with_lineage(
        files_df,
        collect_unit_codes_if_small(create_df(spark, "unit_codes", unit_codes)),
    )
    assert_same_rows(
        lineage_df.select("file_id", "unb_arquivo"),
        [(0, "8000"), (1, None), (2, "é"), (3, None)],
    )


def test_change_detection_does_not_read_file_contents(spark, awkward_dir):
    assert "file_bytes" not in get_executed_plan(
        bookkeeping.find_changed_files(spark, awkward_dir)
    )


def test_regrouping_restores_rows_that_span_arrow_batches(spark):
    widths = enumerate([1, 350, 99, 2] * 3)
    rows = [
        (n, [f"{n}.{pos}" if pos % 5 else None for pos in range(width)])
        for n, width in widths
    ]
    cells_df = create_df(spark, "n int, cells array<string>", rows).select(
        "n", posexplode("cells").alias("pos", "text")
    )
    pos, text = col("pos"), col("text")
    regrouped_df = regroup(
        cells_df, ["n"], pos == 0, pos * 2, text, when(pos == 1, text)
    )
    expected = [
        (n, [value for cell in cells for value in (cell, None)][:-1], cells[1:2])
        for n, cells in rows
    ]
    assert_same_rows(regrouped_df, expected)


def test_scratch_space_removes_only_its_own_results(spark):
    def get_file_path(df):
        return df.inputFiles()[0].removeprefix("file://")

    retained_df = workspace.materialize(spark.range(3), "kept")
    with workspace.scratch_space(spark):
        [scratch_path] = workspace.run_concurrently(
            spark,
            [lambda: get_file_path(workspace.materialize(spark.range(3), "passing"))],
        )
        assert os.path.exists(scratch_path)
    assert not os.path.exists(scratch_path)
    assert get_file_path(retained_df).startswith(spark.conf.get("spark.checkpoint.dir"))
    assert retained_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
