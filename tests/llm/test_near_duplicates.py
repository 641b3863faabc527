import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, spark_partition_id
from peneira.llm.arrays import mix64
from peneira.llm.components import connected_components
from peneira.llm.frames import with_group_aggregates
from peneira.llm.weighted_minhash import consistent_samples
from tests.comparison import assert_same_rows, collect_rows
from tests.frames import create_df
from tests.llm import brute_force
from tests.llm.corpus import TextGenerator


@pytest.mark.parametrize(("n_features", "spread"), [(3, 2.0), (40, 0.3), (600, 1.0)])
def test_minhash_collision_rate_approximates_weighted_jaccard(n_features, spread):
    features = mix64(np.arange(n_features, dtype=np.uint64))
    left, right = 5 * np.random.default_rng(n_features).lognormal(
        0, spread, (2, n_features)
    )
    samples = [
        np.array(consistent_samples(features, weights, 20_000))
        for weights in (left, right)
    ]
    similarity = np.minimum(left, right).sum() / np.maximum(left, right).sum()
    assert (samples[0] == samples[1]).all(axis=0).mean() == pytest.approx(
        similarity, abs=0.012
    )


def test_finds_connected_components_in_path_and_star_graphs(spark):
    path_nodes = TextGenerator(5).sample(range(100), 24)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((150, leaf) for leaf in range(100, 200)),
        (300, 301),
        (301, 300),
    ]
    expected = [
        (node, root)
        for node, root in brute_force.find_connected_components(edges).items()
        if node != root
    ]
    assert_same_rows(
        connected_components(create_df(spark, "a long, b long", edges)), expected
    )


def test_group_aggregates_distribute_skewed_key_across_partitions(without_broadcast):
    without_broadcast.conf.set("spark.sql.adaptive.enabled", False)
    without_broadcast.conf.set("spark.sql.shuffle.partitions", 32)
    skewed_df = without_broadcast.range(6000).withColumn(
        "key", greatest(col("id") - 2999, lit(0))
    )
    result_df = with_group_aggregates(
        skewed_df, ["key"], "id", size=(count("*"), F.sum)
    ).withColumn("task", spark_partition_id())
    actual = collect_rows(result_df.select("key", "size", "task"))
    assert all(size == (1 if key else 3000) for key, size, _ in actual)
    assert np.bincount([partition_id for _, _, partition_id in actual]).max() < 6000 / 8
