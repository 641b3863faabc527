"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, least

from peneira.llm.frames import with_group_aggregates
from peneira.workspace import materialize


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Given edges (`a`, `b`), map each non-root `node` to its `root`, the smallest node in its component.

    The number of steps is logarithmic in the component size. Each step is materialized to shared
    storage, and a node's neighbours never have to be collected in a single task.
    """
    edges_df = pairs_df.where("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS other"
    )
    edges_df = materialize(edges_df.distinct(), "edges")
    while not _is_star_forest(edges_df):
        edges_df = materialize(
            _small_star(materialize(_large_star(edges_df), "edges")), "edges"
        )
    return edges_df.withColumnRenamed("other", "root")


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.unionByName(edges_df.selectExpr("other AS node", "node AS other"))


def _with_min_neighbour(edges_df: DataFrame) -> DataFrame:
    return with_group_aggregates(
        edges_df, ["node"], "other", least=(F.min(least("node", "other")), F.min)
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours_df = _with_min_neighbour(_symmetrize_edges(edges_df)).where(
        "other > node"
    )
    return larger_neighbours_df.selectExpr("other AS node", "least AS other")


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    smaller_neighbours_df = _with_min_neighbour(edges_df)
    return smaller_neighbours_df.selectExpr(
        "if(other = least, node, other) AS node", "least AS other"
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes_df = (
        _symmetrize_edges(edges_df)
        .groupBy("node")
        .agg(F.min("other").alias("least"), count("*").alias("degree"))
    )
    return nodes_df.where("least < node AND degree > 1").count() == 0
