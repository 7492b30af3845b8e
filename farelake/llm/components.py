"""Distributed connected components of a graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from farelake.llm.tasks import Tasks


def connected_components(edges: DataFrame, tasks: Tasks) -> DataFrame:
    """Map each node to the smallest node in its connected component.

    Expects materialized edges (node, root) with root < node. The result has the same columns and
    omits the component roots themselves. Each iteration points every node at its smallest
    neighbour's smallest neighbour and relabels the edges accordingly (Liu and Tarjan), so paths
    shrink by at least half. High-degree nodes only go through aggregations and joins, which Spark
    can split. Each iteration is materialized, so executor loss recomputes only part of one.
    """
    while True:
        parents_df = tasks.run(edges.groupBy("node").agg(F.min("root").alias("root")))
        pointers_df = tasks.store(follow(parents_df, "root", parents_df, tasks))
        relabelled_df = follow(
            follow(edges, "node", pointers_df, tasks), "root", pointers_df, tasks
        )
        oriented_df = relabelled_df.selectExpr(
            "greatest(node, root) AS node", "least(node, root) AS root"
        )
        unresolved_df = tasks.store(oriented_df.filter("node != root").distinct())
        if unresolved_df.isEmpty():
            return pointers_df
        edges = pointers_df.unionByName(unresolved_df)


def follow(
    df: DataFrame, node_col: str, pointers_df: DataFrame, tasks: Tasks
) -> DataFrame:
    """Replace each node in `node_col` with its root, leaving nodes without a pointer unchanged."""
    lookup_df = pointers_df.select(
        col("node").alias(node_col), col("root").alias("pointed_at")
    )
    joined_df = tasks.run(df.join(lookup_df, node_col, "left"))
    return joined_df.withColumn(node_col, coalesce("pointed_at", node_col)).select(
        *df.columns
    )
