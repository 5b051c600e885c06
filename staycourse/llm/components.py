"""Distributed connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycourse.operators.joins import DimensionTable, join_by_key
from staycourse.sources.workspace import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges `(a, b)`, map each non-root node `a` to its root `b`, the smallest node in its component.

    Every node takes its smallest neighbour as parent. Parent edges are then shortcut to the grandparent,
    and every other edge is rewired to the parents of its endpoints (Liu and Tarjan, 2019). Path lengths
    halve in each iteration, and the edge count never grows. Iterations use only aggregations and lookup
    joins, so no task needs all the edges of a large component. Null endpoints and self-loops are ignored.
    """
    edges = staged(_orient_edges(edges).distinct())
    while True:
        parents = staged(edges.groupBy("a").agg(F.min("b").alias("parent")))
        with_a_parent = join_by_key(
            edges, "a", DimensionTable(parents.toDF("a", "a_parent"))
        )
        with_parents = join_by_key(
            with_a_parent, "b", DimensionTable(parents.toDF("b", "b_parent"))
        )
        is_parent_edge = F.col("b") == F.col("a_parent")
        rewired = with_parents.select(
            F.when(is_parent_edge, F.col("a")).otherwise(F.col("a_parent")).alias("a"),
            F.coalesce("b_parent", "b").alias("b"),
            (~is_parent_edge | F.col("b_parent").isNotNull()).alias("moved"),
        )
        next_edges = staged(
            _orient_edges(rewired, "moved")
            .groupBy("a", "b")
            .agg(F.max("moved").alias("moved"))
        )
        edges = next_edges.drop("moved")
        if not next_edges.filter("moved").count():
            return edges


def _orient_edges(edges: DataFrame, *extra_columns: str) -> DataFrame:
    return edges.filter("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"), *extra_columns
    )
