"""Connected components using alternating large-star and small-star operations (Kiveris et al., 2014)."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from clutchwork.operators.joins import lookup_join


def find_connected_components(
    edges: DataFrame, store: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component. Roots get no row of their own.

    `edges` has two integer columns. Every iteration is materialized with `store`. The number of edges never grows, and
    a long chain takes logarithmically many iterations. To handle skew, the edges of high-degree nodes are
    pre-aggregated and salted in joins.
    """
    oriented_edges = edges.select(
        greatest(*edges.columns).alias("node"), least(*edges.columns).alias("root")
    )
    edges = store(oriented_edges.filter("node != root").distinct())
    while not _is_star_forest(edges):
        edges = store(_small_star(store(_large_star(edges, store)), store))
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("root", "node")).toDF("centre", "neighbour")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has no other neighbour."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("centre")
        .agg(F.min("neighbour").alias("least"), count("*").alias("degree"))
    )
    return degrees.filter("least < centre AND degree > 1").count() == 0


def _large_star(edges: DataFrame, store: Callable) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    min_neighbours = store(
        edges.groupBy(col("node").alias("root")).agg(F.min("root").alias("least"))
    )
    joined = lookup_join(edges, min_neighbours, ["root"], spread_by="node")
    return joined.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame, store: Callable) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = store(edges.groupBy("node").agg(F.min("root").alias("least")))
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined = lookup_join(edges, min_neighbours, ["node"], spread_by="root")
    return joined.select(
        source_node.alias("node"), col("least").alias("root")
    ).distinct()
