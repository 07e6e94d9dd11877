"""Distributed connected components for graphs that need not fit on one machine.

Large-star and small-star steps alternate (Kiveris et al., 2014) until every component is a star
around its smallest node. A long chain takes a logarithmic number of rounds, a star takes one.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, least, when

from loanlens.operators.joins import skew_join
from loanlens.sources.storage import checkpoint


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the smallest node in its component.

    Root nodes and isolated nodes are omitted from the result.
    """
    src, dst = edge_list.columns
    edges = edge_list.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    edges = checkpoint(edges.where("node != root").distinct())
    while True:
        neighbour_stats = checkpoint(_aggregate_neighbours(edges))
        if neighbour_stats.where("n_smaller > 0 AND n > 1").isEmpty():
            return edges
        edges = _small_star(_large_star(edges, neighbour_stats))


def _aggregate_neighbours(edges: DataFrame) -> DataFrame:
    endpoints = edges.select(col("node").alias("centre"), "root").unionByName(
        edges.select(col("root").alias("centre"), "root")
    )
    return endpoints.groupBy("centre").agg(
        F.min("root").alias("smallest"),
        count("*").alias("n"),
        count_if(col("root") < col("centre")).alias("n_smaller"),
    )


def _large_star(edges: DataFrame, neighbour_stats: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = skew_join(
        edges.withColumnRenamed("root", "centre"), neighbour_stats, "centre"
    )
    return checkpoint(joined.select("node", col("smallest").alias("root")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    min_roots = edges.groupBy("node").agg(
        F.min("root").alias("smallest"), count("*").alias("n")
    )
    joined = skew_join(edges, checkpoint(min_roots), "node")
    node = when(col("root") == col("smallest"), col("node")).otherwise(col("root"))
    return checkpoint(
        joined.select(node.alias("node"), col("smallest").alias("root")).distinct()
    )
