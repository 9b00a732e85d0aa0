"""Distributed connected components, computed without collecting the graph to the driver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from clickrank.llm.frames import store
from clickrank.operators.joins import lookup
from clickrank.sources.scratch import RollingCheckpoint


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return (node, root) for a two-column edge list, where root is the smallest reachable node.

    Roots have no row of their own. This alternates the large-star and small-star steps of Kiveris
    et al., which need a logarithmic number of passes in practice and never increase the edge count.
    """
    endpoints = [edge_list[name] for name in edge_list.columns]
    edges = edge_list.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("root")
    )
    checkpoint = RollingCheckpoint()
    with checkpoint.next():
        edges = _store_edges(edges)
    while not _has_converged(edges):
        with checkpoint.next():
            edges = _small_star(_large_star(edges))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lookup(
        edges,
        _min_neighbours(edges).withColumnRenamed("node", "root"),
        ["root"],
        "left",
    )
    return _store_edges(joined.select("node", coalesce("lowest", "root").alias("root")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = lookup(edges, _min_neighbours(edges), ["node"], "inner")
    node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return _store_edges(joined.select(node.alias("node"), col("lowest").alias("root")))


def _store_edges(edges: DataFrame) -> DataFrame:
    return store(edges.where(col("node") != col("root")).distinct(), "edges")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return store(edges.groupBy("node").agg(F.min("root").alias("lowest")), "lowest")


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    return (
        edges.select(posexplode(array("root", "node")).alias("is_child", "id"))
        .groupBy("id")
        .agg(((count("*") > 1) & (F.max("is_child") == 1)).alias("unsettled"))
        .where("unsettled")
        .isEmpty()
    )
