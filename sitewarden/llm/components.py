"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitewarden.llm.tables import materialize_to_parquet
from sitewarden.operators.skew import join_aggregate


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return (``node``, ``root``) for each non-root node, where the root is the smallest id in its component.

    ``edge_list`` holds pairs of node ids. The number of iterations is logarithmic in the component size. Neighbours
    are reduced by partial aggregation and never collected, and each iteration is materialized to shared storage.
    """
    edges = materialize_to_parquet(_orient_edges(edge_list), "links")
    while not _is_star_forest(edges):
        edges = materialize_to_parquet(_small_star(_large_star(edges)), "links")
    return edges


def _orient_edges(edges: DataFrame) -> DataFrame:
    oriented = edges.select(
        F.greatest(*edges.columns).alias("node"), F.least(*edges.columns).alias("root")
    )
    return oriented.where(F.col("node") != F.col("root")).distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    directions = [
        F.struct(F.col(src).alias("node"), F.col(dst).alias("other"))
        for src, dst in (("node", "root"), ("root", "node"))
    ]
    return edges.select(F.inline(F.array(*directions)))


def _with_min_neighbour(neighbours: DataFrame) -> DataFrame:
    min_neighbours = neighbours.groupBy("node").agg(
        F.least(F.min("other"), "node").alias("least")
    )
    return join_aggregate(neighbours, min_neighbours, ["node"])


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges)).where(
        F.col("other") > F.col("node")
    )
    return larger_neighbours.select("other", "least").toDF("node", "other")


def _small_star(oriented_edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    return _orient_edges(
        _with_min_neighbour(oriented_edges).select(
            F.explode(F.array("node", "other")), "least"
        )
    )


def _is_star_forest(edges: DataFrame) -> bool:
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.min("other").alias("least"))
    )
    return (
        nodes.where((F.col("degree") > 1) & (F.col("least") < F.col("node"))).count()
        == 0
    )
