"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from tallyhouse.operators.skew import broadcast_if_small, join_summary


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("points", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.max("points").alias("points"), count("*").alias("degree")
    )
    return nodes.where((col("points") == 1) & (col("degree") > 1)).isEmpty()


def _contract_stars(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours (large-star), then its smaller ones (small-star), to its smallest neighbour."""
    min_neighbours = edges.groupBy(col("high").alias("node")).agg(
        F.min("low").alias("lowest")
    )
    large_star = join_summary(
        edges, min_neighbours.withColumnRenamed("node", "low"), ["low"], "left"
    )
    edges = large_star.select("high", coalesce("lowest", "low").alias("low"))

    small_star = join_summary(
        edges, edges.groupBy("high").agg(F.min("low").alias("lowest")), ["high"]
    )
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return small_star.select(
        new_high.alias("high"), col("lowest").alias("low")
    ).distinct()


def find_component_roots(edges: DataFrame, work_dir: str) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``edges`` is a materialized table with ``high`` > ``low``. Each iteration is materialized in ``work_dir``.
    The number of iterations is logarithmic in component size, and adjacency lists are never collected.
    """
    while not _is_forest_of_stars(edges):
        edges = broadcast_if_small(_contract_stars(edges), work_dir)
    return edges.select(col("high").alias("node"), col("low").alias("root"))
