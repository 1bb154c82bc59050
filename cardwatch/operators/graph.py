"""Connected components of a graph whose edges lie in a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected to, for each node that has an edge and is no root itself.

    ``edges`` has the columns ``a`` and ``b``; ``store`` writes a table and
    returns it read back.  Each step ties every node's larger neighbours, then
    its smaller ones, to the smallest neighbour, so that the graph turns into
    stars within logarithmically many steps.  The minima are stored before they
    are joined, so that Spark can split the rows of a node with very many edges.
    """
    star = store(_downwards(edges))
    while not _is_resolved(star):
        both = star.unionByName(star.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = store(both.groupBy("a").agg(F.min("b").alias("least")))
        upper = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
        upper = store(_downwards(upper))
        least = store(upper.groupBy("a").agg(F.min("b").alias("least")))
        lower = upper.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        star = store(_downwards(lower.unionByName(least.withColumnRenamed("least", "b"))))
    return star.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _is_resolved(edges: DataFrame) -> bool:
    """Whether each node has one smaller neighbour at most, and none if it has larger ones."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("lower"), F.lit(0).alias("upper"))
    ends = ends.unionByName(edges.select(F.col("b").alias("node"), F.lit(0).alias("lower"), F.lit(1).alias("upper")))
    nodes = ends.groupBy("node").agg(F.sum("lower").alias("lower"), F.max("upper").alias("upper"))
    return nodes.agg(F.count_if((F.col("lower") > 1) | ((F.col("lower") == 1) & (F.col("upper") == 1)))).first()[0] == 0


def _downwards(edges: DataFrame) -> DataFrame:
    """Each edge once, from its larger to its smaller node."""
    return edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
