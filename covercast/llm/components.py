"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covercast.llm.tables import written


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that can be reached, for every node with an edge.

    ``edges`` has the number columns ``a`` and ``b``. Alternates two steps
    until nothing changes: link each node's larger neighbours, then its smaller
    ones, to the smallest neighbour. The edges never grow in number and turn
    into stars around the components' smallest nodes in a logarithmic number of
    rounds, also for long chains. Each round is stored in the shared folder.
    """
    edges = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges, before = written(edges.distinct(), "edges"), None
    while True:
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        larger = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b"))
        larger = larger.distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges, before = written(smaller.union(least).distinct(), "edges"), seen
