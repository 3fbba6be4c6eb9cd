"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest vertex reachable from each vertex of ``edges`` (columns ``a`` and ``b``).

    Alternates two rounds until nothing changes: every vertex hands its larger
    neighbours, then its smaller ones, to the smallest vertex it knows. Each
    round is one aggregation and one join, so a vertex with many neighbours is
    only ever reduced to its minimum; the number of rounds grows with the
    logarithm of the longest path. Returns ``vertex`` and ``component`` for
    every vertex that has an edge. Edges with a null end and loops are ignored.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = materialize(links, "components")
    state = None
    while True:
        # Larger neighbours of every vertex move to the smallest vertex among it and its neighbours.
        both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = larger.where("a <> b").distinct()
        # Smaller neighbours, and the vertex itself, move to the smallest of them.
        low = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).union(low)
        links = materialize(smaller.where("a <> b").distinct(), "components")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("vertex"), F.col("b").alias("component")).union(
                links.select(F.col("b").alias("vertex"), F.col("b").alias("component")).distinct()
            )
        state = now
