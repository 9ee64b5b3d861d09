"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railstats.session import materialize

EDGES_PER_TASK = 200_000


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; the component is its least node.

    Each step hangs every node's larger neighbours, then its smaller ones, below
    the least neighbour it knows.  That keeps all links, halves long chains and
    ends with one star for each component after a logarithmic number of steps.
    Minima are aggregated before they are shuffled, and joins on a node with very
    many neighbours can be split, so no component has to fit in one task.
    Edges with a null end and loops link nothing.  Repeated edges count once.
    """
    a, b = F.col("a"), F.col("b")
    stars = materialize(edges.where(a != b).select(
        F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct())
    seen = None
    while True:
        size = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if size == seen or not size[0]:
            return stars.select(a.alias("node"), b.alias("component")).union(
                stars.select(b, b).distinct())
        seen = size
        # few edges need few tasks, however many partitions the session asks for
        stars = stars.coalesce(1 + size[0] // EDGES_PER_TASK)
        both = stars.union(stars.select(b, a))
        least = both.groupBy(a.alias("node")).agg(F.min("b").alias("least"))
        least = least.select("node", F.least("node", "least").alias("least"))
        large = both.where(b > a).join(least, a == F.col("node")).select(b.alias("a"), F.col("least").alias("b")).where(a != b)
        low = large.groupBy(a.alias("node")).agg(F.min("b").alias("least"))
        small = large.join(low, a == F.col("node")).select(b.alias("a"), F.col("least").alias("b"))
        stars = materialize(small.where(a != b).union(
            low.select(F.col("node").alias("a"), F.col("least").alias("b"))).distinct())
