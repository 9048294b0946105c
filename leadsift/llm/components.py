"""Connected components of a graph given as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadsift.session import written


def components(edges: DataFrame) -> DataFrame:
    """Label (node, component) of every node of the edges (a, b): the least node it is connected to.

    Alternates two steps until nothing changes: each node links its larger neighbours, then its
    smaller ones, to the least node around it. The number of rounds grows with the logarithm of
    the longest chain, and no group of neighbours is ever gathered.
    """
    edges = written(edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("least").alias("b"))
        after = written(small.filter("a != b").distinct(), "edges")
        if not after.exceptAll(edges).limit(1).count() and not edges.exceptAll(after).limit(1).count():
            break
        edges = after
    return after.select(F.col("a").alias("node"), F.col("b").alias("component")).union(after.select("b", "b").distinct())
