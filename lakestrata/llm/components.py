"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestrata.llm.staging import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component``: the smallest node reachable from each node of ``edges`` (longs ``a, b``).

    Alternates two steps until nothing changes: every node hands its larger neighbours, then its smaller
    ones, to the smallest node it knows. Each step keeps the components and shortens all paths, so the number
    of rounds grows with the logarithm of the graph's size; edges never multiply.
    """
    now = staged(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    print_of = F.struct(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    before, after = None, now.agg(print_of).first()[0]
    while before != after:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("k"), F.least("a", "m").alias("m"))
        large = both.join(least, both.a == least.k).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("k"), "m")
        joined = large.join(least, large.a == least.k)
        small = joined.select("b", "m").unionByName(joined.select(F.col("a").alias("b"), "m")).where("b <> m")
        now = staged(small.select(F.col("b").alias("a"), F.col("m").alias("b")).distinct(), "edges")
        before, after = after, now.agg(print_of).first()[0]
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
