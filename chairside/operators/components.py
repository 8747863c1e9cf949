"""Connected components of a graph that no single task has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chairside.session import work_root


def _handed_on(edges: DataFrame) -> DataFrame:
    """One round over edges (a, b) with a > b. Every node hands its larger neighbours to the
    smallest node it knows, and then its smaller ones, itself included."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    larger = (both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
              .filter("a > b").distinct())
    least = larger.groupBy("a").agg(F.min("b").alias("least"))
    return (larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(least.select("a", F.col("least").alias("b"))).filter("a > b").distinct())


def _digest(edges: DataFrame) -> DataFrame:
    """One row that tells whether two sets of edges are the same."""
    return edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.col("a") % 1_000_003))


def component_roots(edges: DataFrame) -> DataFrame:
    """(node, root) of every node of ``edges`` (long a, long b) that is not the smallest of its
    component; the root is that smallest node.

    Rounds repeat until nothing changes, about as often as the longest path can be halved.
    Each is written to the checkpoint folder. Loops and repeated edges do no harm.
    """
    work_root(edges.sparkSession)
    now = (edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
           .filter("a > b").distinct().checkpoint())
    while True:
        before, now = now, _handed_on(now).checkpoint()
        if _digest(now).exceptAll(_digest(before)).isEmpty():
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
