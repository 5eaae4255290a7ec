"""Connected components of a large graph by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseframe.session import work_root


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.union(edges.select("b", "a")).toDF("a", "b")
    # Written first, so that the join can split the rows of a node with very many links over tasks.
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low")).checkpoint()
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(least, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(least.select("a", F.col("low").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """node and component (its smallest reachable node) of every linked node.

    ``links`` has two BIGINT columns, one row per undirected link; repeats,
    both directions, self-links and links to null (ignored) are allowed. Each
    round's links are written to the checkpoint folder. A node with very many
    links is only ever aggregated or joined, never gathered.
    """
    work_root(links.sparkSession)
    first, second = (F.col(c) for c in links.columns)
    edges = links.where(first != second).select(
        F.greatest(first, second).alias("a"), F.least(first, second).alias("b")).distinct().checkpoint()
    before = None
    while True:
        # The links are stars around their smallest nodes once a round leaves them as they are.
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        edges = _small_star(_large_star(edges)).checkpoint()
    ends = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(ends)
