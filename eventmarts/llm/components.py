"""Connected components of a large graph, by joins and aggregates alone."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmarts.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of every node in ``links`` (``a``, ``b``).

    Each round points the neighbours of every node at the smallest of them, first the larger
    neighbours, then the smaller ones. Long chains halve from round to round, and a node with very
    many neighbours is only ever aggregated and joined, never gathered. Null ends and links of a
    node to itself are ignored.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    edges = stored(edges, "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        edges = _pointed_at_least(both, "v > u")
        edges = stored(_pointed_at_least(edges, "v <= u"), "links")
        state = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if state == before:
            break
        before = state
    members = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    heads = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return members.unionByName(heads)


def _pointed_at_least(edges: DataFrame, moved: str) -> DataFrame:
    """Links every neighbour ``v`` of ``u`` for which ``moved`` holds, and ``u``, to the smallest."""
    least = edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))
    pointed = edges.where(moved).join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v"))
    if moved == "v <= u":
        pointed = pointed.unionByName(least.select("u", F.col("least").alias("v")))
    return pointed.where("u <> v").distinct()
