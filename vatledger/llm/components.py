"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vatledger.session import materialize


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``: the smallest node reachable.

    Each round lets every node join its smallest neighbour and replaces the links by
    links between the joined nodes, so the graph shrinks until no link is left; the
    rounds' choices are then followed from the first to the last. Every second round
    compares scrambled node numbers instead of the numbers themselves: a long chain in
    ascending order then halves too. Only links are shuffled, with their minimum taken
    before the shuffle, so a node with very many links does not fill one task. Links of a
    node with itself and links with a null end are ignored.
    """
    links = links.where("a <> b").select("a", "b").distinct()
    rounds = []
    while True:
        links = materialize(links)
        if links.isEmpty():
            break
        rank = F.xxhash64(F.lit(len(rounds)), "b") if len(rounds) % 2 else F.col("b")
        ends = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        ends = ends.unionByName(links.select("a", F.col("a").alias("b"))).unionByName(
            links.select(F.col("b").alias("a"), "b"))
        chosen = materialize(ends.groupBy(F.col("a").alias("node")).agg(
            F.min(F.struct(rank.alias("rank"), "b")).alias("least")).select("node", F.col("least.b").alias("next")))
        rounds.append(chosen)
        links = (links.join(chosen.toDF("a", "x"), "a").join(chosen.toDF("b", "y"), "b")
                 .where("x <> y").select(F.col("x").alias("a"), F.col("y").alias("b")).distinct())
    if not rounds:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = rounds[0]
    for step in rounds[1:]:
        found = found.join(step.toDF("next", "later"), "next", "left").select(
            "node", F.coalesce("later", "next").alias("next"))
    found = materialize(found)
    smallest = found.groupBy("next").agg(F.min("node").alias("component"))
    return found.join(smallest, "next").select("node", "component")
