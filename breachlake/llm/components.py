"""Connected components of a graph given by its links, by contracting it round by round."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from breachlake.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; the component is one of its nodes.

    Each round moves every node to its first neighbour and drops the links that end up
    inside one node. Rounds take turns in what "first" means: the smallest id gathers
    whole stars at once, a hash shortens long chains by a constant share. Moves and the
    remaining links are written to the shared work folder every round, so a lost
    executor costs no earlier round. No links give no rows.
    """
    links = materialize(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    labels = links.select(F.col("a").alias("node"), F.col("a").alias("component")).limit(0)
    turn = 0
    while not links.isEmpty():

        def rank(node: str, turn: int = turn) -> Column:
            return F.xxhash64(node, F.lit(turn)) if turn % 2 else F.col(node)

        neighbours = links.union(links.select("b", "a")).toDF("node", "other")
        first = neighbours.groupBy("node").agg(F.min_by("other", rank("other")).alias("other"))
        moves = materialize(first.select("node", F.when(rank("other") < rank("node"), F.col("other")).otherwise(F.col("node")).alias("to")), "moves")
        ends = links.join(moves.toDF("a", "to_a"), "a").join(moves.toDF("b", "to_b"), "b").where("to_a <> to_b")
        links = materialize(ends.select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(), "links")
        if turn:
            labels = labels.join(moves.toDF("component", "to"), "component", "left").select("node", F.coalesce("to", "component").alias("component"))
        else:
            labels = moves.toDF("node", "component")
        turn += 1
    # Written once, so that the joins of all rounds are not repeated wherever the labels are used.
    return materialize(labels, "labels")
