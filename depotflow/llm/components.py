"""Connected components of a graph given as links, for graphs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.llm.stored import stored, working_tables


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for each node of ``links`` (a, b); the component is its least node.

    A distributed union-find: in each round every node points to the neighbour (or itself)
    that comes first in an order drawn anew for the round, and the links between nodes are
    replaced by links between what they point to, until none are left.  The number of links
    falls by a constant factor a round, whatever the shape of the graph.  Following the
    pointers of all rounds gives each node its component."""
    with working_tables() as keep:
        links = keep(links.select("a", "b").where("a != b").distinct())
        rounds: list[DataFrame] = []
        while not links.isEmpty():
            both = links.union(links.select("b", "a")).union(links.select("a", "a"))
            both = both.union(links.select("b", "b")).toDF("node", "near")
            first = F.min(F.struct(F.xxhash64(F.lit(len(rounds)), "near").alias("order"), "near"))
            pointers = keep(both.groupBy("node").agg(first["near"].alias("to")))
            rounds.append(pointers)
            of_a, of_b = pointers.toDF("a", "to_a"), pointers.toDF("b", "to_b")
            moved = links.join(of_a, "a").join(of_b, "b").where("to_a != to_b")
            links = keep(moved.select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct())
        if not rounds:
            return stored(links.toDF("node", "component"))
        roots = rounds.pop()
        while rounds:
            later = roots.toDF("to", "root")
            roots = rounds.pop().join(later, "to", "left").select("node", F.coalesce("root", "to").alias("to"))
        roots = keep(roots)
        least = roots.groupBy("to").agg(F.min("node").alias("component"))
        return stored(roots.join(least, "to").select("node", "component"))


def joined_components(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` (node, component), a result of ``connected_components``, after more ``links`` (a, b) are
    added.  Only links between components are searched, so the work done for the groups is not repeated."""
    links = links.select("a", "b")
    for side in ("a", "b"):
        named = links.join(groups.toDF(side, "component"), side, "left")
        links = named.withColumn(side, F.coalesce("component", side)).drop("component")
    tops = connected_components(links).toDF("component", "top")
    moved = groups.join(tops, "component", "left").select("node", F.coalesce("top", "component").alias("component"))
    alone = tops.join(groups.select(F.col("node").alias("component")), "component", "left_anti")
    return moved.union(alone.toDF("node", "component"))
