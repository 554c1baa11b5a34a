"""Iterative graph operators on DataFrames.

All run rounds of joins and aggregations whose number grows with the logarithm
of the longest chain or of the graph's size. Each round's state is
checkpointed to the session's shared checkpoint folder, so the plan does
not grow with the number of rounds and a lost executor recomputes one round
only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def follow_chains(nodes: DataFrame, id_col: str, next_col: str) -> DataFrame:
    """Follows each node's chain of ``next`` pointers to its end.

    Returns, per node: ``root_id``, the last existing node reached; ``hops``,
    the steps taken to reach it; and ``ended``: 'root' (next is NULL),
    'missing' (next names no node) or 'cycle' (next would revisit a node on
    the walk, itself included). Every round doubles how far a pointer reaches, so
    the rounds grow with the logarithm of the longest chain. What is still open
    after as many rounds as the number of nodes allows leads into a cycle, and
    is walked step by step.
    """
    links = nodes.select(F.col(id_col).alias("__id"), F.col(next_col).alias("__next")).distinct().checkpoint()
    known = links.select(F.col("__id").alias("__known")).distinct()
    ended = F.when(F.col("__next").isNull(), "root").when(F.col("__known").isNull(), "missing")
    state = links.join(known, F.col("__next") == F.col("__known"), "left").select(
        F.col("__id").alias("id"), F.when(ended.isNull(), F.col("__next")).otherwise(F.col("__id")).alias("at"),
        F.when(ended.isNull(), 1).otherwise(0).alias("hops"), ended.alias("ended")).checkpoint()
    for _ in range(max(links.count(), 1).bit_length() + 1):
        if state.where("ended IS NULL").isEmpty():
            break
        ahead = state.select(F.col("id").alias("at"), F.col("at").alias("far"), F.col("hops").alias("more"),
                             F.col("ended").alias("end"))
        open_ = state.where("ended IS NULL").join(ahead, "at").select(
            "id", F.col("far").alias("at"), (F.col("hops") + F.col("more")).alias("hops"), F.col("end").alias("ended"))
        state = state.where("ended IS NOT NULL").unionByName(open_).checkpoint()
    out = state.where("ended IS NOT NULL").select(F.col("id").alias(id_col), F.col("at").alias("root_id"),
                                                  F.col("hops").cast("int").alias("hops"), "ended")
    circling = state.where("ended IS NULL").select(F.col("id").alias("__id")).distinct()
    return out if circling.isEmpty() else out.unionByName(_walk_cycles(links.join(circling, "__id"), id_col))


def _walk_cycles(links: DataFrame, id_col: str) -> DataFrame:
    """Walks chains that lead into a cycle until they would revisit a node."""
    state = links.select(F.col("__id").alias("start"), F.col("__id").alias("cur"), F.col("__next").alias("nxt"),
                         F.lit(0).alias("hops"), F.array("__id").alias("path"))
    out = None
    while True:
        back = F.array_contains("path", F.col("nxt"))
        done = state.where(back).select(F.col("start").alias(id_col), F.col("cur").alias("root_id"), "hops",
                                        F.lit("cycle").alias("ended"))
        out = done if out is None else out.unionByName(done)
        state = state.where(~back).join(links, F.col("nxt") == F.col("__id")).select(
            "start", F.col("nxt").alias("cur"), F.col("__next").alias("nxt"), (F.col("hops") + 1).alias("hops"),
            F.concat("path", F.array("nxt")).alias("path")).checkpoint()
        if state.isEmpty():
            return out


def link_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Components of an undirected graph given by its links, each named by its smallest node.

    Returns ``node`` and ``component_id`` for every node that has a link to
    another node; links that are NULL on a side or join a node to itself name no
    neighbour and are ignored. Large-star and small-star steps alternate: each
    hangs a node's neighbours below the smallest of them, so long chains
    shrink by halves and the rounds grow with the logarithm of the graph's
    size. Minima are aggregated before they meet the links again, so a node
    with very many links is never gathered in one group.
    """
    a, b = F.col(left), F.col(right)
    edges = links.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct().checkpoint()
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (both.where(F.col("v") > F.col("u")).join(lowest, "u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(lowest, "u").select(F.explode(F.array(
            F.struct(F.col("v").alias("u"), F.col("m").alias("v")),
            F.struct("u", F.col("m").alias("v")))).alias("e")).select("e.*").where("u != v").distinct())
        edges = small.checkpoint()
        now = edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(u, v))"),
                        F.expr("bit_xor(xxhash64(v, u, 1))")).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component_id")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component_id")).distinct())


def connected_components(membership: DataFrame, node: str, group_cols: list[str]) -> DataFrame:
    """Components of nodes that share a group, labelled by their smallest node id.

    ``membership`` lists (node, group) pairs; two nodes are connected when
    they share a group. Every member is linked to its group's smallest node,
    which joins a group with as many links as it has members. Returns node,
    component_id and component_size.
    """
    m = membership.select(node, *group_cols).distinct().checkpoint()
    first = m.groupBy(*group_cols).agg(F.min(node).alias("__first"))
    links = m.join(first, group_cols).select(node, "__first")
    found = link_components(links, node, "__first").withColumnRenamed("node", node)
    labels = m.select(node).distinct().join(found, node, "left").select(
        node, F.coalesce("component_id", node).alias("component_id"))
    sizes = labels.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component_id").select(node, "component_id", "component_size")
