"""Connected components of large graphs with DataFrame joins (alternating large-star / small-star).

Records that share a key are linked to the smallest record of that key (a
star), never to each other, so a key shared by a million records adds a
million edges rather than a trillion.  The components are then found with
the alternating large-star and small-star rounds of Kiveris et al.
("Connected Components in MapReduce and Beyond", SoCC 2014), which converge
in O(log^2 n) rounds.  Before that, every task joins what its own share of the
edges connects, which leaves few rounds, and none if one task can hold all
edges.  Each round is a few joins and aggregations, and its result is written to
the shared folder to cut the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored

#: Edges that one task joins by itself before the rounds begin.
EDGES = 500_000


def star_edges(memberships: DataFrame, node: str, key: str) -> DataFrame:
    """Edges (a, b), a > b, linking each node to the smallest node sharing its key."""
    m = memberships.where(F.col(key).isNotNull() & F.col(node).isNotNull()).select(node, key).distinct()
    centers = m.groupBy(key).agg(F.min(node).alias("__c"))
    return (
        m.join(centers, on=key)
        .where(F.col(node) != F.col("__c"))
        .select(F.col(node).alias("a"), F.col("__c").alias("b"))
    )


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )


def _canonical(edges: DataFrame) -> DataFrame:
    return edges.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    ).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    d = _both_ways(edges)
    mins = d.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return _canonical(d.join(mins, on="u").where(F.col("v") > F.col("u")).select(F.col("v").alias("a"), F.col("m").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    # edges are canonical: a > b, i.e. each row points from a node to a smaller neighbour.
    mins = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(mins, on="a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return _canonical(moved.unionByName(mins.select("a", F.col("m").alias("b"))))


def _contract(edges: DataFrame, parts: int) -> DataFrame:
    """Edges that join the same nodes, dealt over ``parts`` tasks, each of which links its nodes to the smallest they reach there."""
    schema = edges.schema

    def joined(batches):
        import numpy as np
        import pandas as pd

        rows = pd.concat(list(batches) or [pd.DataFrame({"a": [], "b": []})])
        nodes, ends = np.unique(np.concatenate([rows["a"].to_numpy(), rows["b"].to_numpy()]), return_inverse=True)
        a, b = ends[: len(rows)], ends[len(rows) :]
        least = np.arange(len(nodes))
        while (least[a] != least[b]).any():
            lower = np.minimum(least[a], least[b])
            np.minimum.at(least, least[a], lower)
            np.minimum.at(least, least[b], lower)
            while (least != least[least]).any():
                least = least[least]
        linked = np.flatnonzero(least < np.arange(len(nodes)))
        yield pd.DataFrame({"a": nodes[linked], "b": nodes[least[linked]]})

    return edges.repartition(parts).mapInPandas(joined, schema)


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every edge joins a node to its component's smallest node."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("a").alias("n"), F.lit(1).alias("up")), F.struct(F.col("b").alias("n"), F.lit(0).alias("up")))).alias("e"))
    nodes = ends.select("e.*").groupBy("n").agg(F.sum("up").alias("up"), F.min("up").alias("least"))
    # A node must have one edge to a smaller one, or none and only edges from larger ones.
    return nodes.where("up > 1 or (up = 1 and least = 0)").isEmpty()


def star_forest(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Edges (a, b) from every node to the smallest node of its component, which has no edge itself."""
    e = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), "edges")
    parts = e.count() // EDGES + 1
    e = stored(_contract(e, parts), "edges")
    for _ in range(max_rounds):
        if parts == 1 or _is_star_forest(e):
            return e
        e = stored(_small_star(stored(_large_star(e), "edges")), "edges")
    raise RuntimeError("connected components did not converge")


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "node") -> DataFrame:
    """(node, component) where component is the smallest node of the node's component.

    ``nodes`` has a column ``node``; ``edges`` has columns ``a`` and ``b``.
    Isolated nodes form components of their own.
    """
    labels = star_forest(edges).select(F.col("a").alias(node), F.col("b").alias("component"))
    return (
        nodes.select(node)
        .distinct()
        .join(labels, on=node, how="left")
        .select(node, F.coalesce("component", F.col(node)).alias("component"))
    )
