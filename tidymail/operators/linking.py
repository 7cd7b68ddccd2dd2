"""Connected components of records that share a value, such as a mailing line.

Components are found by alternating two steps until nothing changes.  In the
first, every node links its larger neighbours to its smallest neighbour; in
the second, every node links its smaller neighbours to the smallest of them.
What remains is a star around the smallest node of every component, after a
number of rounds that grows with the logarithm of the graph.

A shared value never expands into all pairs of its records: each is linked to
the smallest record with that value.  Smallest neighbours are combined within
each task before the shuffle, and are written before they are joined back, so
that adaptive execution can split the rows of a node or value that a third of
all records share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _smallest(pairs: DataFrame, key: str, other: str) -> DataFrame:
    return pairs.groupBy(key).agg(F.min(other).alias("least")).checkpoint()


def star_components(links: DataFrame, max_rounds: int = 1000) -> DataFrame:
    """Components of a graph given by its links ``a``, ``b`` (orderable, not null).

    Returns (node, component) for every linked node; ``component`` is the
    smallest node reachable.  A node linked only with itself is left out.
    ``max_rounds`` guards against a broken input and raises when reached, so a
    result is never partial.
    """
    def upward(pairs: DataFrame) -> DataFrame:
        return pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()

    links, state = upward(links).checkpoint(), None
    for _ in range(max_rounds):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = _smallest(both, "a", "b")
        links = upward(both.where("b > a").join(least, "a").select(
            F.col("b").alias("a"), F.least("a", "least").alias("b"))).checkpoint()
        least = _smallest(links, "a", "b")
        moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = upward(moved.unionByName(least.select("a", F.col("least").alias("b")))).checkpoint()
        before, state = state, links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == before:
            roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
    raise RuntimeError(f"components did not settle within {max_rounds} rounds")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``nodes`` has one column ``node`` (distinct ids, orderable); ``edges`` has
    ``node`` and ``value``, and nodes with a common value are linked.  Returns
    (node, component) for every node.
    """
    least = _smallest(edges, "value", "node")
    found = star_components(edges.join(least, "value").select(F.col("node").alias("a"), F.col("least").alias("b")))
    return nodes.select("node").join(found, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
