"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.sources import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b), with one root for each component.

    In each round every node follows its neighbour of lowest rank, ranks being
    hashes, and edges are redrawn between the followed nodes until none is
    left.  A node with very many edges costs no more than others, as only a
    minimum is taken over them.  Every round is written to the shared
    checkpoint folder.
    """
    edges = materialize(edges.filter("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                        .distinct(), "edges")
    rounds: list[DataFrame] = []
    rank = F.struct(F.xxhash64("b").alias("h"), F.col("b").alias("node"))
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        follow = both.groupBy(F.col("a").alias("node")).agg(F.min(rank).alias("low")).select(
            "node", F.when(F.col("low") < F.struct(F.xxhash64("node"), F.col("node")), F.col("low.node"))
            .otherwise(F.col("node")).alias("root"))
        follow = materialize(follow, "followed")
        rounds.append(follow)
        one, two = follow.toDF("a", "to_a"), follow.toDF("b", "to_b")
        moved = edges.join(one, "a").join(two, "b").filter("to_a != to_b")
        edges = materialize(moved.select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
                            .distinct(), "edges")
    if not rounds:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = rounds.pop()
    while rounds:
        later = roots.toDF("root", "last")
        roots = rounds.pop().join(later, "root", "left").select("node", F.coalesce("last", "root").alias("root"))
    return roots
