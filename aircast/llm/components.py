"""Connected components of a link table by contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """Label the nodes of ``links`` (a, b: long) with the least node reachable from each.

    In each round every node joins its least neighbour and the links are redrawn between the
    joined nodes, which at least halves the nodes that still have links. Returns node and
    component for every node in a link to another; no group is gathered in one place. What
    finds ``links`` runs once.
    """
    links = (links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
             .distinct().checkpoint())
    rounds = []
    while True:
        ends = links.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("other")),
                                              F.struct(F.col("b").alias("node"), F.col("a").alias("other")))).alias("e"))
        joined = (ends.select("e.*").groupBy("node").agg(F.min("other").alias("other"))
                  .select("node", F.least("node", "other").alias("component")).checkpoint())
        rounds.append(joined)
        left = links.join(joined.select(F.col("node").alias("a"), F.col("component").alias("x")), "a")
        right = left.join(joined.select(F.col("node").alias("b"), F.col("component").alias("y")), "b")
        links = (right.where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
                 .distinct().checkpoint())
        if links.isEmpty():
            break
    labels = rounds.pop()
    while rounds:
        later = labels.select(F.col("node").alias("component"), F.col("component").alias("last"))
        labels = (rounds.pop().join(later, "component", "left")
                  .select("node", F.coalesce("last", "component").alias("component")))
    return labels
