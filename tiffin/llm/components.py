"""Connected components of a graph that is kept in a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.llm.tables import Scratch, settled


def connected_components(edges: DataFrame) -> DataFrame:
    """A common ``component`` for all nodes that the edges (columns ``a`` and ``b``) connect, for every ``node``.

    In each round every node takes a label from its neighbours and itself: the one whose hash with
    the round's number is smallest, so chains shrink by a constant share as well. The edges become
    edges between labels until none is left. The labels of all rounds are then followed from the last
    and smallest round back to the first, with one join a plan.
    """
    with Scratch(edges.sparkSession, "components") as scratch:
        edges, rounds = edges.select("a", "b"), []
        while True:
            def ranked(node: str) -> Column:
                return F.struct(F.xxhash64(node, F.lit(len(rounds))).alias("rank"), F.col(node).alias("node"))

            ends = edges.select(F.inline(F.array(
                F.struct(ranked("a").alias("own"), ranked("b").alias("other")),
                F.struct(ranked("b").alias("own"), ranked("a").alias("other")))))
            labels = scratch.keep(ends.groupBy("own").agg(F.min("other").alias("other")).select(
                F.col("own.node").alias("node"), F.least("own", "other")["node"].alias("label")))
            rounds.append(labels)
            first, second = labels.toDF("a", "first"), labels.toDF("b", "second")
            edges = scratch.keep(
                edges.join(first, "a").join(second, "b").where("first != second")
                .select(F.least("first", "second").alias("a"), F.greatest("first", "second").alias("b")).distinct()
            )
            if edges.isEmpty():
                break
        found = rounds.pop().toDF("node", "component")
        while rounds:
            final = found.toDF("label", "component")
            found = scratch.keep(rounds.pop().join(final, "label", "left").select(
                "node", F.coalesce("component", "label").alias("component")))
        return settled(found)
