"""Connected components of a large graph, in a logarithmic number of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.llm.tables import keep


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for ``edges`` (a, b).

    In each round every node joins the neighbour that comes first in a random but
    fixed order, and the graph shrinks to the nodes that were joined. Only tables
    are passed on; nothing is collected.
    """
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    graph = keep(both.where(F.col("a") != F.col("b")).distinct(), "components-graph")
    labels = graph.select(F.col("a").alias("node"), F.col("a").alias("at")).distinct()
    place = lambda c: F.struct(F.xxhash64(c), F.col(c).alias("id"))
    while not graph.isEmpty():
        first = graph.groupBy("a").agg(F.min(place("b")).alias("near"))
        step = keep(first.select("a", F.least("near", place("a"))["id"].alias("to")), "components-step")
        moved = labels.join(step.withColumnRenamed("a", "at"), "at", "left")
        labels = keep(moved.select("node", F.coalesce("to", "at").alias("at")), "components-labels")
        ends = graph.join(step, "a").select(F.col("to").alias("x"), F.col("b").alias("a")).join(step, "a")
        ends = ends.select(F.col("x").alias("a"), F.col("to").alias("b")).where(F.col("a") != F.col("b"))
        graph = keep(ends.distinct(), "components-graph")
    smallest = labels.groupBy("at").agg(F.min("node").alias("component"))
    return labels.join(smallest, "at").select("node", "component")
