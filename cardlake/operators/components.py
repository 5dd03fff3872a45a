"""Groups of nodes that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.session import shared_root


def _with_nearest(links: DataFrame) -> DataFrame:
    """Adds ``to``, the smallest neighbour of ``node``. The minima are stored first, so
    that adaptive execution can split the join partition of a node with many links."""
    nearest = links.groupBy("node").agg(F.min("near").alias("to")).checkpoint()
    return links.join(nearest, "node")


def linked_groups(links: DataFrame) -> DataFrame:
    """Per node of ``links`` (a, b), the smallest node of its group: ``node, group_id``.

    Each pass hands the larger neighbours of a node to its smallest one, then the smaller
    neighbours, until every node hangs on the smallest of its group. Long chains halve
    from pass to pass, so passes grow with the logarithm of the longest one.
    """
    shared_root(links.sparkSession)
    ends = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near"))
    tree = ends.where(F.col("node") != F.col("near")).distinct().checkpoint()
    print_of = lambda df: df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "near"))).first()
    before, now = None, print_of(tree)
    while now != before:
        both = tree.union(tree.select(F.col("near").alias("node"), F.col("node").alias("near")))
        larger = _with_nearest(both).where(F.col("near") > F.col("node"))
        larger = larger.select(F.col("near").alias("node"), F.least("node", "to").alias("near")).distinct().checkpoint()
        smaller = _with_nearest(larger)
        moved = smaller.select("node", F.col("to").alias("near")).union(smaller.select("near", "to"))
        tree = moved.where(F.col("node") != F.col("near")).distinct().checkpoint()
        before, now = now, print_of(tree)
    roots = tree.select(F.col("near").alias("node"), F.col("near").alias("group_id")).distinct()
    return tree.select("node", F.col("near").alias("group_id")).union(roots)
