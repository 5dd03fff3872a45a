"""The amount bucket of a transaction."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper bounds (exclusive) of the first four buckets, and the five bucket labels.
AMOUNT_BUCKET_EDGES = (10, 50, 200, 1000)
AMOUNT_BUCKET_LABELS = ("micro", "small", "medium", "large", "whale")


def amount_bucket(
    c: str | Column,
    edges: Sequence[float] = AMOUNT_BUCKET_EDGES,
    labels: Sequence[str] = AMOUNT_BUCKET_LABELS,
) -> Column:
    """Label an amount by the first edge it is below; the last label otherwise.

    A NULL amount falls through to the last label, as a plain CASE does.
    """
    if len(labels) != len(edges) + 1:
        raise ValueError("need exactly one more label than edges")
    col = F.col(c) if isinstance(c, str) else c
    expr = None
    for edge, label in zip(edges, labels):
        cond = col < F.lit(edge)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))
