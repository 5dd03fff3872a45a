"""Exact nearest vectors by inner product, in tiles.

Vectors are rounded to integers and packed into tiles of bounded size, one row
per tile. Each query tile meets each candidate tile once: a task multiplies the
two matrices and keeps the best candidates of every query in that tile. The
short lists are then merged in a tree, a few tiles at a time, so neither a task
nor the driver ever holds all scores of a query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlake.llm.tables import keep, read_table

TILE_ROWS = 8192
QUERY_TILE_ROWS = 1024
MERGED_LISTS = 16
ROWS_AT_ONCE = 128
# Larger components count as this; their products are far beyond 64 bits.
LARGEST = 2.0**1000


def integer_vectors(vectors: DataFrame, id_column: str, vector_column: str, scale: int) -> DataFrame:
    """``vec_id`` and ``v``, the components as floor(scale * x), held as doubles.

    Rows without an id or a vector, and vectors that are empty or hold NULL, NaN or
    infinite components, are left out.
    """
    sound = F.forall(F.col(vector_column), lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c.cast("double")) < float("inf")))

    def whole(c: Column) -> Column:
        scaled = F.greatest(F.least(c.cast("double") * scale, F.lit(LARGEST)), F.lit(-LARGEST))
        # Doubles from 2**52 on are whole numbers, and may be too large for a long.
        return F.when(F.abs(scaled) < 2.0**52, F.floor(scaled).cast("double")).otherwise(scaled)

    return (
        vectors.where(F.col(id_column).isNotNull() & (F.size(F.coalesce(vector_column, F.array())) > 0))
        .where(F.coalesce(sound, F.lit(False)))
        .select(F.col(id_column).cast("long").alias("vec_id"), F.transform(F.col(vector_column), whole).alias("v"))
    )


def pack_tiles(vectors: DataFrame, tile_rows: int) -> DataFrame:
    """One row per tile: ``dim``, ``tile``, ids and matrix as bytes, ids ascending.

    A tile's rows have one dimension. Of rows with one id the smallest vector stays.
    The matrix has single precision where that holds its numbers exactly.
    """
    count = max(1, vectors.count())
    tiles = math.ceil(count / tile_rows)

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.assign(v=rows["v"].map(tuple)).sort_values(["vec_id", "v"]).drop_duplicates("vec_id")
        matrix = np.array(rows["v"].tolist(), dtype=np.float64)
        if np.abs(matrix).max() < 2**24:
            matrix = matrix.astype(np.float32)
        return pd.DataFrame(
            {
                "dim": [matrix.shape[1]],
                "tile": [int(rows["tile"].iloc[0])],
                "ids": [rows["vec_id"].to_numpy(np.int64).tobytes()],
                "matrix": [matrix.tobytes()],
            }
        )

    cut = vectors.withColumn("dim", F.size("v")).withColumn("tile", F.pmod(F.xxhash64("vec_id"), F.lit(tiles)))
    return cut.groupBy("dim", "tile").applyInPandas(pack, "dim int, tile long, ids binary, matrix binary")


def read_matrix(data: bytes, dim: int, rows: int) -> np.ndarray:
    return np.frombuffer(data, np.float32 if len(data) == 4 * dim * rows else np.float64).reshape(rows, dim)


def multiply(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers, in floating point where that is exact.

    The few pairs with larger numbers are multiplied as Python integers; a product
    beyond 64 bits counts as the nearest number that fits.
    """
    reach, highest = np.abs(queries).sum(axis=1, dtype=np.float64), np.abs(candidates).max(axis=1).astype(np.float64)
    bound = reach.max() * highest.max()
    if bound < 2**24:
        return (queries.astype(np.float32) @ candidates.astype(np.float32).T).astype(np.int64)
    queries, candidates = queries.astype(np.float64), candidates.astype(np.float64)
    if bound < 2**53:
        return (queries @ candidates.T).astype(np.int64)
    large = reach[:, None] * highest >= 2**53
    with np.errstate(all="ignore"):
        scores = np.where(large, 0, queries @ candidates.T).astype(np.int64)
    for i in np.flatnonzero(large.any(axis=1)):
        query = [int(x) for x in queries[i]]
        for j in np.flatnonzero(large[i]):
            score = sum(x * int(y) for x, y in zip(query, candidates[j].tolist(), strict=True))
            scores[i, j] = min(max(score, 1 - 2**63), 2**63 - 1)
    return scores


def best_of_tile(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, matrix: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` best candidates of each query; ties go to the smaller id. ``ids`` ascend."""
    parts = []
    for at in range(0, len(queries), ROWS_AT_ONCE):
        own = query_ids[at : at + ROWS_AT_ONCE]
        scores = multiply(queries[at : at + ROWS_AT_ONCE], matrix)
        lowest = np.iinfo(np.int64).min
        same = np.searchsorted(ids, own)
        mine = np.flatnonzero((same < len(ids)) & (ids[np.minimum(same, len(ids) - 1)] == own))
        scores[mine, same[mine]] = lowest
        least = np.partition(scores, -k, axis=1)[:, [-k]] if k < len(ids) else np.full((len(own), 1), lowest)
        row, column = np.nonzero((scores >= least) & (scores > lowest))
        score = scores[row, column]
        order = np.lexsort((column, -score, row))
        row, column, score = row[order], column[order], score[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        first = place < k
        parts.append(pd.DataFrame({"query_id": own[row[first]], "vec_id": ids[column[first]], "score": score[first]}))
    return pd.concat(parts)


def top_k(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    scale: int = 64,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """For each row where ``is_query`` (on ``vec_id``) holds, the ``k`` other rows
    with the highest integer inner product: ``query_id, rank, vec_id, score``.

    Only vectors of one dimension are compared. A query's own id is no candidate,
    repeated or not. Unsound vectors take no part (see ``integer_vectors``).
    """
    sound = keep(integer_vectors(vectors, id_column, vector_column, scale), "top-k-vectors")
    shards = keep(pack_tiles(sound, tile_rows), "top-k-shards")
    queries = pack_tiles(sound.where(is_query), QUERY_TILE_ROWS)
    n_shards = shards.count()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                q_ids, ids = (np.frombuffer(r[x], np.int64) for x in ("q_ids", "ids"))
                q, c = read_matrix(r["q_matrix"], r["dim"], len(q_ids)), read_matrix(r["matrix"], r["dim"], len(ids))
                best = best_of_tile(q_ids, q, ids, c, k)
                yield pa.RecordBatch.from_pandas(best.assign(part=r["part"]), preserve_index=False)

    # Each pair of a query tile and a shard is one row, so pairs spread over tasks.
    names = shards.select("dim", "tile", F.row_number().over(Window.partitionBy("dim").orderBy("tile")).cast("long").alias("part"))
    pairs = (
        queries.select("dim", F.col("tile").alias("q_tile"), F.col("ids").alias("q_ids"), F.col("matrix").alias("q_matrix"))
        .join(names, "dim")
        .join(shards, ["dim", "tile"])
        .repartition(max(1, n_shards), "q_tile", "tile")
    )
    lists = pairs.select("dim", "q_ids", "q_matrix", "ids", "matrix", "part").mapInArrow(
        search, "query_id long, vec_id long, score long, part long"
    )
    best_first = [F.desc("score"), F.asc("vec_id")]
    while n_shards > MERGED_LISTS:
        lists = lists.withColumn("part", F.floor(F.col("part") / MERGED_LISTS))
        best = Window.partitionBy("query_id", "part").orderBy(*best_first)
        lists = lists.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).drop("rank")
        n_shards = math.ceil(n_shards / MERGED_LISTS)
    ranked = lists.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*best_first)))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def top_k_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return top_k(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
