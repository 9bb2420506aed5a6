"""Exact top-k search by integer inner product, as tiled matrix products.

Candidates are dealt over blocks and queries over tiles by a hash of their id, so
equal vectors spread out. Each (block, tile) pair is one matrix product with a
partial selection of the k best per query; the short lists of a query are then
merged as a tree. Neither side is broadcast or gathered whole.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LONG = np.iinfo(np.int64)


def _usable(vector: Column) -> Column:
    """True for a vector without NULL, NaN or infinite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & (F.size(vector) > 0)


def _matrix(column: pa.ChunkedArray, scale: int) -> np.ndarray:
    column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(flat * scale).reshape(len(column), -1)


def _products(queries: np.ndarray, block: np.ndarray) -> np.ndarray:
    """Exact integer inner products; results beyond the range of a long are clipped."""
    bound = np.abs(queries).max() * np.abs(block).max() * queries.shape[1]
    if bound < 2 ** 53:
        return (queries @ block.T).astype(np.int64)
    exact = np.vectorize(int, otypes=[object])
    return np.clip(exact(queries) @ exact(block).T, LONG.min, LONG.max).astype(np.int64)


def best_of_tile(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, block: np.ndarray,
                 k: int, rows: int = 128) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best block rows of each query: (query ids, ids, scores), ties to smaller ids."""
    order = np.argsort(ids, kind="stable")
    ids, block = ids[order], block[order]
    found = []
    for at in range(0, len(queries), rows):
        own = query_ids[at:at + rows]
        scores = _products(queries[at:at + rows], block)
        other = ids[None, :] != own[:, None]
        for q, (row, allowed) in enumerate(zip(scores, other)):
            places = np.flatnonzero(allowed)
            if len(places) > k:
                kept = row[places]
                least = np.partition(kept, len(kept) - k)[len(kept) - k]
                above = places[kept > least]
                places = np.concatenate([above, places[kept == least][:k - len(above)]])
            found.append((np.full(len(places), own[q]), ids[places], row[places]))
    return tuple(np.concatenate(c) for c in zip(*found))


def exact_top_k(queries: DataFrame, candidates: DataFrame, k: int = 10, scale: int = 1024,
                id_column: str = "vec_id", vector_column: str = "embedding",
                block_rows: int = 16384, tile_rows: int = 2048) -> DataFrame:
    """Each query's k candidates of highest integer inner product.

    Components become ``floor(scale * x)``. Returns ``query_id, rank, vec_id, score``;
    ties go to the smaller id, and a query never finds rows of its own id. Vectors that
    are NULL, empty or hold NULL or non-finite components take no part, and only vectors
    of equal length are compared. Ids that are NULL take no part. Repeated candidate rows
    are each ranked; repeated queries are one, with the smallest of their vectors if these
    differ. An empty side gives an empty result; other columns are ignored.
    """
    def vectors(frame: DataFrame) -> DataFrame:
        kept = frame.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"))
        return kept.where(F.col("id").isNotNull() & _usable(F.col("vector")))

    width = F.size("vector")
    left = vectors(queries).groupBy("id").agg(F.min("vector").alias("vector")).withColumn("width", width)
    right = vectors(candidates).withColumn("width", width)
    tiles = max(1, math.ceil(left.count() / tile_rows))
    blocks = max(1, math.ceil(right.count() / block_rows))

    def dealt(frame: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        return frame.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")) \
            .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))

    schema = "query_id long, block int, vec_id long, score long"
    keys = ["width", "block", "tile"]

    def multiply(key, tile: pa.Table, block: pa.Table) -> pa.Table:
        if tile.num_rows and block.num_rows:
            q, v, s = best_of_tile(tile["id"].to_numpy(), _matrix(tile["vector"], scale),
                                   block["id"].to_numpy(), _matrix(block["vector"], scale), k)
        else:
            q = v = s = np.empty(0, np.int64)
        part = np.full(len(q), key[1].as_py(), np.int32)
        return pa.table({"query_id": q, "block": part, "vec_id": v, "score": s})

    best = dealt(left, "tile", tiles, "block", blocks).groupBy(*keys) \
        .cogroup(dealt(right, "block", blocks, "tile", tiles).groupBy(*keys)) \
        .applyInArrow(multiply, schema)
    entry = F.struct((-F.col("score")).alias("cost"), "vec_id")
    lists = best.groupBy("query_id", "block").agg(F.slice(F.array_sort(F.collect_list(entry)), 1, k).alias("top"))
    while blocks > 1:
        blocks = math.ceil(blocks / 64)
        lists = lists.groupBy("query_id", F.pmod("block", F.lit(blocks)).alias("block")) \
            .agg(F.slice(F.array_sort(F.flatten(F.collect_list("top"))), 1, k).alias("top"))
    return lists.select("query_id", F.posexplode("top").alias("at", "hit")).select(
        "query_id", (F.col("at") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.cost")).alias("score"))
