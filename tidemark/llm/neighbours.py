"""Nearest neighbours by largest inner product, with multiprobe p-stable hashing.

Vectors get one more component that makes all of them equally long, which turns the largest inner product into the
smallest distance. Random projections, cut into steps, hash close vectors to the same or neighbouring buckets. A query
visits its own bucket in every table and then others in the order in which they are likely to hold a neighbour: by
how far the query lies from the borders between. Candidates of all tables are merged and ranked by the exact product.

The index is built in blocks of bounded size, and every query meets every block, so that no bucket, however many equal
vectors it holds, has to fit into one task.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TABLES, PROJECTIONS, STEP, PROBES = 20, 4, 1.0, 24
#: Vectors and queries in a block.
BLOCK, QUERY_BLOCK = 8192, 4096


def usable(vector: Column) -> Column:
    """Neither null nor zero, and without null or infinite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def candidates(vectors: np.ndarray, queries: np.ndarray, longest: float, seed: int = 11) -> np.ndarray:
    """For each query, which vectors lie in a visited bucket of any table."""
    norms = np.linalg.norm(vectors, axis=1)
    points = np.hstack([vectors, np.sqrt(np.maximum(0, longest**2 - norms**2))[:, None]]) / longest
    targets = np.hstack([queries / np.linalg.norm(queries, axis=1)[:, None], np.zeros((len(queries), 1))])
    moves = np.array(list(product((-1, 0, 1), repeat=PROJECTIONS)))
    place = 1000 ** np.arange(PROJECTIONS)
    random = np.random.default_rng(seed)
    found = np.zeros((len(queries), len(vectors)), bool)
    for _ in range(TABLES):
        lines, offset = random.standard_normal((points.shape[1], PROJECTIONS)), random.random(PROJECTIONS)
        buckets, bucket = np.unique(np.floor(points @ lines / STEP + offset).astype(np.int64) @ place, return_inverse=True)
        at = targets @ lines / STEP + offset
        inside = at - np.floor(at)
        # Squared distance to the border that each move crosses.
        cost = inside**2 @ (moves == -1).T + (1 - inside) ** 2 @ (moves == 1).T
        visited = moves[np.argsort(cost, axis=1, kind="stable")[:, :PROBES]]
        keys = (np.floor(at).astype(np.int64)[:, None, :] + visited) @ place
        slot = np.searchsorted(buckets, keys).clip(max=len(buckets) - 1)
        row, hit = np.nonzero(buckets[slot] == keys)
        visits = np.zeros((len(queries), len(buckets)), bool)
        visits[row, slot[row, hit]] = True
        found |= visits[:, bucket]
    return found


def nearest(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, longest: float, k: int) -> list[tuple]:
    """The best ``k`` candidates of each query within one block: query, vector, score."""
    rows = []
    for at in range(0, len(queries), 256):
        some, some_ids = queries[at : at + 256], query_ids[at : at + 256]
        found = candidates(vectors, some, longest)
        # Where the buckets hold fewer than asked for, nothing is left out.
        found[np.count_nonzero(found, axis=1) <= k] = True
        scores = np.where(found, some @ vectors.T, -np.inf)
        scores[some_ids[:, None] == ids] = -np.inf
        for query_id, query, score in zip(some_ids.tolist(), some, scores):
            last = np.partition(score, -k)[-k] if len(score) > k else -np.inf
            near = np.flatnonzero((score > -np.inf) & (score >= last - 1e-9 * longest * np.linalg.norm(query)))
            # Summed one way for every vector, so that equal vectors tie exactly.
            exact = (vectors[near] * query).sum(axis=1)
            best = np.lexsort((ids[near], -exact))[:k]
            rows += [(query_id, i, s) for i, s in zip(ids[near][best].tolist(), exact[best].tolist())]
    return rows


def nearest_neighbours(
    queries: DataFrame, vectors: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` nearest vectors found for each query: ``query_id``, ``rank`` (from 1), ``id_col``, ``score``.

    Nearest first, ties to the smaller id; a query never finds its own id. Vectors that are not :func:`usable` take no
    part. All vectors have one length. With fewer than ``k`` others, all of them come back. Rows of one id count once.
    """
    vectors, queries = (
        df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
        .filter(usable(F.col("v")) & F.col("id").isNotNull())
        .dropDuplicates(["id"])
        for df in (vectors, queries)
    )
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))
    n, longest = vectors.agg(F.count("*"), F.max(norm)).first()
    blocks, query_blocks = max(1, -(-n // BLOCK)), max(1, -(-queries.count() // QUERY_BLOCK))

    def part(count: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(count))

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))

    def matrix(table: pa.Table) -> np.ndarray:
        return table["v"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)

    def search(index: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if len(index) and len(asked):
            found = nearest(index["id"].to_numpy(), matrix(index), asked["id"].to_numpy(), matrix(asked), longest, k)
        columns = zip(*found) if found else [[]] * 3
        types = {"query_id": pa.int64(), "id": pa.int64(), "score": pa.float64()}
        return pa.table({name: pa.array(c, t) for c, (name, t) in zip(columns, types.items())})

    index = vectors.select("id", "v", part(blocks).alias("block"), every(query_blocks).alias("query_block"))
    asked = queries.select("id", "v", part(query_blocks).alias("query_block"), every(blocks).alias("block"))
    keys = ["block", "query_block"]
    found = index.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(search, "query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
