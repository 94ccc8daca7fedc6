"""Nearest vectors by a block matrix join: coarse products in 8-bit steps, exact ones for what may still win."""

from __future__ import annotations

import heapq
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERIES, CANDIDATES = 2_048, 8_192
"""Vectors on either side of one block pair."""
SLICE = 2_048

_PAIRS = "query_id long, vec_id long, score double"


def usable(vector: Column) -> Column:
    """Not null, not all zero, and every component a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _coded(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Components in steps of a 127th of the largest: codes, step, error norm and norm of what they stand for."""
    step = np.abs(vectors).max(axis=1) / 127
    step[step == 0] = 1  # components too small to have a 127th
    codes = np.rint(vectors / step[:, None]).astype("i1")
    meant = codes * step[:, None]
    return codes, step, np.linalg.norm(vectors - meant, axis=1), np.linalg.norm(meant, axis=1)


def nearest(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> list[list[tuple]]:
    """The ``k`` best (score, -vec_id) of each query in one block, as heaps.

    A coded product is wrong by at most |q| |error of c| + |error of q| |coded c|.
    Candidates whose upper bound is below the k-th best lower bound are out; the
    others are multiplied in double precision.
    """
    # products of 8-bit codes are whole numbers, exact in single precision up to 2^24
    kind = "f4" if 127 * 127 * queries.shape[1] < 1 << 24 else "f8"
    q_codes, q_step, q_error, _ = _coded(queries)
    q_norm = np.linalg.norm(queries, axis=1)
    heaps: list[list[tuple]] = [[] for _ in query_ids]
    for at in range(0, len(ids), SLICE):
        own_ids, own = ids[at:at + SLICE], vectors[at:at + SLICE]
        codes, step, error, norm = _coded(own)
        products = (q_codes.astype(kind) @ codes.T.astype(kind)) * q_step[:, None] * step
        slack = (np.outer(q_norm, error) + np.outer(q_error, norm)) * (1 + 1e-9) + 1e-12 * np.outer(q_norm, norm)
        lower = products - slack
        itself = query_ids[:, None] == own_ids
        lower[itself] = -np.inf
        bar = (np.partition(lower, len(own_ids) - k, axis=1)[:, len(own_ids) - k] if len(own_ids) > k
               else np.full(len(query_ids), -np.inf))
        for i, heap in enumerate(heaps):
            least = max(bar[i], heap[0][0]) if len(heap) == k else bar[i]
            left = np.flatnonzero((products[i] + slack[i] >= least) & ~itself[i])
            scores = (own[left] * queries[i]).sum(axis=1)
            for j in np.lexsort((own_ids[left], -scores))[:k]:
                item = (float(scores[j]), -int(own_ids[left[j]]))
                if len(heap) < k:
                    heapq.heappush(heap, item)
                elif item > heap[0]:
                    heapq.heapreplace(heap, item)
                else:
                    break
    return heaps


def _block_join(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def matrix(table: pa.Table) -> np.ndarray:
        flat = table.column("vector").combine_chunks().flatten()
        return flat.to_numpy(zero_copy_only=False).astype("f8").reshape(table.num_rows, -1)

    def join(left: pa.Table, right: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if left.num_rows and right.num_rows:
            ids = left.column("id").to_numpy()
            heaps = nearest(ids, matrix(left), right.column("id").to_numpy(), matrix(right), k)
            found = [(int(q), -negative, score) for q, heap in zip(ids, heaps) for score, negative in heap]
        columns = zip(*found) if found else ((), (), ())
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))],
                        names=["query_id", "vec_id", "score"])
    return join


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` largest inner products of each query row.

    ``vectors`` has ``vec_id`` and ``embedding``. Every other row of the same
    dimension is a candidate; ties go to the smaller id. Null, zero and
    non-finite vectors take no part, nor do rows without an id. Rows that
    repeat an id are candidates of their own, but never of a query with that
    id. An empty table gives an empty result; other columns are ignored.
    """
    rows = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select(
        F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector"),
        F.size("embedding").alias("dimension"), is_query.alias("is_query"))
    total, asked = rows.agg(F.count("*"), F.count_if("is_query")).first()
    q_blocks, c_blocks = max(1, -(-asked // QUERIES)), max(1, -(-total // CANDIDATES))
    number = F.monotonically_increasing_id()
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    # each side is dealt into blocks and sent to every block of the other side
    asking = (rows.where("is_query").drop("is_query").withColumn("q_block", number % q_blocks)
              .withColumn("c_block", every(c_blocks)))
    offered = (rows.drop("is_query").withColumn("c_block", number % c_blocks)
               .withColumn("q_block", every(q_blocks)))
    keys = ["dimension", "q_block", "c_block"]
    found = asking.groupBy(*keys).cogroup(offered.groupBy(*keys)).applyInArrow(_block_join(k), _PAIRS)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
