"""Exact top-k search by inner product, block at a time.

Candidates lie in blocks of consecutive ids.  For each query the blocks are
ordered by the largest score that any of their members could have, summed term
by term from the block's extremes, and scored in that order until no later
block can reach the k-th best score so far.  Queries and candidates meet in
tasks of bounded size; each query's best rows per task are merged at the end.

Defined cases: vectors that are null, empty or hold null or non-finite
components take no part; shorter vectors count as padded with zeros; a query
is never compared with rows of its own id; ties go to the smaller id, and
repeated rows are ranked each on their own.  Scores beyond 64 bits are clipped.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regulus.llm.vectors import matrix, padded, usable

#: Candidates and queries that meet in one task.
CANDIDATES_PER_TASK = 1 << 14
QUERIES_PER_TASK = 1 << 12
BLOCK = 256
_PLACES = 1 << 20  # more than candidates in a task: the low part of a sort key


def best_rows(queries: np.ndarray, own: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query index, row index, score) of each query's ``k`` best rows; rows lie in the order of their ids."""
    large = max(1, np.abs(queries).max(initial=0)) * max(1, np.abs(rows).max(initial=0)) * rows.shape[1] >= 2**42
    if large:  # too large for 64-bit sort keys: whole numbers of any size
        queries, rows = (x.astype(np.int64).astype(object) for x in (queries, rows))
    kind = object if large else np.int64
    starts = range(0, len(rows), BLOCK)
    high = np.stack([rows[a:a + BLOCK].max(0) for a in starts])
    low = np.stack([rows[a:a + BLOCK].min(0) for a in starts])
    zero = queries * 0
    bounds = np.maximum(queries, zero) @ high.T + np.minimum(queries, zero) @ low.T
    order = np.argsort(-bounds, axis=1, kind="stable")
    nothing = -(2**200 if large else 2**62)
    best = np.full((len(queries), k), nothing, kind)  # score * _PLACES + rank among equal scores
    lead = np.arange(len(queries))
    for step in range(len(starts)):
        block = order[lead, step]
        reach = (bounds[lead, block].astype(kind) + 1) * _PLACES > best[lead].min(axis=1)
        lead, block = lead[reach], block[reach]
        if not len(lead):
            break
        for b in np.unique(block):
            mine, at = lead[block == b], starts[b]
            scores = (queries[mine] @ rows[at:at + BLOCK].T).astype(kind)
            keys = scores * _PLACES + (_PLACES - 1 - np.arange(at, at + scores.shape[1]))
            keys[own[mine][:, None] == ids[None, at:at + BLOCK]] = nothing
            both = np.concatenate([best[mine], keys], axis=1)
            best[mine] = np.sort(both, axis=1)[:, -k:] if large else np.partition(both, both.shape[1] - k, axis=1)[:, -k:]
    found = best != nothing
    keys = best[found]
    return np.nonzero(found)[0], (_PLACES - 1 - keys % _PLACES).astype(np.int64), keys // _PLACES


def search(vectors: DataFrame, is_query: Column, k: int = 20, *, scale: float = 64.0, id_column: str = "vec_id",
           vector_column: str = "embedding") -> DataFrame:
    """Return query_id, rank (from 1), the id column and score of the ``k`` best rows of every query.

    Components are compared as ``floor(scale * x)``.  ``is_query`` is a
    condition on the columns of ``vectors``.
    """
    scaled = F.transform(F.col(vector_column), lambda x: F.floor(x.cast("double") * scale).cast("double"))
    rows = vectors.where(usable(F.col(vector_column)) & F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("id"), F.coalesce(is_query, F.lit(False)).alias("asks"), scaled.alias("vector"))
    n, asking, size = rows.agg(F.count("*"), F.count_if("asks"), F.max(F.size("vector"))).first()
    shards, chunks = -(-n // CANDIDATES_PER_TASK) or 1, -(-asking // QUERIES_PER_TASK) or 1
    rows = rows.select("id", "asks", padded(F.col("vector"), size or 1).alias("vector"))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    part = lambda count, seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(count)).cast("int")
    candidates = rows.select("id", "vector", part(shards, 1).alias("shard"), every(chunks).alias("chunk"))
    queries = rows.where("asks").select("id", "vector", every(shards).alias("shard"), part(chunks, 2).alias("chunk"))

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        left = left.sort_by("id")
        asked, ids = np.asarray(left["id"]), np.asarray(right["id"])
        if not len(asked) or not len(ids):
            return pa.table({"query_id": pa.array([], pa.int64()), "id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})
        right = right.sort_by("id")
        ids = np.asarray(right["id"])
        parts = [best_rows(matrix(left["vector"]), asked, matrix(right["vector"])[a:a + _PLACES], ids[a:a + _PLACES], k)
                 for a in range(0, len(ids), _PLACES)]
        query, row = np.concatenate([p[0] for p in parts]), np.concatenate([p[1] + i * _PLACES for i, p in enumerate(parts)])
        score = np.clip(np.concatenate([p[2] for p in parts]), -2**63, 2**63 - 1).astype(np.int64)
        return pa.table({"query_id": asked[query], "id": ids[row], "score": score})

    found = (queries.groupBy("shard", "chunk").cogroup(candidates.groupBy("shard", "chunk"))
             .applyInArrow(meet, "query_id long, id long, score long"))
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_column), "score")
