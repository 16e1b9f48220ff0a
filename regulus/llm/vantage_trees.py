"""Nearest vectors by cosine, with a vantage-point tree per shard.

All vectors are dealt to shards of bounded size.  In each shard a tree halves
the rows again and again by their distance to a vantage point, one of the rows.
For a query, its distances to the vantage points bound from below how near the
rows of each leaf can be (triangle inequality).  Leaves are searched from the
lowest bound on, until ``factor`` times the next bound exceeds the distance of
the k-th best row found.  A factor of one gives the exact answer; larger factors
skip more leaves and may miss rows.  Each query's best rows per shard are merged
at the end.

The distance is that of the vectors scaled to length one, which orders rows as
the cosine does.

Defined cases: vectors that are null, empty, zero or hold null or non-finite
components take no part; shorter vectors count as padded with zeros; a query is
never compared with rows of its own id; ties go to the smaller id, and repeated
rows are ranked each on their own.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regulus.llm.vectors import matrix, padded, usable

#: Rows and queries that meet in one task, and rows of a leaf.
ROWS_PER_SHARD = 1 << 13
QUERIES_PER_TASK = 1 << 12
LEAF = 128
#: How much later than the triangle inequality alone a leaf may be given up; see ``nearest``.
FACTOR = 5.0
#: More than the rounding error of a cosine or distance.
SLACK = 1e-9


@dataclass
class Tree:
    """Rows in the order of their leaves, where each leaf begins, and for each level the vantage points and both halves' distances to them."""

    rows: np.ndarray
    edges: np.ndarray
    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]


def distance(cosine: np.ndarray) -> np.ndarray:
    """Distance of two vectors of length one by their cosine."""
    return np.sqrt(np.maximum(0, 2 - 2 * cosine))


def build_tree(vectors: np.ndarray, leaf: int) -> Tree:
    """Halve ``vectors`` (of length one) until no part holds twice ``leaf`` rows."""
    order, edges, levels = np.arange(len(vectors)), np.array([0, len(vectors)]), []
    while len(vectors) >= 2 * leaf * (len(edges) - 1):
        points = vectors[order[edges[1:] - 1]]  # the farthest row from the point before
        part = np.repeat(np.arange(len(points)), np.diff(edges))
        far = distance(np.einsum("ij,ij->i", vectors[order], points[part]))
        by_distance = np.lexsort([far, part])
        order, far = order[by_distance], far[by_distance]
        edges = np.sort(np.append(edges, (edges[:-1] + edges[1:]) // 2))
        levels.append((points, np.minimum.reduceat(far, edges[:-1]), np.maximum.reduceat(far, edges[:-1])))
    return Tree(order, edges, levels)


def least_distances(tree: Tree, queries: np.ndarray) -> np.ndarray:
    """For every query and leaf, a distance that no row of the leaf can fall below."""
    least = np.zeros((len(queries), 1))
    for points, low, high in tree.levels:
        away = np.repeat(distance(queries @ points.T), 2, axis=1)
        least = np.maximum(np.repeat(least, 2, axis=1), np.maximum(low - away, away - high))
    return least


def search_tree(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, own: np.ndarray, k: int,
                factor: float) -> tuple[np.ndarray, np.ndarray, int]:
    """Ids and cosines of each query's ``k`` best rows (-2 where there are fewer), and how many pairs were compared."""
    tree = build_tree(vectors, LEAF)
    least = least_distances(tree, queries)
    turn = np.argsort(least, axis=1, kind="stable")
    best, best_ids = np.full((len(queries), k), -2.0), np.full((len(queries), k), np.iinfo(np.int64).max)
    lead, compared = np.arange(len(queries)), 0
    for step in range(turn.shape[1]):
        leaf = turn[lead, step]
        near = least[lead, leaf] * factor <= distance(best[lead, -1]) + SLACK
        lead, leaf = lead[near], leaf[near]
        if not len(lead):
            break
        for b in np.unique(leaf):
            asked, rows = lead[leaf == b], tree.rows[tree.edges[b]:tree.edges[b + 1]]
            compared += len(asked) * len(rows)
            rough = queries[asked] @ vectors[rows].T
            good = (rough >= best[asked, -1:] - SLACK) & (own[asked, None] != ids[None, rows])
            q, r = np.nonzero(good)
            rough[:] = -2
            rough[q, r] = np.einsum("ij,ij->i", queries[asked[q]], vectors[rows[r]])  # equal rows get equal cosines
            better = np.unique(q)
            asked = asked[better]
            cosines = np.concatenate([best[asked], rough[better]], axis=1)
            names = np.concatenate([best_ids[asked], np.broadcast_to(ids[rows], (len(asked), len(rows)))], axis=1)
            first = np.lexsort((names, -cosines), axis=-1)[:, :k]
            best[asked], best_ids[asked] = np.take_along_axis(cosines, first, 1), np.take_along_axis(names, first, 1)
    return best_ids, best, compared


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, *, factor: float = FACTOR, id_column: str = "vec_id",
            vector_column: str = "embedding") -> DataFrame:
    """Return query_id, rank (from 1), the id column and score (cosine) of the ``k`` nearest rows found for every query.

    ``is_query`` is a condition on the columns of ``vectors``.
    """
    if factor < 1:
        raise ValueError("a factor below one searches leaves that cannot hold a better row")
    vector = F.transform(F.col(vector_column), lambda x: x.cast("double"))
    rows = vectors.where(usable(F.col(vector_column)) & F.exists(vector_column, lambda x: x != 0) & F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("id"), F.coalesce(is_query, F.lit(False)).alias("asks"), vector.alias("vector"))
    n, asking, size = rows.agg(F.count("*"), F.count_if("asks"), F.max(F.size("vector"))).first()
    shards, chunks = -(-n // ROWS_PER_SHARD) or 1, -(-asking // QUERIES_PER_TASK) or 1
    rows = rows.select("id", "asks", padded(F.col("vector"), size or 1).alias("vector"))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    part = lambda count, seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(count)).cast("int")
    candidates = rows.select("id", "vector", part(shards, 3).alias("shard"), every(chunks).alias("chunk"))
    queries = rows.where("asks").select("id", "vector", every(shards).alias("shard"), part(chunks, 4).alias("chunk"))

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        names, found, cosines = np.empty(0, np.int64), np.empty((0, k), np.int64), np.empty((0, k))
        if len(left) and len(right):
            right = right.sort_by("id")  # the same tree when a lost task runs again
            names = np.asarray(left["id"])
            found, cosines, _ = search_tree(unit(matrix(right["vector"])), np.asarray(right["id"]), unit(matrix(left["vector"])), names, k, factor)
        there = cosines > -2
        return pa.table({"query_id": np.repeat(names, there.sum(1)), "id": found[there], "score": cosines[there]})

    found = (queries.groupBy("shard", "chunk").cogroup(candidates.groupBy("shard", "chunk"))
             .applyInArrow(meet, "query_id long, id long, score double"))
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_column), "score")
