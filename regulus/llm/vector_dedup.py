"""Link embeddings of nearly the same direction, by a pigeonhole on subspaces.

Unit vectors with cosine c lie a squared distance of 2 - 2c apart.  After a
fixed rotation their coordinates are split into blocks of a few dimensions; as
the blocks' squared distances add up, some block holds at most its share of
the whole.  So each block is range-joined under its share alone, and every
candidate is checked in full.

Rows are dealt into parts of bounded size, and every two parts meet in one task,
which range-joins all blocks and checks the union of their candidates.  Slabs of
single blocks were tried as parts: the budgets are so wide beside the spread of
a block that they sent each row to many more tasks.  A task returns link counts
and one link per vector into each cluster it sees, never all pairs.

Defined cases: vectors that are null, empty, zero or hold null or non-finite
components, and rows without an id, link with nothing; shorter vectors count
as padded with zeros; equal vectors are joined once and count as linked.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regulus.llm.components import connected_components
from regulus.llm.storage import stored
from regulus.llm.vectors import matrix, padded, usable

BLOCK_DIMENSIONS = 8
#: Rows of a part; two parts meet in a task.
ROWS_PER_PART = 8192
#: Candidates that a task checks in full at a time.
CHECKED_AT_ONCE = 1 << 16
_SLACK = 1e-5  # rounding of single-precision distances


def rotation(size: int) -> np.ndarray:
    """A fixed random rotation, which spreads the differences of two vectors over all blocks."""
    return np.linalg.qr(np.random.default_rng(7).standard_normal((size, size)))[0]


def block_budgets(size: int, cosine: float) -> np.ndarray:
    """Squared distance that each block may take, in proportion to its dimensions."""
    widths = np.diff([*range(0, size, BLOCK_DIMENSIONS), size])
    return (2 - 2 * cosine) * widths / size + _SLACK


def smallest_reachable(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest index that each of ``n`` nodes reaches over the links a - b."""
    low = np.arange(n)
    while True:
        new = low.copy()
        np.minimum.at(new, a, low[b])
        np.minimum.at(new, b, low[a])
        new = new[new]
        if np.array_equal(new, low):
            return low
        low = new


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """The vectors at length one; scaled by their largest component first, so that no square overflows."""
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class BlockJoin:
    """Range joins of all blocks between unit vectors.

    A row's ``left`` and ``right`` forms of a block multiply to the squared
    distance of the two rows in that block.
    """

    def __init__(self, unit: np.ndarray, cosine: float):
        size = unit.shape[1]
        turned = unit @ rotation(size)
        self.budgets = block_budgets(size, cosine).astype(np.float32)
        self.left, self.right = [], []
        for a in range(0, size, BLOCK_DIMENSIONS):
            own = turned[:, a:a + BLOCK_DIMENSIONS]
            norm, one = (own ** 2).sum(1, keepdims=True), np.ones((len(own), 1))
            self.left.append(np.hstack([own, norm, one]).astype(np.float32))
            self.right.append(np.hstack([-2 * own, one, norm]).astype(np.float32))

    def candidates(self, i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of the rows ``i`` and ``j`` that fit the budget of at least one block."""
        near = np.zeros((len(i), len(j)), bool)
        for left, right, budget in zip(self.left, self.right, self.budgets):
            near |= left[i] @ right[j].T <= budget
        p, q = np.divmod(np.flatnonzero(near), max(len(j), 1))
        return i[p], j[q]


def join_parts(node: np.ndarray, copies: np.ndarray, unit: np.ndarray, left: np.ndarray, right: np.ndarray,
               cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of every row between the rows ``left`` and ``right``, and the smallest row each one reaches over them."""
    blocks, n = BlockJoin(unit, cosine), len(node)
    links, low = np.zeros(n), np.arange(n)
    same = left is right
    for at in range(0, len(left), 256):
        p, q = blocks.candidates(left[at:at + 256], right[at:] if same else right)
        if same:
            p, q = p[p < q], q[p < q]
        linked = np.concatenate([np.empty(0, bool), *((unit[p[c:c + CHECKED_AT_ONCE]] * unit[q[c:c + CHECKED_AT_ONCE]]).sum(1) >= cosine
                                                     for c in range(0, len(p), CHECKED_AT_ONCE))])
        p, q = p[linked], q[linked]
        if len(p):
            links += np.bincount(p, copies[q], n) + np.bincount(q, copies[p], n)
            low = smallest_reachable(n, np.concatenate([np.arange(n), p]), np.concatenate([low, q]))
    return links, low


def link_vectors(vectors: DataFrame, cosine: float = 0.95, *, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Return the id column, ``n_links`` (other vectors linked directly) and ``component_id`` (the smallest id reachable)."""
    vector = F.transform(F.col(vector_column), lambda x: x.cast("double") + F.lit(0.0))
    good = usable(F.col(vector_column)) & F.exists(vector_column, lambda x: x != 0) & F.col(id_column).isNotNull()
    rows = vectors.select(F.col(id_column).alias("id"), F.when(good, vector).alias("vector"))
    distinct = rows.where("vector is not null").groupBy("vector").agg(F.min("id").alias("node"), F.count("*").alias("copies"))
    distinct = stored(distinct, "vectors")
    size, count = distinct.agg(F.max(F.size("vector")), F.count("*")).first()
    parts = -(-count // ROWS_PER_PART) or 1

    part, other = F.pmod(F.xxhash64("node"), F.lit(parts)).cast("int"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    dealt = (distinct.select("node", "copies", padded(F.col("vector"), size or 1).alias("vector"), part.alias("part"), other.alias("other"))
             .withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other")))

    def compare(table: pa.Table) -> pa.Table:
        node, copies, part = (np.asarray(table[c]) for c in ("node", "copies", "part"))
        left = np.flatnonzero(part == table["low"][0].as_py())
        right = left if table["low"][0] == table["high"][0] else np.flatnonzero(part == table["high"][0].as_py())
        links, low = join_parts(node, copies, unit_rows(matrix(table["vector"])), left, right, cosine)
        some = np.flatnonzero(links)
        return pa.table({"a": node[some], "b": node[low[some]], "links": links[some].astype(np.int64)})

    links = stored(dealt.drop("other").groupBy("low", "high").applyInArrow(compare, "a long, b long, links long"), "vector-links")
    groups = connected_components(links.select("a", "b"))
    by_node = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    labelled = stored(distinct.join(by_node, "node", "left").join(groups, "node", "left").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component")), "labelled")
    return rows.join(labelled, "vector", "left").select(
        F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
