"""Vector links and search against brute force."""

import numpy as np
import pytest

from regulus.llm import vantage_trees, vector_dedup, vector_search

NAN, INF = float("nan"), float("inf")
SCHEMA = "vec_id long, embedding array<float>, id string, vector int"


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(3)
    base = rng.standard_normal((120, 24))
    near = base[rng.integers(0, 120, 200)] + rng.standard_normal((200, 24)) * rng.choice([0.05, 0.2, 0.3], (200, 1))
    all_rows = [*base, *near, *np.repeat(base[:1], 40, 0), base[3] * 7]
    rows = [(int(i), [float(np.float32(x)) for x in v]) for i, v in zip(rng.permutation(len(all_rows)), all_rows)]
    odd = [None, [], [0.0] * 24, [None] + [1.0] * 23, [NAN] * 24, [INF] + [0.0] * 23, [1.0], [2.0, 0.0], [-0.0] * 24]
    return rows + [(1000 + i, v) for i, v in enumerate(odd)] + [rows[5]]


def numbers(v):
    if not v or any(x is None or not np.isfinite(x) for x in v):
        return None
    return np.array(v + [0.0] * (24 - len(v)))


def test_links_equal_brute_force(spark, rows, monkeypatch):
    monkeypatch.setattr(vector_dedup, "ROWS_PER_PART", 50)
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows] + [(None, [1.0] * 24, "x", 1)], SCHEMA)
    got = sorted((r["vec_id"], r["n_links"], r["component_id"]) for r in vector_dedup.link_vectors(frame).collect() if r["vec_id"] is not None)
    vectors = [numbers(v) for _, v in rows]
    unit = np.array([v / np.linalg.norm(v) if v is not None and v.any() else np.zeros(24) for v in vectors])
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    low = np.array([i for i, _ in rows])
    for _ in rows:
        low = np.minimum(low, np.where(linked, low[None, :], 1 << 40).min(1))
    assert got == sorted((i, int(n), int(c)) for (i, _), n, c in zip(rows, linked.sum(1), low))


def test_tasks_are_not_listed_on_the_driver(spark, rows, monkeypatch):
    monkeypatch.setattr(vector_dedup, "ROWS_PER_PART", 50)
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    sent = []
    create = type(spark).createDataFrame
    monkeypatch.setattr(type(spark), "createDataFrame", lambda self, data, *a, **k: sent.append(len(data)) or create(self, data, *a, **k))
    assert vector_dedup.link_vectors(frame).count() == len(rows)
    assert not sent


def test_blocks_miss_no_link_near_the_limit(monkeypatch):
    monkeypatch.setattr(vector_dedup, "CHECKED_AT_ONCE", 100)
    rng = np.random.default_rng(5)
    base = vector_dedup.unit_rows(rng.standard_normal((300, 64)))
    aside = rng.standard_normal((300, 64))
    aside = vector_dedup.unit_rows(aside - (aside * base).sum(1, keepdims=True) * base)
    cosine = rng.uniform(0.9499, 0.9501, (300, 1))
    unit = vector_dedup.unit_rows(np.vstack([base, cosine * base + np.sqrt(1 - cosine ** 2) * aside]))
    node, copies = np.arange(600), rng.integers(1, 4, 600)
    linked = np.array([[float((a * b).sum()) >= 0.95 for b in unit] for a in unit]) & ~np.eye(600, dtype=bool)
    assert 250 < linked.sum() < 350
    links, _ = vector_dedup.join_parts(node, copies, unit, node, node, 0.95)
    assert links.tolist() == (linked @ copies).tolist()


@pytest.mark.parametrize("factor", [1.0, 1e6])
def test_search_equals_brute_force(spark, rows, factor, monkeypatch):
    for name, size in (("CANDIDATES_PER_TASK", 100), ("QUERIES_PER_TASK", 7), ("BLOCK", 16)):
        monkeypatch.setattr(vector_search, name, size)
    scaled = [(i, v and [x and float(np.float32(x * factor)) for x in v]) for i, v in rows]
    frame = spark.createDataFrame([(*r, "x", 1) for r in scaled], SCHEMA)
    got = sorted(tuple(r) for r in vector_search.search(frame, frame.vec_id % 20 == 0, 12).collect())
    whole = [(i, [int(np.floor(64 * x)) for x in numbers(v)]) for i, v in scaled if numbers(v) is not None]
    want = []
    for q, v in whole:
        if q % 20 == 0:
            scores = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in whole if i != q)[:12]
            want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores)]
    assert got == sorted(want)


def test_blocks_are_pruned_exactly(monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK", 8)
    rng = np.random.default_rng(1)
    rows = np.floor(rng.standard_normal((300, 6)) * rng.choice([1, 30], (300, 1)))
    ids = np.arange(300) * 3
    query, row, score = vector_search.best_rows(rows[:40], ids[:40], rows, ids, 5)
    for q in range(40):
        want = sorted((-int(rows[q] @ rows[j]), j) for j in range(300) if j != q)[:5]
        assert sorted((-int(s), int(j)) for s, j in zip(score[query == q], row[query == q])) == want


def test_empty_tables(spark):
    frame = spark.createDataFrame([], SCHEMA)
    assert vector_dedup.link_vectors(frame).count() == 0
    assert vector_search.search(frame, frame.vec_id == 0).count() == 0


def plain_nearest(rows, k):
    whole = [(i, v / np.linalg.norm(v)) for i, x in rows if (v := numbers(x)) is not None and v.any()]
    found = []
    for q, v in whole:
        if q % 10 == 0:
            near = sorted((-round(float(v @ w), 9), i) for i, w in whole if i != q)[:k]
            found += [(q, n + 1, i, -s) for n, (s, i) in enumerate(near)]
    return sorted(found)


def test_trees_find_the_nearest_rows(spark, rows, monkeypatch):
    for name, size in (("ROWS_PER_SHARD", 100), ("QUERIES_PER_TASK", 7), ("LEAF", 8)):
        monkeypatch.setattr(vantage_trees, name, size)
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    got = vantage_trees.nearest(frame, frame.vec_id % 10 == 0, 12, factor=1.0).collect()
    assert sorted((r[0], r[1], r[2], round(r[3], 9)) for r in got) == plain_nearest(rows, 12)


def test_larger_factors_compare_less_and_find_most():
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((60, 32))
    vectors = vantage_trees.unit(centres[rng.integers(0, 60, 6000)] + 0.3 * rng.standard_normal((6000, 32)))
    ids = np.arange(6000)
    exact, _, all_pairs = vantage_trees.search_tree(vectors, ids, vectors[::50], ids[::50], 5, 1.0)
    found, _, pairs = vantage_trees.search_tree(vectors, ids, vectors[::50], ids[::50], 5, vantage_trees.FACTOR)
    recall = np.mean([len(set(a) & set(b)) / 5 for a, b in zip(exact, found)])
    assert recall >= 0.95 and pairs < all_pairs / 3


def test_no_vectors_to_search(spark):
    frame = spark.createDataFrame([(1, None, "x", 1), (2, [0.0], "x", 1)], SCHEMA)
    assert vantage_trees.nearest(frame, frame.vec_id > 0).count() == 0
