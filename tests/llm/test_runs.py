"""Periodic runs against a plain search over all starts and periods."""

import random
import re

import numpy as np
import pytest

from regulus.llm import periodic_runs


def plain_runs(words, min_words=6, min_repeats=4):
    """Every maximal stretch by trying all periods, smallest first."""
    found = {}
    for q in range(1, len(words) // min_repeats + 1):
        start = 0
        for i in range(q, len(words) + 1):
            if i == len(words) or words[i] != words[i - q]:
                if i - start >= max(min_words, min_repeats * q):
                    found.setdefault((start, i), q)
                start = i - q + 1
    return sorted((a, b - a, q) for (a, b), q in found.items())


def collapsed(words, runs):
    drop = {i for a, n, q in runs for i in range(a + q, a + n)}
    return " ".join(w for i, w in enumerate(words) if i not in drop)


def check(spark, rows, frame, **options):
    got = periodic_runs.find_runs(frame, **options).collect()
    assert len(got) == len(rows)
    key = lambda r: (r[0] is None, r[0] or 0, *map(str, r[1:]))
    want = []
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words, **options)
        want.append((i, len(words), runs, collapsed(words, runs)))
    assert sorted(((r[0], r[1], [tuple(x) for x in r[2]], r[3]) for r in got), key=key) == sorted(want, key=key)


def repetitive(rng):
    """Made-up text: phrases that repeat, some of them with a change in the middle."""
    parts = []
    for _ in range(rng.randint(1, 6)):
        phrase = [rng.choice("abcd") for _ in range(rng.randint(1, 7))]
        parts += (phrase * rng.randint(1, 9))[rng.randint(0, 3):]
        if rng.random() < 0.3:
            parts[rng.randrange(len(parts)) if parts else 0:0] = ["x"]
    return " ".join(parts)


@pytest.mark.parametrize("min_words, min_repeats", [(2, 2), (10, 3)])
def test_other_limits(spark, min_words, min_repeats):
    rng = random.Random(min_words)
    rows = [(i, repetitive(rng)) for i in range(200)]
    check(spark, rows, spark.createDataFrame(rows, "doc_id long, text string"), min_words=min_words, min_repeats=min_repeats)


def test_pairs_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(periodic_runs, "PAIRS_AT_ONCE", 10)
    symbols = np.array([0, 1] * 40 + [2] * 30 + [3, 9, 0, 0, 0, 0, 0, 0, 10])
    start, end, period = periodic_runs.runs_in(symbols, np.array([0, 112]), np.array([111, 6]), 6, 4)
    assert [*zip(start, end, period)] == [(0, 80, 2), (80, 110, 1), (112, 118, 1)]


def test_very_long_text(spark):
    text = "na " * 300_000 + "end " + "so it goes on and " * 100_000
    row = periodic_runs.find_runs(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [tuple(r) for r in row["runs"]] == [(0, 300_000, 1), (300_001, 500_000, 5)]
    assert row["text"] == "na end so it goes on and"


def test_empty_table(spark):
    assert periodic_runs.find_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
