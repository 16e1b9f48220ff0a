"""Removal of repeated passages against a count of every window."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from regulus.llm import substring_dedup
from regulus.llm.storage import stored
from regulus.llm.words import gram_hashes, read_words


def expected(rows, window):
    texts = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t in rows]
    count = Counter(tuple(w[i:i + window]) for w in texts for i in range(len(w) - window + 1))
    out = []
    for (i, _), words in zip(rows, texts):
        gone = set()
        for a in range(len(words) - window + 1):
            if count[tuple(words[a:a + window])] > 1:
                gone.update(range(a, a + window))
        out.append((str(i), " ".join(w for k, w in enumerate(words) if k not in gone), len(words), len(gone)))
    return sorted(out)


def shared_texts():
    """Made-up texts from few words, with passages put into many of them."""
    rng = random.Random(5)
    word = lambda: rng.choice("ab cd ef gh ij kl mn op".split()) + str(rng.randrange(30))
    passages = [[word() for _ in range(n)] for n in (9, 12, 14, 40)]
    texts = []
    for _ in range(80):
        words = [word() for _ in range(rng.randrange(60))]
        for p in rng.sample(passages, 2):
            at = rng.randrange(len(words) + 1)
            words[at:at] = p
        texts.append(rng.choice([" ", "\n", "  "]).join(words))
    return list(enumerate(texts + texts[:5] + ["x y " * 50, "z " * 30]))


def test_empty_table(spark):
    assert substring_dedup.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_frequent_phrase_in_different_surroundings(spark, monkeypatch):
    """Each text sends a phrase's windows once, and only those that may stand elsewhere are compared."""
    phrases = [[f"p{i}x{k}" for k in range(8)] for i in range(300)]
    hashes = [int(gram_hashes(read_words(pa.array([" ".join(p)])).hashes, 8)[0]) for p in phrases]
    phrase = phrases[hashes.index(min(hashes))]  # stands for most windows around it
    texts = [" ".join([*(f"a{i}x{k}" for k in range(40)), *phrase, *(f"b{i}x{k}" for k in range(40))]) for i in range(60)]
    rows = {}

    def counted(frame, purpose):
        kept = stored(frame, purpose)
        rows[purpose] = kept.count()
        return kept

    monkeypatch.setattr(substring_dedup, "CROWDED", 10)
    monkeypatch.setattr(substring_dedup, "stored", counted)
    result = substring_dedup.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {(r["n_words"], r["n_removed"]) for r in result.collect()} == {(88, 0)}
    assert rows["packed-windows"] == 60
    assert rows["windows"] == 0
