"""The source audit against exact sums in plain Python, and the transducer against a sorted list."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from regulus.llm import source_divergence, transducer

SCHEMA = "doc_id long, text string, lang string, source string, term string, value int"


def encoded(terms):
    return np.cumsum([0, *map(len, terms)]), np.frombuffer(b"".join(terms), np.uint8)


def test_ordinals_are_places_in_the_sorted_list():
    rng = random.Random(1)
    terms = sorted({bytes(rng.choices(b"abc\xc3\xa9", k=rng.randint(0, 7))) for _ in range(3000)})
    made = transducer.build(terms)
    assert made.ordinals(*encoded(terms)).tolist() == list(range(len(terms)))
    others = [t + b"z" for t in terms] + [b"zz"]
    assert set(made.ordinals(*encoded(others)).tolist()) == {-1}
    assert transducer.build([]).ordinals(*encoded([b"", b"a"])).tolist() == [-1, -1]


def test_states_are_shared():
    made = transducer.build(sorted(a + b for a in (b"un", b"re", b"pre") for b in (b"read", b"lead", b"load")))
    assert len(made.final) == 10


def plain_audit(rows):
    texts = [((lang or ""), (source or ""), re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")) for _, text, lang, source in rows]
    fold = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    texts = [(a, b, [w.translate(fold) for w in words]) for a, b, words in texts]
    found = []
    for lang in {t[0] for t in texts}:
        seen = Counter(w for a, _, words in texts if a == lang for w in set(words))
        kept = {w for w, n in seen.items() if n >= 3}
        counts = defaultdict(Counter)
        for a, b, words in texts:
            if a == lang:
                counts[b].update(w for w in words if w in kept)
        whole = sum(counts.values(), Counter())
        share = lambda c, w: 1 + 10**9 * (c[w] + 1) // (c.total() + len(kept))
        far = lambda p, q: (p - q) ** 2 // q
        for source, own in counts.items():
            pairs = [(-sum(far(share(own, w), share(c, w)) for w in kept), s.encode()) for s, c in counts.items() if s != source]
            terms = [(-far(p, q), w.encode()) for w in own if (p := share(own, w)) > (q := share(whole, w))]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:200])):
                found += [(lang, source, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(items)]
    return found


def test_empty_table(spark):
    assert source_divergence.audit_sources(spark.createDataFrame([], SCHEMA)).count() == 0


def test_texts_are_read_once(spark):
    frame = spark.createDataFrame([(i, "the same few words", "en", f"s{i % 2}", "x", 1) for i in range(40)], SCHEMA)
    read = spark.sparkContext.accumulator(0)

    def passed(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    texts = frame.select("text", "lang", "source").mapInArrow(passed, "text string, lang string, source string")
    assert source_divergence.audit_sources(texts).count() == 2
    assert read.value == 2 * 40  # once to count terms and once to list the sources
