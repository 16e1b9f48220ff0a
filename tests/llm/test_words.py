"""Memory of the word hashes."""

import tracemalloc

import numpy as np
import pyarrow as pa

from regulus.llm import words


def test_memory_per_byte_of_text():
    text = "somewhat longer sentences containing several additional\n" * 40_000
    column = pa.array([text])
    words._powers.clear()
    words._powers["n"] = 0
    tracemalloc.start()
    read = words.read_words(column)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert len(read.hashes) == 240_000
    assert peak < 32 * len(text)
    assert sum(t.nbytes for t in (words._powers["up"], words._powers["down"])) < len(text) * 2


def test_hash_depends_on_the_word_alone():
    long = "x" * (words.HASHED_BYTES + 5)
    found = words.read_words(pa.array([f"{long} y z", "z", None, f"y {long}", "y " * words.HASHED_BYTES])).hashes
    assert found[[0, 1, 2]].tolist() == found[[5, 4, 3]].tolist()
    assert np.all(found[6:] == found[1])
    assert len(set(found.tolist())) == 3
