"""Words and word n-grams of whole texts, computed on Arrow buffers with numpy.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form
feed and carriage return.  Texts are processed a few megabytes at a time, so
memory follows the longest single text and never the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text worked on at once; a longer single text is worked on alone.
CHUNK_BYTES = 2 << 20
#: Bytes whose words are hashed at once; that takes several numbers of 8 bytes for each.
HASHED_BYTES = 1 << 16

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {"n": 0}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of the splitmix generator)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if _powers["n"] < n:
        size = max(n, HASHED_BYTES * 2)
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table, dtype=np.uint64)
        _powers["n"] = size
    return _powers["up"], _powers["down"]


def _word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each word; memory follows the longest word."""
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        begin = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, begin + HASHED_BYTES, side="right")))
        n, first, last = int(ends[to - 1] - begin), starts[at:to] - begin, ends[at:to] - begin
        up, down = _power_tables(n + 1)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum((data[begin:begin + n].astype(np.uint64) + np.uint64(1)) * up[:n], out=sums[1:])
        hashes[at:to] = mix((sums[last] - sums[first]) * down[first])
        at = to
    return hashes


def chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of a string column that hold about ``limit`` bytes each."""
    ends = np.cumsum(np.asarray(pc.binary_length(column).fill_null(0)), dtype=np.int64)
    at = 0
    while at < len(ends):
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + limit, side="right")))
        yield at, to
        at = to


@dataclass
class Words:
    """The words of a run of texts.

    ``first[i]:first[i + 1]`` are the words of text ``i``.  ``joined`` holds
    the bytes with one blank after each word; word ``j`` lies at
    ``begin[j]:end[j]`` there.
    """

    first: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    joined: bytes
    hashes: np.ndarray | None

    def slice(self, a: int, b: int) -> bytes:
        """Words ``a`` to ``b`` (exclusive), joined by one blank."""
        return self.joined[self.begin[a]:self.end[b - 1]] if b > a else b""


def read_words(column: pa.Array, *, hashes: bool = True, lower: bool = False, punctuation: bool = False) -> Words:
    """Split the texts of a string column; a null text has no words.

    ``lower`` turns A-Z into a-z first.  ``hashes`` adds a 64-bit hash of each
    word's bytes.  With ``punctuation``, runs of ASCII punctuation are words of
    their own; only the hashes are of use then.
    """
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]] if raw and offsets[-1] > offsets[0] else np.empty(0, np.uint8)
    offsets = offsets - offsets[0]
    n = len(data)
    if not n:
        none = np.empty(0, np.int64)
        return Words(np.zeros(len(offsets), np.int64), none, none, b"", np.empty(0, np.uint64) if hashes else None)
    if lower:
        data = data + ((data - np.uint8(65)) < 26).astype(np.uint8) * np.uint8(32)
    solid = (data != 32) & ((data - np.uint8(9)) >= 5)
    cut = np.zeros(n + 1, bool)  # where a new text begins
    cut[offsets] = True
    after = np.empty(n, bool)  # the byte before belongs to a word of the same text
    after[0] = False
    after[1:] = solid[:-1]
    after &= ~cut[:n]
    ahead = np.zeros(n, bool)
    ahead[:-1] = solid[1:] & ~cut[1:n]
    if punctuation:
        letter = (data >= 128) | ((data | 32) - np.uint8(97) < 26) | (data - np.uint8(48) < 10)
        same = letter[1:] == letter[:-1]
        after[1:] &= same
        ahead[:-1] &= same
    starts = np.flatnonzero(solid & ~after)
    ends = np.flatnonzero(solid & ~ahead) + 1
    keep = solid | after
    place = np.cumsum(keep, dtype=np.int64)
    joined = np.where(solid, data, np.uint8(32))[keep].tobytes()
    word_hashes = _word_hashes(data, starts, ends) if hashes else None
    return Words(np.searchsorted(starts, offsets), place[starts] - 1, place[ends - 1], joined, word_hashes)


def gram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive word hashes."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for j in range(size):
        total = (total ^ hashes[j:j + n]) * np.uint64(0xD6E8FEB86659FD93)
        total ^= total >> np.uint64(32)
    return mix(total)
