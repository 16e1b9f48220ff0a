"""Find and collapse passages that repeat with a fixed period, by recompression.

Crawled text holds words and phrases that repeat over and over ("read more read
more read more ...").  A run is a stretch of words in which words ``period``
apart are equal, as long as it can be made, that holds the period at least
``min_repeats`` times.

The words of a few megabytes of text are compressed into a small grammar: in
turn, repeats of one symbol become one symbol (a block), and pairs of
neighbouring symbols become one.  Equal stretches get equal symbols up to their
ends, so two positions are compared by climbing and descending the grammar, in a
number of steps that grows with its height and not with the stretch.  Every run
of period p holds words ``x`` and ``x + p`` for some multiple ``x`` of
``(min_repeats - 1) * p``.  These pairs are few (a harmonic sum), and extending
them to both sides gives the runs exactly.

Defined cases: a null text has no words and no runs and collapses to the empty
string; a stretch that has several periods counts once, with the smallest; runs
never cross texts; rows are independent of each other, whatever their ids.
Memory follows the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regulus.llm.words import chunks, mix, read_words

#: Pairs of positions that are compared at once.
PAIRS_AT_ONCE = 1 << 20


@dataclass
class Step:
    """One level of the grammar: its symbols, and how the next level groups them."""

    symbols: np.ndarray
    starts: np.ndarray  # where each symbol of the next level begins, and the end
    owner: np.ndarray  # the next level's symbol that holds each symbol
    blocks: bool

    def begins(self, at: np.ndarray) -> np.ndarray:
        """Whether a symbol of the next level begins at these places."""
        return self.starts[self.owner[at]] == at

    def match(self, a: np.ndarray, b: np.ndarray, forward: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pass the next equal symbol, or the equal part of two blocks; returns whether there was one and the new places."""
        back = 0 if forward else 1
        same = self.symbols[a - back] == self.symbols[b - back]
        if not self.blocks:
            passed = same.astype(np.int64)
        elif forward:
            passed = same * np.minimum(self.starts[self.owner[a] + 1] - a, self.starts[self.owner[b] + 1] - b)
        else:
            passed = same * np.minimum(a - self.starts[self.owner[a - 1]], b - self.starts[self.owner[b - 1]])
        return same, a + passed * (1 - 2 * back), b + passed * (1 - 2 * back)


def compress(symbols: np.ndarray) -> list[Step]:
    """The grammar of a sequence, from its symbols up to a single one."""
    steps, fresh, blocks = [], int(symbols.max(initial=0)) + 1, True
    while len(symbols) > 1:
        if blocks:
            starts = np.flatnonzero(np.append(True, symbols[1:] != symbols[:-1]))
            size = np.diff(np.append(starts, len(symbols)))
            merged = np.flatnonzero(size > 1)
            second = size[merged]
        else:  # a fair coin for each symbol says whether it is the left or the right half of pairs
            left = (mix(symbols.astype(np.uint64) + np.uint64(len(steps) << 40)) & np.uint64(1)).astype(bool)
            first = np.flatnonzero(left[:-1] & ~left[1:])
            alone = np.ones(len(symbols), bool)
            alone[first + 1] = False
            starts = np.flatnonzero(alone)
            merged = np.searchsorted(starts, first)
            second = symbols[first + 1]
        if len(merged):
            above = symbols[starts]
            names, named = np.unique(above[merged] * (int(second.max()) + 1) + second, return_inverse=True)
            above[merged] = fresh + named
            fresh += len(names)
            owner = np.zeros(len(symbols), np.int64)
            owner[starts[1:]] = 1
            steps.append(Step(symbols, np.append(starts, len(symbols)), np.cumsum(owner), blocks))
            symbols = above
        elif not blocks:  # no pair this time: turn the coins
            steps.append(Step(symbols, np.arange(len(symbols) + 1), np.arange(len(symbols)), False))
        blocks = not blocks
    return steps


def common_length(steps: list[Step], a: np.ndarray, b: np.ndarray, forward: bool) -> np.ndarray:
    """How many symbols from places ``a`` and ``b`` on are equal, or before them if not ``forward``.

    Each text must end with a symbol that stands nowhere else.
    """
    at = [a, b, np.arange(len(a))]
    stopped = []
    for step in steps:  # climb while both places begin a symbol of the next level
        x, y, who = at
        ready = step.begins(x) & step.begins(y)
        rest = np.flatnonzero(~ready)
        same, x[rest], y[rest] = step.match(x[rest], y[rest], forward)
        ready[rest] = same & step.begins(x[rest]) & step.begins(y[rest])
        stopped.append([v[~ready] for v in (x, y, who)])
        at = [step.owner[x[ready]], step.owner[y[ready]], who[ready]]
    x, y, who = at
    for step, (u, v, w) in zip(reversed(steps), reversed(stopped)):  # descend to the first difference
        _, x, y = step.match(step.starts[x], step.starts[y], forward)
        x, y, who = np.concatenate([x, u]), np.concatenate([y, v]), np.concatenate([who, w])
    ends = np.empty(len(a), np.int64)
    ends[who] = x
    return ends


def _candidates(begin: np.ndarray, size: np.ndarray, min_repeats: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(place, period) of the pairs that every run must hold one of, some at a time."""
    text = np.repeat(np.arange(len(size)), size // min_repeats)
    period = np.arange(len(text)) - np.repeat(np.cumsum(size // min_repeats) - size // min_repeats, size // min_repeats) + 1
    stride = (min_repeats - 1) * period
    many = -((period - size[text]) // stride)
    done = np.cumsum(many)
    at = 0
    while at < len(text):
        to = max(at + 1, int(np.searchsorted(done, (done[at - 1] if at else 0) + PAIRS_AT_ONCE)))
        count = many[at:to]
        nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        yield np.repeat(begin[text[at:to]], count) + nth * np.repeat(stride[at:to], count), np.repeat(period[at:to], count)
        at = to


def runs_in(symbols: np.ndarray, begin: np.ndarray, size: np.ndarray, min_words: int, min_repeats: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, period) of all runs, ordered by start and period.

    Text ``i`` lies at ``begin[i]`` and is followed by a symbol of its own.
    """
    steps = compress(symbols)
    found = []
    for place, period in _candidates(begin, size, min_repeats):
        equal = symbols[place] == symbols[place + period]
        place, period = place[equal], period[equal]
        start = common_length(steps, place.copy(), place + period, False)
        end = common_length(steps, place.copy(), place + period, True) + period
        long = end - start >= np.maximum(min_words, min_repeats * period)
        found.append(np.stack([start[long], end[long], period[long]]))
    start, end, period = np.concatenate(found, axis=1) if found else np.empty((3, 0), np.int64)
    order = np.lexsort([period, end, start])
    start, end, period = start[order], end[order], period[order]
    new = np.append(True, (start[1:] != start[:-1]) | (end[1:] != end[:-1]))[:len(start)]
    start, end, period = start[new], end[new], period[new]
    order = np.lexsort([period, start])
    return start[order], end[order], period[order]


def _scan(texts: pa.Array, min_words: int, min_repeats: int) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Number of words, runs and collapsed text of every text."""
    words = read_words(texts, hashes=False)
    size = np.diff(words.first)
    total = int(size.sum())
    solid = np.frombuffer(words.joined, np.uint8)
    offsets = np.append(0, np.cumsum(words.end - words.begin))
    plain = pa.LargeBinaryArray.from_buffers(pa.large_binary(), total, [None, pa.py_buffer(offsets), pa.py_buffer(solid[solid != 32].tobytes())])
    coded = plain.dictionary_encode()
    begin = words.first[:-1] + np.arange(len(size))
    symbols = np.empty(total + len(size), np.int64)
    ends = begin + size
    inside = np.ones(len(symbols), bool)
    inside[ends] = False
    symbols[inside] = np.asarray(coded.indices)
    symbols[ends] = len(coded.dictionary) + np.arange(len(size))
    start, end, period = runs_in(symbols, begin, size, min_words, min_repeats)
    text = np.searchsorted(begin, start, side="right") - 1
    runs = pa.StructArray.from_arrays([pa.array(x) for x in (start - begin[text], end - start, period)], ["start", "length", "period"])
    runs = pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(size) + 1)).astype(np.int32)), runs)
    change = np.zeros(len(symbols) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, end, -1)
    kept = (np.cumsum(change)[:-1] == 0)[inside]
    left = np.append(0, np.cumsum(kept))[words.first]
    collapsed = pc.binary_join(pa.LargeListArray.from_arrays(pa.array(left), plain.filter(pa.array(kept))), pa.scalar(b" ", pa.large_binary()))
    return pa.array(size), runs, collapsed.cast(pa.large_string())


def find_runs(documents: DataFrame, *, min_words: int = 6, min_repeats: int = 4, id_column: str = "doc_id",
              text_column: str = "text") -> DataFrame:
    """Return the id column, ``n_words``, ``runs`` and ``text`` of every row.

    ``runs`` lists start (a word's number from 0), length and period of every
    run of at least ``min_words`` words and ``min_repeats`` periods (two or
    more), by start, then period.  ``text`` keeps each run's first period only;
    its words are joined by one blank.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in chunks(batch["text"]):
                n_words, runs, text = _scan(batch["text"][a:b], min_words, min_repeats)
                yield pa.RecordBatch.from_arrays([batch["id"][a:b], n_words, runs, text], ["id", "n_words", "runs", "text"])

    kind = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(scan, f"id {kind}, n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, text string")
    return found.withColumnRenamed("id", id_column)
