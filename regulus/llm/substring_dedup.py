"""Remove passages that stand more than once in a corpus.

A window is a run of ``window`` words; a word is removed if it lies in a window
whose words also start anywhere else.  Windows are not compared one by one: all
windows of a text that share their minimiser (the smallest hash of
``MINIMISER_WORDS`` words in a row) and its place are one packed string.

1. Texts are cut into such runs.  Equal windows have equal minimisers, so runs
   whose minimiser stands nowhere else hold no repeats and go no further.
2. The others travel, as packed strings, to the bucket of their minimiser.  A
   bucket sorts its windows and counts them exactly.
3. Each string's repeated windows are joined back to the texts that hold it.

A minimiser in very many places (a phrase that many texts share) would fill one
bucket.  Equal strings of it are combined before they move, and all windows of a
string that stands twice are repeated.  Different strings are cut into blocks of a
few windows, at the same distances from the minimiser in each.  Blocks can only hold
equal windows if the words that all windows of a block contain are equal too; only
the windows of such blocks are counted and looked up one by one.

Defined cases: a null text has no words; a text shorter than a window is kept
whole; rows repeated in full, or without an id, count as texts of their own.
Memory follows the longest text and ``CROWDED`` strings, never the table.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import accumulate, groupby
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regulus.llm.storage import stored
from regulus.llm.words import Words, chunks, gram_hashes, read_words

WINDOW_WORDS = 35
MINIMISER_WORDS = 8
#: Places from which on a minimiser's strings are compared in blocks, and windows of a block.
CROWDED = 2000
BLOCK = 4


def minimiser_runs(words: Words, window: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(first window, windows, minimiser, words before it) of every run of windows with the same minimiser at the same place."""
    grams = gram_hashes(words.hashes, gram)
    span = window - gram + 1
    n = len(words.hashes) - window + 1
    if n <= 0:
        return (np.empty(0, np.int64),) * 4
    least, place, width = grams, np.arange(len(grams)), 1
    while width < span:  # leftmost smallest gram of ever wider stretches
        step = min(width, span - width)
        later = least[step:] < least[:-step]
        least, place = np.where(later, least[step:], least[:-step]), np.where(later, place[step:], place[:-step])
        width += step
    inside = np.zeros(n, bool)  # windows that don't cross into the next text
    for a, b in zip(words.first[:-1], words.first[1:]):
        inside[a:max(a, b - window + 1)] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | (place[1:n] != place[:n - 1])
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | (place[1:n] != place[:n - 1])
    first = np.flatnonzero(begins)
    return first, np.flatnonzero(ends) - first + 1, least[first].view(np.int64), place[first] - first


def blocks(at: int, n: int, before: int) -> Iterator[tuple[int, int]]:
    """(first window, windows) of the blocks of a run whose minimiser stands ``before`` words after window ``at``."""
    end = at + n
    while at < end:
        size = min(before % BLOCK + 1, end - at)
        yield at, size
        at, before = at + size, before - size


def _runs(rows: DataFrame, window: int, gram: int) -> DataFrame:
    """(id, hash, minimiser) of every run of every text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in chunks(batch["text"]):
                words = read_words(batch["text"][a:b])
                first, _, least, _ = minimiser_runs(words, window, gram)
                row = pa.array(np.searchsorted(words.first, first, side="right") - 1 + a)
                yield pa.RecordBatch.from_arrays([batch["id"].take(row), batch["hash"].take(row), pa.array(least)], ["id", "hash", "minimiser"])

    return rows.mapInArrow(cut, "id long, hash long, minimiser long")


def _packed(rows: DataFrame, window: int, gram: int) -> DataFrame:
    """Packed strings of the runs whose minimisers are in ``shared``, with all places where the text has them."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in chunks(batch["text"]):
                words = read_words(batch["text"][a:b])
                first, count, least, before = minimiser_runs(words, window, gram)
                text = np.searchsorted(words.first, first, side="right") - 1
                lists = {i: (set(s.as_py()), set(c.as_py())) for i, (s, c) in enumerate(zip(batch["shared"][a:b], batch["crowded"][a:b]))}
                some = np.isin(least, np.asarray(batch["shared"][a:b].flatten()))  # shared by a text of this chunk
                starts: dict[tuple, list[int]] = {}
                for i, at, n, minimiser, gap in zip(*(x[some].tolist() for x in (text, first, count, least, before))):
                    shared, crowded = lists[i]
                    if minimiser in shared:
                        run = i + a, minimiser, minimiser in crowded, n, gap, words.slice(at, at + window + n - 1)
                        starts.setdefault(run, []).append(at - int(words.first[i]))
                row, key, crowd, n, gap, strings = zip(*starts) if starts else ((),) * 6
                place = pa.array(row, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].take(place), batch["hash"].take(place), pa.array(starts.values(), pa.list_(pa.int32())), pa.array(key, pa.int64()), pa.array(crowd, pa.bool_()),
                     pa.array(n, pa.int32()), pa.array(gap, pa.int32()), pa.array(strings, pa.binary())],
                    ["id", "hash", "starts", "minimiser", "crowded", "n", "gap", "string"])

    packed = rows.mapInArrow(pack, "id long, hash long, starts array<int>, minimiser long, crowded boolean, n int, gap int, string binary")
    return packed.withColumn("digest", F.xxhash64("string"))


def repeated_windows(strings: list[tuple[bytes, int]], window: int) -> list[list[int]]:
    """For each (packed string, copies): which of its windows stand more than once among all."""
    if len(strings) == 1:  # windows of one run differ from each other
        string, copies = strings[0]
        return [list(range(string.count(b" ") + 2 - window)) if copies > 1 else []]
    windows = []
    for i, (string, copies) in enumerate(strings):
        begin = [0, *accumulate(len(w) + 1 for w in string.split(b" "))]
        windows += [(string[a:b - 1], i, k, copies) for k, (a, b) in enumerate(zip(begin, begin[window:]))]
    windows.sort()
    found: list[list[int]] = [[] for _ in strings]
    for _, group in groupby(windows, key=lambda w: w[0]):
        equal = list(group)
        if len(equal) > 1 or equal[0][3] > 1:
            for _, i, k, _ in equal:
                found[i].append(k)
    return found


def repeated_in_crowd(distinct: DataFrame, window: int) -> DataFrame:
    """(minimiser, digest, windows): which windows of each (minimiser, digest, n, gap, string, copies) stand more than once among all."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, place, core, strings = [], [], [], []
            for i, (string, n, gap) in enumerate(zip(*(batch[c].to_pylist() for c in ("string", "n", "gap")))):
                begin = [0, *accumulate(len(w) + 1 for w in string.split(b" "))]
                for at, size in blocks(0, n, gap):
                    inner = at + (gap - at) % BLOCK  # the block's last window starts here, if the run has it
                    row.append(i)
                    place.append(at)
                    core.append(crc32(string[begin[inner]:begin[inner + window - BLOCK + 1] - 1], (gap - at) // BLOCK))
                    strings.append(string[begin[at]:begin[at + size + window - 1] - 1])
            at = pa.array(row, pa.int64())
            yield pa.RecordBatch.from_arrays([*(batch[c].take(at) for c in ("minimiser", "digest", "copies")), pa.array(place, pa.int32()), pa.array(core, pa.int64()), pa.array(strings, pa.binary())],
                                             ["minimiser", "digest", "copies", "place", "core", "string"])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, place, windows = [], [], []
            for i, (string, first) in enumerate(zip(*(batch[c].to_pylist() for c in ("string", "place")))):
                begin = [0, *accumulate(len(w) + 1 for w in string.split(b" "))]
                for k, (a, b) in enumerate(zip(begin, begin[window:])):
                    row.append(i)
                    place.append(first + k)
                    windows.append(string[a:b - 1])
            at = pa.array(row, pa.int64())
            yield pa.RecordBatch.from_arrays([*(batch[c].take(at) for c in ("minimiser", "digest", "copies")), pa.array(place, pa.int32()), pa.array(windows, pa.binary())],
                                             ["minimiser", "digest", "copies", "place", "window"])

    pieces = stored(distinct.mapInArrow(cut, "minimiser long, digest long, copies long, place int, core long, string binary"), "blocks")
    alike = pieces.groupBy("minimiser", "core").count().where("count > 1")
    parts = stored(pieces.join(alike, ["minimiser", "core"], "left_semi").select("minimiser", "digest", "copies", "place", "string")
                   .mapInArrow(split, "minimiser long, digest long, copies long, place int, window binary"), "windows")
    common = parts.groupBy("minimiser", "window").count().where("count > 1")
    single = (parts.where("copies = 1").join(common, ["minimiser", "window"], "left_semi")
              .groupBy("minimiser", "digest").agg(F.collect_list("place").alias("windows")))
    return distinct.where("copies > 1").select("minimiser", "digest", F.sequence(F.lit(0), F.col("n") - 1).alias("windows")).union(single)


def repeated_passages(documents: DataFrame, window: int, gram: int) -> DataFrame:
    """(id, hash, starts) of the texts that hold repeated windows, from (id, hash, text) rows."""
    runs = _runs(documents, window, gram)
    counts = runs.groupBy("minimiser").agg(F.count("*").alias("places")).where("places > 1")
    shared = (runs.join(counts, "minimiser").groupBy("id", "hash")
              .agg(F.collect_set("minimiser").alias("shared"), F.collect_set(F.when(F.col("places") > CROWDED, F.col("minimiser"))).alias("crowded")))
    packed = stored(_packed(documents.join(shared.hint("shuffle_hash"), ["id", "hash"]), window, gram), "packed-windows")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for batch in batches:
                yield from zip(*(batch[c].to_pylist() for c in ("minimiser", "digest", "string", "copies")))

        for _, group in groupby(rows(), key=lambda r: r[0]):
            own = list(group)
            strings: Counter = Counter()
            for _, digest, string, copies in own:
                strings[string, digest] += copies
            found = repeated_windows([(string, copies) for (string, _), copies in strings.items()], window)
            kept = [(own[0][0], digest, f) for (_, digest), f in zip(strings, found) if f]
            if kept:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([k[0] for k in kept], pa.int64()), pa.array([k[1] for k in kept], pa.int64()), pa.array([k[2] for k in kept], pa.list_(pa.int32()))],
                    ["minimiser", "digest", "windows"])

    strings = packed.withColumn("copies", F.size("starts"))
    bucketed = (strings.where("not crowded").select("minimiser", "digest", "string", "copies").repartition("minimiser")
                .sortWithinPartitions("minimiser").mapInArrow(count, "minimiser long, digest long, windows array<int>"))
    distinct = stored(strings.where("crowded").groupBy("minimiser", "digest", "n", "gap", "string").agg(F.sum("copies").alias("copies")), "distinct-strings")
    repeated = stored(bucketed.union(repeated_in_crowd(distinct, window)), "repeated-windows")
    windows = F.flatten(F.transform("starts", lambda start: F.transform("windows", lambda w: w + start)))
    return (packed.select("id", "hash", "starts", "minimiser", "digest").join(repeated, ["minimiser", "digest"])
            .groupBy("id", "hash").agg(F.flatten(F.collect_set(windows)).alias("starts")))


def remove_repeats(documents: DataFrame, window: int = WINDOW_WORDS, *, gram: int = MINIMISER_WORDS, id_column: str = "doc_id",
                   text_column: str = "text", respace: bool = True) -> DataFrame:
    """Return the id column, ``text`` (kept words, joined by one blank), ``n_words`` and ``n_removed`` of every row.

    Without ``respace``, texts that lose nothing stay as they are.
    """
    rows = documents.select(F.coalesce(F.col(id_column), F.lit(-2**63)).cast("long").alias("id"), F.xxhash64(text_column).alias("hash"),
                            F.col(text_column).alias("text"))
    starts = repeated_passages(rows, window, gram)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in chunks(batch["text"]):
                words = read_words(batch["text"][a:b], hashes=False)
                texts, removed = [], []
                for i, found in enumerate(batch["starts"][a:b]):
                    begin, end = int(words.first[i]), int(words.first[i + 1])
                    if not found.is_valid:
                        texts.append(words.slice(begin, end) if respace else (batch["text"][a + i].as_py() or "").encode())
                        removed.append(0)
                        continue
                    change = np.zeros(end - begin + 1, np.int64)
                    at = np.unique(np.asarray(found.values))
                    change[at] += 1
                    change[at + window] -= 1
                    keep = np.concatenate([[False], np.cumsum(change)[:-1] == 0, [False]])
                    bounds = np.flatnonzero(keep[1:] != keep[:-1]) + begin
                    texts.append(b" ".join([words.slice(x, y) for x, y in zip(bounds[::2].tolist(), bounds[1::2].tolist())]))
                    removed.append(end - begin - int(keep.sum()))
                yield pa.RecordBatch.from_arrays([batch["id"][a:b], pa.array(texts, pa.binary()).cast(pa.string()), pa.array(np.diff(words.first)),
                                                  pa.array(removed, pa.int64())], ["id", "text", "n_words", "n_removed"])

    return (rows.join(starts.hint("shuffle_hash"), ["id", "hash"], "left").select("id", "text", "starts")
            .mapInArrow(remove, "id long, text string, n_words long, n_removed long")
            .select(F.nullif("id", F.lit(-2**63)).alias(id_column), "text", "n_words", "n_removed"))
