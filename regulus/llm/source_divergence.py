"""Which sources of a language use other words than the rest, and which words these are.

For every language a vocabulary is kept: the terms that enough documents hold.
Each source's share of every term, smoothed so that no share is zero, is compared
with the share in each other source of the language and in the language as a
whole.  Shares are whole parts of a billion and all sums are whole numbers, so
results don't depend on how the work was divided.

The texts are read once, to count the terms of each source.  The sorted terms are
cut into ranges of similar size.  What a range keeps of them becomes a minimal
acyclic transducer, which gives the counted terms their ordinals.  From there on a
term is its ordinal, which also settles ties.

Defined cases: a null text, language or source counts as empty; sources without
terms take part with a count of zero; rows are counted as they are, repeated ones
repeatedly, and their ids play no part; in a language without kept terms all
values are zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regulus.llm.storage import stored
from regulus.llm.transducer import build
from regulus.llm.words import chunks

#: Terms of a range, kept or not, each as often as there are sources that hold it.
RANGE_TERMS = 1 << 16
#: Bytes of text that are counted together.
COUNTED_BYTES = 16 << 20
#: Cells of the table of terms by sources that are compared at once.
CELLS = 1 << 21
#: Shares are parts of this number.
WHOLE = 1_000_000_000


def read_terms(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Runs of ASCII letters and non-ASCII characters, with A-Z in lower case, and the text that each stands in."""
    texts = texts.fill_null("").cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[ends[0]:ends[-1]] if raw and ends[-1] > ends[0] else np.empty(0, np.uint8)
    ends = ends - ends[0]
    lower = data | (((data - np.uint8(65)) < 26).view(np.uint8) << np.uint8(5))
    letter = (lower >= 128) | ((lower - np.uint8(97)) < 26)
    edges = np.flatnonzero(np.diff(letter, prepend=False, append=False))
    cut = np.unique(ends[(ends > 0) & (ends < len(data))])  # where one text follows another
    cut = cut[letter[cut] & letter[cut - 1]]
    edges = np.sort(np.concatenate([edges, cut, cut])) if len(cut) else edges
    starts, places = edges[::2], np.append(0, np.cumsum(edges[1::2] - edges[::2]))
    terms = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(places), pa.py_buffer(lower[letter])])
    return np.searchsorted(ends, starts, side="right") - 1, terms.dictionary_encode()


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, source, term, n, documents) of a few megabytes of text at a time: occurrences, and documents that hold the term."""
    for batch in batches:
        for a, b in chunks(batch["text"], COUNTED_BYTES):
            text, terms = read_terms(batch["text"][a:b])
            langs, sources = (batch[c][a:b].dictionary_encode() for c in ("lang", "source"))
            groups, group = np.unique(np.asarray(langs.indices).astype(np.int64) * len(sources.dictionary) + np.asarray(sources.indices), return_inverse=True)
            size = max(1, len(terms.dictionary))
            held = np.sort((group[text] * size + np.asarray(terms.indices)) * (b - a) + text)
            in_text = np.flatnonzero(np.diff(held, prepend=-1))  # first occurrences in a text
            pairs = held[in_text] // (b - a)
            in_group = np.flatnonzero(np.diff(pairs, prepend=-1))  # first texts of a group
            pairs = pairs[in_group]
            group = groups[pairs // size]
            yield pa.RecordBatch.from_arrays([
                langs.dictionary.take(pa.array(group // len(sources.dictionary))), sources.dictionary.take(pa.array(group % len(sources.dictionary))),
                terms.dictionary.take(pa.array(pairs % size)).cast(pa.large_string()), pa.array(np.diff(in_text[in_group], append=len(held))),
                pa.array(np.diff(in_group, append=len(in_text)))], ["lang", "source", "term", "n", "documents"])


def _kept_terms(counted: DataFrame, min_documents: int) -> DataFrame:
    """(lang, source, range, ordinal, term, n, whole) of every kept term that a source holds; ``whole`` counts it in all sources."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, batches = TaskContext.get().partitionId(), [*batches]
        for rows in pa.Table.from_batches(batches).combine_chunks().to_batches() if batches else ():
            langs = np.asarray(rows["lang"].dictionary_encode().indices)
            for a, b in pairwise([*np.flatnonzero(np.diff(langs, prepend=-1)), len(rows)]):
                part = rows.slice(a, b - a)
                terms = part["term"].cast(pa.large_binary()).dictionary_encode()
                known, codes = terms.dictionary, np.asarray(terms.indices)
                first = np.flatnonzero(np.diff(codes, prepend=-1))
                whole, documents = (np.add.reduceat(np.asarray(part[c]), first) for c in ("n", "documents"))
                made = build(known.filter(pa.array(documents >= min_documents)).to_pylist())
                offsets = np.frombuffer(known.buffers()[1], np.int64)[known.offset:known.offset + len(known) + 1]
                ordinal = made.ordinals(offsets, np.frombuffer(known.buffers()[2] or b"", np.uint8))[codes]
                yield pa.RecordBatch.from_arrays(
                    [part["lang"], part["source"], pa.array(np.full(len(part), number, np.int64)), pa.array(ordinal), part["term"], part["n"], pa.array(whole[codes])],
                    ["lang", "source", "range", "ordinal", "term", "n", "whole"]).filter(pa.array(ordinal >= 0))

    ranges = max(1, -(-counted.count() // RANGE_TERMS))
    return (counted.repartitionByRange(ranges, "lang", "term").sortWithinPartitions("lang", "term")
            .mapInArrow(place, "lang string, source string, range long, ordinal long, term string, n long, whole long"))


def _share(n: Column | str, total: str) -> Column:
    """The smoothed share of a term with count ``n``, where ``total`` counts all kept terms and ``kept`` is their number."""
    exact = lambda x: x.cast("decimal(20,0)")
    n = F.col(n) if isinstance(n, str) else n
    return F.lit(1) + F.call_function("div", F.lit(WHOLE).cast("decimal(10,0)") * exact(n + 1), exact(F.col(total) + F.col("kept")))


def _between_sources(counts: DataFrame, groups: DataFrame, ranges: DataFrame) -> DataFrame:
    """(lang, source, item, value): how far each source lies from each other one of its language."""
    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        right = right.sort_by("source")
        names = right["source"].combine_chunks()
        names = pa.concat_arrays(names.chunks) if isinstance(names, pa.ChunkedArray) else names
        index = {name: i for i, name in enumerate(names.to_pylist())}
        column = np.array([index[s] for s in left["source"].to_pylist()], np.int64)
        ordinal, share, absent = np.asarray(left["ordinal"]), np.asarray(left["share"]), np.asarray(right["absent"])
        order = np.argsort(ordinal, kind="stable")
        ordinal, share, column = ordinal[order], share[order], column[order]
        total = np.zeros((len(index), len(index)), np.int64)
        step = max(1, CELLS // len(index))
        for low in range(0, int(ordinal.max(initial=-1)) + 1, step):
            a, b = np.searchsorted(ordinal, [low, low + step])
            shares = np.tile(absent, (min(step, int(ordinal[-1]) + 1 - low), 1))
            shares[ordinal[a:b] - low, column[a:b]] = share[a:b]
            for i in range(len(index)):
                total[i] += ((shares[:, i:i + 1] - shares) ** 2 // shares).sum(0)
        source, item = np.nonzero(~np.eye(len(index), dtype=bool))
        return pa.table({"lang": pa.repeat(right["lang"][0], len(source)), "source": names.take(pa.array(source)), "item": names.take(pa.array(item)), "value": total[source, item]})

    shares = counts.join(groups, ["lang", "source"]).select("lang", "range", "source", "ordinal", _share("n", "total").alias("share"))
    everywhere = (groups.join(ranges.select("lang", "range"), "lang")
                  .select("lang", "range", "source", _share(F.lit(0), "total").alias("absent")))
    parts = (shares.groupBy("lang", "range").cogroup(everywhere.groupBy("lang", "range"))
             .applyInArrow(compare, "lang string, source string, item string, value long"))
    pairs = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").where("source <> item")
    summed = parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    return pairs.join(summed, ["lang", "source", "item"], "left").select("lang", "source", "item", F.coalesce("value", F.lit(0)).alias("value"))


def audit_sources(documents: DataFrame, *, min_documents: int = 3, top_terms: int = 200, text_column: str = "text",
                  lang_column: str = "lang", source_column: str = "source") -> DataFrame:
    """Return lang, source, part, item, value and rank (from 1, by falling value within a source and part).

    Part ``pair`` compares the source with each other source of its language
    (the item), summed over all kept terms.  Part ``term`` lists up to
    ``top_terms`` terms that the source uses more than its language does.  The
    value is the squared difference of the shares, divided by the other share.
    """
    empty = F.lit("")
    texts = documents.select(*(F.coalesce(F.col(c), empty).alias(name) for c, name in ((lang_column, "lang"), (source_column, "source"), (text_column, "text"))))
    counted = stored(texts.mapInArrow(_count_terms, "lang string, source string, term string, n long, documents long")
                     .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")), "terms")
    counts = stored(_kept_terms(counted, min_documents), "kept-terms")
    ranges = stored(counts.groupBy("lang", "range").agg((F.max("ordinal") + 1).alias("kept")), "ranges")
    kept = ranges.groupBy("lang").agg(F.sum("kept").alias("kept"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    zero = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    groups = stored(texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(kept, "lang", "left")
                    .select("lang", "source", zero("total"), zero("kept")), "sources")
    langs = groups.groupBy("lang").agg(F.sum("total").alias("lang_total"))

    own, other = F.col("own"), F.col("other")
    terms = (counts.join(groups, ["lang", "source"]).join(langs, "lang")
             .select("lang", "source", "range", "ordinal", F.col("term").alias("item"), _share("n", "total").alias("own"), _share("whole", "lang_total").alias("other"))
             .where(own > other).withColumn("value", F.call_function("div", (own - other) * (own - other), other)))
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "range", "ordinal")
    terms = terms.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top_terms)
    pairs = _between_sources(counts, groups, ranges).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")))
    columns = lambda part: ("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")
    return pairs.select(*columns("pair")).unionByName(terms.select(*columns("term")))
