"""Link texts whose sets of word n-grams have a Jaccard similarity of 0.9 or more.

1. Regions.  Two linked sets differ in few members, so when sets of about their
   size are dealt over a few more slices than that, some slice is the same in
   both.  Sets that share slices, directly or through others, form a region;
   sets near the border between two sizes are in the slices of both.  Few sets
   share a slice with any other, and only those go further.  Where linked sets
   may differ in more members, slices would hold so few that unrelated texts share
   them; there, sets meet in their rarest members, some of which linked sets share.
2. Pivots.  Within a region a pivot is compared with every set.  A set within
   the linking distance of it joins its group.  By the triangle inequality such
   a set can only have other links to sets within twice that distance of the
   pivot; once all of those are in its group or were pivots themselves, it needs
   no comparison of its own.
3. Large regions are dealt over several tasks, each pair of parts meeting in one.

Defined cases: a text with fewer words than an n-gram is one n-gram; texts
without words have no n-grams and link with nothing; repeated rows and equal
sets are joined once and count as linked; rows without an id get a component
like the others, which is the smallest id they reach, or null if there is none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regulus.llm.components import connected_components
from regulus.llm.storage import stored
from regulus.llm.words import chunks, gram_hashes, mix, read_words

GRAM_WORDS = 3
#: Stands for a missing id inside the join.
NO_ID = -2**63
#: Linked sets share at least this many hundredths of their union.
PERCENT = 90
#: From this similarity on regions come from slices, below it from rare members.
SLICED_PERCENT = 90
#: Members below this hash, the same for all sets, are counted to find the rare ones.
COUNTED_BELOW = np.uint64(2**64 // 5 * 2)
#: Sets of a region that one task takes from each of two parts.
SETS_PER_PART = 2048


def gram_sets(texts: pa.Array, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-gram hashes of each text, ascending, and where each text's begin."""
    words = read_words(texts, lower=True)
    grams = gram_hashes(words.hashes, gram)
    parts, first = [np.empty(0, np.uint64)], [0]
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if b - a >= gram:
            parts.append(np.unique(grams[a:b - gram + 1]))
        elif b > a:  # the whole text; its length keeps it apart from longer n-grams
            parts.append(mix(gram_hashes(words.hashes[a:b], b - a) + np.uint64(b - a)))
        first.append(first[-1] + (len(parts[-1]) if b > a else 0))
    return np.concatenate(parts), np.array(first, np.int64)


def set_names(members: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A 64-bit name of each set, equal for equal sets."""
    up = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(members))])
    return mix(up[first[1:]] - up[first[:-1]] + np.diff(first).astype(np.uint64)).view(np.int64)


def slice_signatures(members: np.ndarray, first: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(set number, signature) of the slices of every set; two sets that link share a signature."""
    sizes = np.diff(first)
    level = np.floor(np.log(np.maximum(sizes, 1)) / np.log(100 / percent) + 1e-9).astype(np.int64)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    spread, value = mix(members ^ np.uint64(0xA5A5A5A5A5A5A5A5)), mix(members)
    found = []
    for around in (level - 1, level):  # each set meets those of the next smaller and of the next larger level
        largest = (100 / percent) ** (around + 2)
        differ = np.floor((100 - percent) / (100 + percent) * 2 * largest + 1e-6).astype(np.int64)
        slices = np.where(differ > 0, differ + 2 + differ // 50, 0)  # sets too small to differ link only if equal
        begin = np.concatenate([[0], np.cumsum(slices)])
        in_use = slices[owner] > 0
        slot = begin[owner[in_use]] + (spread[in_use] % slices[owner[in_use]].astype(np.uint64)).astype(np.int64)
        sums, filled = np.zeros(begin[-1], np.uint64), np.zeros(begin[-1], bool)
        np.add.at(sums, slot, value[in_use])
        filled[slot] = True
        text = np.repeat(np.arange(len(sizes)), slices)
        empty = np.bincount(text[~filled], minlength=len(sizes))
        keep = filled | (empty >= slices - differ)[text]  # equal slices may all be empty ones only then
        place = (np.arange(begin[-1]) - begin[text]).astype(np.uint64)
        key = mix(sums ^ mix(place + (around[text].astype(np.uint64) << np.uint64(32))))
        found.append((text[keep], key[keep]))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def leading_members(members: np.ndarray, first: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(set number, member) of the members to count, and how many of them each set can spare.

    Order all members in any one way: the first that two linked sets share is
    among the first ``size - least common members + 1`` of either.  The order
    here is: members below ``COUNTED_BELOW``, rare ones first, then the others
    by hash.  A set needs the others only if it has too few of the former.
    """
    sizes = np.diff(first)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    needed = np.where(sizes > 0, sizes + (-percent * sizes) // 100 + 1, 0)
    counted = np.maximum(np.bincount(owner[members < COUNTED_BELOW], minlength=len(sizes)), needed)
    keep = np.arange(len(members)) - first[owner] < counted[owner]  # members ascend within each set
    return owner[keep], members[keep], counted - needed


def rarest_members(counted: DataFrame) -> DataFrame:
    """The (node, slice) rows of (node, spare, slice) that are left when each set spares its most frequent members.

    Members of one text alone are the rarest and link nothing: they are left out.
    """
    frequent = counted.groupBy("slice").count().where("count > 1")
    common = counted.join(frequent, "slice").groupBy("node", "spare").agg(F.array_sort(F.collect_set(F.struct("count", "slice"))).alias("common"))
    rare = F.slice("common", F.lit(1), F.greatest(F.size("common") - F.col("spare"), F.lit(0)))
    return stored(common.select("node", F.explode(rare["slice"]).alias("slice")), "rare-members")


def join_sets(members: np.ndarray, first: np.ndarray, percent: int) -> np.ndarray:
    """For each set, the number of one set that stands for all it reaches over links."""
    n, sizes = len(first) - 1, np.diff(first)
    order = np.argsort(sizes, kind="stable")
    _, local = np.unique(members, return_inverse=True)
    rows = np.concatenate([np.arange(first[i], first[i + 1]) for i in order])
    local, sizes = local[rows], sizes[order]
    begin = np.concatenate([[0], np.cumsum(sizes)])
    group = np.arange(n)
    pivot, near = np.zeros(n, bool), {}
    covered = np.full(n, -1)
    mark = np.zeros(local.max(initial=0) + 1, np.int64)
    for settled in (False, True):  # first the sets that no pivot covers, then the others if still needed
        for x in range(n):
            if pivot[x] or covered[x] >= 0 and not settled:
                continue
            if settled:
                around = near[covered[x]]
                if np.all(pivot[around] | (group[around] == group[x])):
                    continue
            # Sets within twice the distance have at least this share of the pivot's size.
            wide = max(1, 2 * percent - 100)
            low, high = np.searchsorted(sizes, sizes[x] * wide / 100 - 1e-6), np.searchsorted(sizes, sizes[x] * 100 / wide + 1e-6, side="right")
            own = local[begin[x]:begin[x + 1]]
            mark[own] = 1
            common = np.add.reduceat(mark[local[begin[low]:begin[high]]], begin[low:high] - begin[low])
            mark[own] = 0
            union = sizes[low:high] + sizes[x] - common
            linked = low + np.flatnonzero(100 * common >= percent * union)
            pivot[x] = True
            near[x] = low + np.flatnonzero(100 * common >= wide * union)
            covered[linked[covered[linked] < 0]] = x
            for g in np.unique(group[linked]):
                group[group == g] = group[x]
    result = np.empty(n, np.int64)
    result[order] = order[group]
    return result


def link_texts(documents: DataFrame, *, gram: int = GRAM_WORDS, percent: int = PERCENT, id_column: str = "doc_id",
               text_column: str = "text") -> DataFrame:
    """Return the id column, ``n_shingles`` (size of the set) and ``component_id`` (the smallest id reachable) of every row."""
    rows = documents.select(F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("id"), F.col(text_column).alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in chunks(batch["text"]):
                members, first = gram_sets(batch["text"][a:b], gram)
                if percent >= SLICED_PERCENT:
                    (text, key), spare = slice_signatures(members, first, percent), np.zeros(b - a, np.int64)
                else:
                    text, key, spare = leading_members(members, first, percent)
                count = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=b - a))])
                keys = pa.array(key[np.argsort(text, kind="stable")].view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [batch["id"][a:b], pa.array(set_names(members, first)), pa.array(np.diff(first)), pa.array(spare), pa.ListArray.from_arrays(pa.array(count, pa.int32()), keys)],
                    ["id", "node", "size", "spare", "slices"])

    described = rows.mapInArrow(describe, "id long, node long, size long, spare long, slices array<long>")
    texts = stored(described.select("id", "node", "size"), "sets")
    if percent >= SLICED_PERCENT:
        slices = described.select("node", F.explode("slices").alias("slice"))
    else:
        slices = rarest_members(described.select("node", "spare", F.explode("slices").alias("slice")))
    shared = slices.groupBy("slice").agg(F.min("node").alias("a"), F.max("node").alias("b")).where("a <> b").select("slice", "a")
    regions = connected_components(slices.join(shared, "slice").select("a", F.col("node").alias("b")))
    parts = regions.groupBy("component").agg(F.ceil(F.count("*") / SETS_PER_PART).cast("int").alias("parts"))
    one_text = texts.groupBy("node").agg(F.min(F.struct("id", "size")).alias("one")).select("node", "one.id")
    members = stored(regions.join(parts, "component").join(one_text, "node"), "regions")

    part, every = F.pmod(F.xxhash64("node"), "parts").cast("int"), F.sequence(F.lit(0), F.col("parts") - 1)
    meetings = F.when(F.col("parts") == 1, F.array(F.lit("0"))).otherwise(F.transform(
        F.filter(every, lambda other: other != part), lambda other: F.concat_ws("-", F.least(part, other), F.greatest(part, other))))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in chunks(batch["text"]):
                grams, first = gram_sets(batch["text"][a:b], gram)
                lists = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(grams.view(np.int64)))
                found = pa.RecordBatch.from_arrays([*(batch[c][a:b] for c in ("component", "node", "tasks")), lists], ["component", "node", "tasks", "members"])
                yield found.filter(pa.array(set_names(grams, first) == np.asarray(batch["node"][a:b])))  # ids may repeat with other texts

    def compare(table: pa.Table) -> pa.Table:
        lists = table["members"].combine_chunks()
        lists = pa.concat_arrays(lists.chunks) if isinstance(lists, pa.ChunkedArray) else lists
        first = np.concatenate([[0], np.cumsum(np.asarray(pc.list_value_length(lists)))])
        node = np.asarray(table["node"])
        return pa.table({"a": node, "b": node[join_sets(np.asarray(lists.flatten()), first, percent)]})

    with_text = rows.join(members.withColumn("tasks", meetings).hint("shuffle_hash"), "id").select("component", "node", "tasks", "text")
    dealt = (with_text.mapInArrow(sets, "component long, node long, tasks array<string>, members array<long>")
             .dropDuplicates(["node"]).select("component", "node", "members", F.explode("tasks").alias("task")))
    groups = connected_components(dealt.groupBy("component", "task").applyInArrow(compare, "a long, b long"))
    named = texts.join(groups, "node", "left").select("id", "size", F.when(F.col("size") > 0, F.coalesce("component", "node")).alias("component"))
    named = stored(named, "groups")
    smallest = stored(named.where("component is not null").groupBy("component").agg(F.min(F.nullif("id", F.lit(NO_ID))).alias("smallest"), F.count("*").alias("n")).where("n > 1"), "smallest")
    return named.join(smallest, "component", "left").select(
        F.nullif("id", F.lit(NO_ID)).alias(id_column), F.col("size").alias("n_shingles"),
        F.coalesce("smallest", F.nullif("id", F.lit(NO_ID))).alias("component_id"))
