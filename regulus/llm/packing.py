"""Pack tokenised texts into sequences of a fixed length, best fit first.

The packing is planned on the histogram of piece lengths, which has at most as
many entries as a sequence has tokens, however large the table.  The plan says
which sequence and offset the k-th piece of each length takes; pieces are then
ranked within their length and look their slot up.

Defined cases: a null text counts as empty; every text ends with an end token,
so an empty text is one piece of one token.  Longer texts than a sequence are
cut into full pieces and a rest.  Repeated rows are packed each on their own;
an empty table gives an empty result.
"""

from __future__ import annotations

import bisect
import json
import os
import re
import unicodedata
import zlib
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regulus.llm.bpe import certain_cuts, fragments, load_tokenizer, token_bytes, tokenizer_path
from regulus.llm.storage import stored

WORD_BPE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_TOKEN = 1
#: Encoded words that a task remembers, and the longest that it does.
KNOWN_WORDS = 1 << 18
KNOWN_CHARACTERS = 32


@dataclass
class Run:
    """Pieces ``first_rank`` to ``first_rank + count`` of one length.

    ``each`` of them lie side by side in a sequence, from ``offset`` on, in
    consecutive sequences that begin with ``sequence``.
    """

    length: int
    first_rank: int
    count: int
    each: int
    sequence: int
    offset: int


def plan_best_fit(counts: Mapping[int, int], capacity: int) -> list[Run]:
    """Best-fit decreasing over counts: the longest pieces go first, each into the fullest sequence with room."""
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens -> (first sequence, how many)
    free: list[int] = []  # keys of room, ascending
    runs: list[Run] = []
    opened = 0

    def put(left: int, first: int, n: int) -> None:
        if n and left:
            if left not in room:
                bisect.insort(free, left)
            room[left].append((first, n))

    for length in sorted(counts, reverse=True):
        rank, to_place = 0, counts[length]
        while to_place:
            at = bisect.bisect_left(free, length)
            if at < len(free):
                left = free[at]
                first, n = room[left].pop()
                if not room[left]:
                    del room[left], free[at]
            else:
                left, first, n = capacity, opened, -(-to_place // (capacity // length))
                opened += n
            each = left // length
            full = min(n, to_place // each)
            if full:
                runs.append(Run(length, rank, full * each, each, first, capacity - left))
                put(left - each * length, first, full)
                rank, to_place = rank + full * each, to_place - full * each
            if full < n and to_place:  # fewer pieces are left than one sequence takes
                runs.append(Run(length, rank, to_place, to_place, first + full, capacity - left))
                put(left - to_place * length, first + full, 1)
                rank, to_place, full = rank + to_place, 0, full + 1
            put(left, first + full, n - full)
    return runs


class KnownWords(dict):
    """Ids of words seen before; texts repeat most of their words, so few are merged anew."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = self.encode(word)
        if len(word) <= KNOWN_CHARACTERS:
            if len(self) >= KNOWN_WORDS:
                self.clear()
            self[word] = ids
        return ids


@lru_cache(maxsize=1)
def word_encoder(path: str) -> Callable[[str], bytes]:
    """A function from text to its ids (little-endian, 32 bits).

    In this kind of vocabulary the last letter of a word is a symbol of its
    own.  A zero byte after each word stands for that: merged with the letter
    before it first of all, it makes the vocabulary one of ranked byte strings.
    Latin text needs no normalising but lower case, and no token spans a
    blank; other text takes the tokenizer's own way.
    """
    tokenizer = load_tokenizer(path)
    with open(path, encoding="utf-8") as f:
        content = json.load(f)
    model, table = content["model"], token_bytes()
    suffix = model["end_of_word_suffix"]
    spell = lambda token: bytes(table[c] for c in token.removesuffix(suffix)) + b"\0" * token.endswith(suffix)
    singles = [bytes([b]) for b in range(256)] + [bytes([b, 0]) for b in range(1, 256)]
    merged = [spell("".join(m if isinstance(m, list) else m.split(" "))) for m in model["merges"]]
    ranks = {t: i for i, t in enumerate(dict.fromkeys([*singles, *merged]))}
    special = {t["content"] for t in content["added_tokens"]}
    numbers = np.zeros(len(ranks), np.uint32)
    for token, i in model["vocab"].items():
        if token not in special and (own := spell(token)) in ranks:
            numbers[ranks[own]] = i
    codec = tiktoken.Encoding(os.path.basename(path), pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})
    pattern = content["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
    for kind in "LN":  # letters and numbers among Latin characters
        pattern = pattern.replace(f"\\p{{{kind}}}", "".join(c for c in map(chr, range(0x250)) if unicodedata.category(c)[0] == kind))
    words = re.compile(pattern).findall
    # Some capitals have a small letter beyond this range, which the list of letters lacks.
    small = "".join(re.escape(c) for c in map(chr, range(0xA1, 0x250)) if max(c.lower()) < "\u0250")
    latin = re.compile(f"[ -~\t\n\r{small}]*").fullmatch

    number = numbers.tolist().__getitem__

    def merge(word: str) -> bytes:
        spelled = f"{word}\0" if word.isalpha() else "\0".join([*words(word), ""])
        return array("I", map(number, codec.encode_ordinary(spelled))).tobytes()

    known = KnownWords(merge)

    def encode(text: str) -> bytes:
        if latin(text) and "<|" not in text:
            return b"".join(map(known.__getitem__, text.lower().split()))
        return array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    return encode


def token_pieces(documents: DataFrame, vocabulary: str, capacity: int, id_column: str, text_column: str) -> DataFrame:
    """Encode every text and cut it: one row per piece, with a checksum of its ids."""
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, cuts = word_encoder(vocabulary), certain_cuts(vocabulary)
        end, step = array("I", [END_TOKEN]).tobytes(), 4 * capacity
        for batch in batches:
            row, piece, start, length, crc = [], [], [], [], []
            for i, text in enumerate(batch["text"]):
                ids = b"".join([encode(x) for x in fragments(text.as_py() or "", cuts)]) + end
                for k, at in enumerate(range(0, len(ids), step)):
                    part = ids[at:at + step]
                    row.append(i)
                    piece.append(k)
                    start.append(at // 4)
                    length.append(len(part) // 4)
                    crc.append(zlib.crc32(part))
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()),
                 *(pa.array(x, pa.int64()) for x in (start, length, crc))],
                ["id", "piece", "start", "length", "ids_crc32"])

    return rows.mapInArrow(cut, f"id {kind}, piece int, start long, length long, ids_crc32 long")


def pack_documents(documents: DataFrame, vocabulary: str | None = None, *, capacity: int = SEQUENCE_TOKENS,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Give every piece of every text its place in a packed sequence.

    Returns the id column, ``piece``, ``start`` (tokens of the text before the
    piece), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``.
    ``vocabulary`` is the path of a word-level tokenizers file that every
    executor can open.
    """
    spark = documents.sparkSession
    pieces = stored(token_pieces(documents, vocabulary or tokenizer_path(WORD_BPE), capacity, id_column, text_column), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    runs = sorted(plan_best_fit(counts, capacity), key=lambda r: (r.length, r.first_rank))
    table = np.array([[r.length, r.first_rank, r.each, r.sequence, r.offset] for r in runs], np.int64).reshape(-1, 5)

    # Ranks within a length are counted in shares, so that a very common length is no single task's work.
    shares = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = pieces.withColumn("share", F.pmod(F.xxhash64("id", "piece"), F.lit(shares)).cast("int"))
    before = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    shares_before = (pieces.groupBy("length", "share").count()
                     .select("length", "share", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before")))
    within = Window.partitionBy("length", "share").orderBy("id", "piece", "ids_crc32")
    ranked = (pieces.withColumn("rank", F.row_number().over(within) - 1)
              .join(shares_before, ["length", "share"])
              .select("id", "piece", "start", "length", "ids_crc32", (F.col("rank") + F.col("before")).alias("rank")))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts = table[:, 0] << 48 | table[:, 1]
        for batch in batches:
            length, rank = (np.asarray(batch[c]) for c in ("length", "rank"))
            run = table[np.searchsorted(starts, length << 48 | rank, side="right") - 1]
            nth = rank - run[:, 1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(run[:, 3] + nth // run[:, 2]), pa.array(run[:, 4] + nth % run[:, 2] * length)],
                [*batch.schema.names[:5], "sequence_id", "offset"])

    kind = pieces.schema["id"].dataType.simpleString()
    return (ranked.mapInArrow(place, f"id {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
            .withColumnRenamed("id", id_column))
