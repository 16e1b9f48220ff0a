"""Byte-pair encoding of whole texts, cut at certain token boundaries first.

A merge can only join two neighbouring bytes that stand side by side inside
some vocabulary token.  Where text is followed by white space and their byte
pair occurs inside no token, a cut never changes the ids: the fragments between
such cuts are encoded on their own and the ids are strung together, so memory
and time stay in proportion however long a text is.

Defined cases: a null text counts as empty; an empty text has no ids.  Rows are
independent, so repeated rows give repeated results and an empty table gives
an empty one.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from regulus.llm.words import chunks

#: Characters with the Unicode property White_Space, as inside a character class.
WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
BLANKS = {9, 10, 11, 12, 13, 32}
#: Characters after which a text is cut at the next certain boundary.
FRAGMENT_CHARACTERS = 8192
#: How byte-level vocabularies split text before merging (part of the format).
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

BYTE_BPE = "byte_bpe_50k.json"


def token_bytes() -> dict[str, int]:
    """The printable characters that stand for bytes in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def inner_pairs(path: str) -> set[tuple[int, int]]:
    """Byte pairs that occur side by side inside a token of the vocabulary."""
    with open(path, encoding="utf-8") as f:
        model = json.load(f)["model"]
    table, suffix = token_bytes(), model.get("end_of_word_suffix") or ""
    pairs: set[tuple[int, int]] = set()
    for token in model["vocab"]:
        own = [table[c] for c in token.removesuffix(suffix) if c in table]
        pairs.update(zip(own, own[1:]))
    return pairs


@lru_cache
def certain_cuts(path: str) -> re.Pattern[str]:
    """Matches (with no width) where a text can be cut without changing its ids.

    A cut lies before a blank that follows text, unless the last byte of that
    text and a blank stand side by side inside a token.
    """
    open_bytes = {a for a, b in inner_pairs(path) if b in BLANKS and a not in BLANKS}
    if any(a < 128 for a in open_bytes):
        raise ValueError(f"tokens of {path} span blanks after letters: no certain cuts")
    closed = WHITE_SPACE
    if open_bytes:  # no cut after characters that end in such a byte, nor after any beyond 16 bits
        closed += "".join(chr(c) for c in [*range(128, 0xD800), *range(0xE000, 0x10000)] if c & 63 | 128 in open_bytes and not chr(c).isspace())
        closed += "\U00010000-\U0010FFFF"
    return re.compile(f"(?<=[^{closed}])(?=[\t-\r ])")


def fragments(text: str, cuts: re.Pattern[str], size: int = FRAGMENT_CHARACTERS) -> Iterator[str]:
    """The text in parts of ``size`` characters or a little more, each ending at a certain cut."""
    at = 0
    while len(text) - at > size and (cut := cuts.search(text, at + size)):
        yield text[at:cut.start()]
        at = cut.start()
    yield text[at:]


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=1)
def byte_level_codec(path: str) -> tiktoken.Encoding:
    """The vocabulary as ranked byte strings, as which its merges run fastest."""
    with open(path, encoding="utf-8") as f:
        content = json.load(f)
    table, special = token_bytes(), {t["content"]: t["id"] for t in content["added_tokens"]}
    ranks = {bytes(table[c] for c in t): i for t, i in content["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def encode_texts(documents: DataFrame, vocabulary: str | None = None, *, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Encode every text and decode it again.

    Returns the id column, ``ids`` (array) and ``decoded``.  ``vocabulary`` is
    the path of a byte-level tokenizers file that every executor can open.
    """
    path = vocabulary or tokenizer_path(BYTE_BPE)
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, cuts = byte_level_codec(path), certain_cuts(path)
        for batch in batches:
            for a, b in chunks(batch["text"]):
                ids, texts, ends = [], [], [0]
                for value in batch["text"][a:b]:
                    parts = [codec.encode(x, allowed_special="all") for x in fragments(value.as_py() or "", cuts)]
                    ids += [array("i", x).tobytes() for x in parts]
                    texts.append(b"".join([codec.decode_bytes(x) for x in parts]).decode())
                    ends.append(ends[-1] + sum(map(len, parts)))
                flat = pa.Array.from_buffers(pa.int32(), ends[-1], [None, pa.py_buffer(b"".join(ids))])
                yield pa.RecordBatch.from_arrays(
                    [batch["id"][a:b], pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat), pa.array(texts, pa.string())],
                    ["id", "ids", "decoded"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"id {kind}, ids array<int>, decoded string").withColumnRenamed("id", id_column)
