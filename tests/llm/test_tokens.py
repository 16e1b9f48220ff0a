"""Encoding and packing against the tokenizers library and the packing's own laws."""

import zlib
from array import array
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from regulus.llm import bpe, packing


@pytest.mark.parametrize("name", [bpe.BYTE_BPE, packing.WORD_BPE])
def test_fragments_are_encoded_independently(name):
    path = bpe.tokenizer_path(name)
    whole, cuts = bpe.load_tokenizer(path), bpe.certain_cuts(path)
    if name == packing.WORD_BPE:
        encode = packing.word_encoder(path)
    else:
        encode = lambda text: array("I", bpe.byte_level_codec(path).encode(text, allowed_special="all")).tobytes()

    @settings(max_examples=400, deadline=None)
    @given(st.text(st.sampled_from(" \t\n\r\x0b\x0c\x1c\x85\u00a0\u2003\u3000aàZé'sdlve1²٣.!<|>\u0301ßİΣ😀\x00")))
    def same(text):
        fragments = list(bpe.fragments(text, cuts, 2))
        assert "".join(fragments) == text
        assert b"".join(map(encode, fragments)) == array("I", whole.encode(text, add_special_tokens=False).ids).tobytes()

    same()


def test_every_latin_letter_keeps_its_ids():
    """Beside a letter, a digit and a punctuation mark; some capitals have a small letter of another block."""
    path = bpe.tokenizer_path(packing.WORD_BPE)
    whole, encode = bpe.load_tokenizer(path), packing.word_encoder(path)
    for code in range(0xA0, 0x250):
        for text in (f"ab{chr(code)}cd", f"{chr(code)}1, X{chr(code)}, {chr(code)}", f"'{chr(code)}!"):
            assert encode(text) == array("I", whole.encode(text, add_special_tokens=False).ids).tobytes(), text


def assert_gapless(placed, capacity):
    sequences = defaultdict(list)
    for p in placed:
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= capacity


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 300), max_size=25))
def test_plan_places_all_lengths(counts):
    runs = packing.plan_best_fit(counts, 40)
    placed = defaultdict(int)
    rows = []
    for r in runs:
        assert r.first_rank == placed[r.length]
        placed[r.length] += r.count
        rows += [{"length": r.length, "sequence_id": r.sequence + i // r.each, "offset": r.offset + i % r.each * r.length} for i in range(r.count)]
    assert dict(placed) == counts
    assert_gapless(rows, 40)


def test_empty_table(spark):
    frame = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.encode_texts(frame).count() == 0
    assert packing.pack_documents(frame).count() == 0
