"""Ids and decoded texts equal those of the tokenizers library."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from tillwise.llm.bpe import FragmentEncoder, decode, encode

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def encoder():
    with open(FILE, encoding="utf-8") as f:
        return FragmentEncoder(f.read())


def same(encoder, library, text):
    got = np.frombuffer(encoder.encode(text), "<u4").tolist()
    return got == library.encode(text, add_special_tokens=False).ids


def test_every_character_of_the_basic_plane(encoder):
    library = Tokenizer.from_file(FILE)
    wrong = [hex(c) for c in range(0x10000) if not 0xD800 <= c < 0xE000 and not same(encoder, library, f"Xa{chr(c)}b {chr(c)}")]
    assert wrong == []


def test_texts(encoder):
    library = Tokenizer.from_file(FILE)
    texts = [
        "", " ", "It's 2024, they'll SAY'VE", "Überprüfungsausschussvorsitzender", "ΟΔΥΣΣΕΥΣ ΣΑΣ", "été ẞ",
        "a<|endoftext|>b <|startoftext|>", "<|endoftext|", "\U0001f600\U0001f468‍\U0001f469 !!??..", "\x00\x1c\x85x y", "x" * 5000, "zq" * 999 + "!",
    ]
    assert [t for t in texts if not same(encoder, library, t)] == []


def test_fragments_join_to_the_word(encoder):
    parts = encoder.fragments("straßenqxjzöä")
    assert len(parts) > 1
    assert bytes({c: b for b, c in encoder.to_chars.items()}[c] for c in "".join(parts)).decode() == "straßenqxjzöä"


def test_round_trip_over_a_table(documents):
    library = Tokenizer.from_file(FILE)
    rows = [(1, "The cat, the CAT"), (2, None), (3, ""), (3, "twice 3"), (None, "no id"), (4, "word " * 20000)]
    got = decode(encode(documents(rows), FILE), FILE).collect()
    expected = []
    for i, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        expected.append((i, np.array(ids, "<u4").tobytes(), len(ids), library.decode(ids, skip_special_tokens=False)))
    assert sorted(((r[0], bytes(r[1]), *r[2:]) for r in got), key=str) == sorted(expected, key=str)
    assert decode(encode(documents([]), FILE), FILE).count() == 0
