"""Ids equal those of the tiktoken library, and decoding gives the text back."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from tillwise.llm.byte_bpe import SHORT, CorpusEncoder, MergeReplay, decode, encode

FILES = ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=FILES)
def encoder(request):
    with open(path(request.param), "rb") as f:
        return CorpusEncoder(f.read())


def wrong(encoder, texts):
    expected = [np.array(encoder.library.encode_ordinary(t), "<u4").tobytes() for t in texts]
    return [t for t, a, b in zip(texts, encoder.encode(texts), expected) if a != b]


def test_every_character_of_the_basic_plane(encoder):
    assert wrong(encoder, [f"Xa{chr(c)}b {chr(c)} \n{chr(c)}{chr(c)} 1" for c in range(0x10000) if not 0xD800 <= c < 0xE000]) == []


def test_random_texts(encoder):
    parts = ["a", "b", "ab", " ", "  ", "\n", "\t", "é", "1", "'s", "'", "x", "aaaa", "...", "日", "\x1c", "<|endoftext|>"]
    chance = random.Random(3)
    assert wrong(encoder, ["".join(chance.choices(parts, k=chance.randint(0, 25))) for _ in range(5000)]) == []


def test_long_words(encoder):
    assert wrong(encoder, ["ab" * 50_000, "a" * 30_001, " " * 30_000 + "x"]) == []


def test_short_words_are_merged_side_by_side(encoder, monkeypatch):
    """Many short words at once, of all lengths up to the limit, need no replay of their own and equal the library's."""
    monkeypatch.setattr(encoder.replay, "_replay", None)
    chance = random.Random(5)
    words = ["".join(chance.choices("etaoinshr", k=1 + i % SHORT)) for i in range(3000)]
    assert wrong(encoder, words) == []


def test_a_merge_that_makes_an_earlier_one_possible():
    """Made-up ranks in which joining "ab" lets "abcd" form before the next "ab" of the word."""
    ranks = {bytes([b]): b for b in range(256)} | {b"cd": 256, b"abcd": 257, b"ab": 258, b"abcdab": 259}
    assert np.frombuffer(MergeReplay(ranks).encode([b"abcdab"])[0], "<u4").tolist() == [259]
    assert np.frombuffer(MergeReplay(ranks).encode([b"abab"])[0], "<u4").tolist() == [258, 258]
    assert np.frombuffer(MergeReplay(ranks).encode([b"abcdab" * SHORT])[0], "<u4").tolist() == [259] * SHORT


def test_round_trip_over_a_table(documents):
    file = path(FILES[0])
    rows = [(1, "The cat, the CAT"), (2, None), (3, ""), (3, "twice 3"), (3, "twice 3"), (None, "no id"), (4, "word " * 20000)]
    got = decode(encode(documents(rows), file), file).collect()
    with open(file, "rb") as f:
        library = CorpusEncoder(f.read()).library
    expected = []
    for i, text in rows:
        ids = library.encode_ordinary(text or "")
        expected.append((i, np.array(ids, "<u4").tobytes(), len(ids), (text or "").encode()))
    assert sorted(((r[0], bytes(r[1]), r[2], bytes(r[3])) for r in got), key=str) == sorted(expected, key=str)
    assert decode(encode(documents([]), file), file).count() == 0
