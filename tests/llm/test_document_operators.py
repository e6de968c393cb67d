"""Toxicity, language, quality rules, mixing and vector search on rows made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tillwise.llm.language import detect_language, learn_profiles
from tillwise.llm.mixing import mix_sources
from tillwise.llm.quality_rules import judge_quality
from tillwise.llm.toxicity import NEIGHBOURS, learn_examples, score_toxicity, term_counts
from tillwise.llm.vector_search import SortedLists, nearest_vectors
from tillwise.llm.wordhash import WordHasher

COMMON = "the of and to in is that it was for on are as with his they at be this have from".split()


def made_up(rng, insults=0):
    words = rng.choices(COMMON, k=60) + [f"w{rng.randrange(900)}" for _ in range(20)]
    words += rng.choices(["badword", "nastyword", "vileling", "vilelich"], k=insults)
    rng.shuffle(words)
    return " ".join(words)


def test_terms_are_counted_in_small_parts():
    """However many texts arrive at once, little of them is hashed at a time, and each text's terms stay its own."""
    sizes = []

    class Watched(WordHasher):
        def words(self, data, *others):
            sizes.append(len(data))
            return super().words(data, *others)

    texts = [f"Word{i} another {i} " * 500 for i in range(300)]
    together = list(term_counts(pa.array(texts), Watched()))
    assert max(sizes) <= 1 << 18 < sum(sizes)
    alone = [next(term_counts(pa.array([t]), WordHasher())) for t in texts]
    assert all((a == b).all() for x, y in zip(together, alone, strict=True) for a, b in zip(x, y, strict=True))


def test_toxicity(spark, documents):
    rng = random.Random(1)
    rows = [(i, made_up(rng, 4 if i % 8 == 0 else 0)) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 8 == 0)) for i in range(300)] + [(301, None), (None, 1)], "doc_id long, toxic int")
    index = learn_examples(documents(rows), labels)
    vectors = [index.vector(index.terms[np.sort(rng.sample(range(len(index.terms)), 3))], np.array([1, 2, 1])) for _ in range(20)]
    for at, weight in vectors:  # blocks left out change nothing
        every = np.zeros(len(index.ids))
        for t, w in zip(at, weight):
            a, b = index.starts[t, 0], index.starts[t, -1]
            every[index.example[a:b]] += w * index.weight[a:b]
        assert np.allclose(index.nearest(at, weight)[1], np.sort(every[every > 0])[::-1][:NEIGHBOURS])
    odd = [(900, None), (901, ""), (902, "x" * 10**5)]
    got = {r.doc_id: r.toxicity for r in score_toxicity(documents(rows[300:] + odd), index).collect()}
    assert all((got[i] >= 0.3) == (i % 8 == 0) for i in range(300, 400))
    assert all(0 <= got[i] < 0.3 for i in (900, 901, 902))
    nothing = learn_examples(documents([]), labels)
    assert score_toxicity(documents(odd), nothing).count() == 3


def test_language(documents):
    texts = {"en": "the weather was nice and they went there with this thing", "de": "das wetter war schön und sie gingen nicht mit der sache dorthin", "fr": "le temps était beau et ils sont allés là avec cette chose"}
    learned = learn_profiles(documents([(i, t, lang) for i, (lang, t) in enumerate(texts.items())] + [(9, "x", None)]))
    rows = [(1, "they were there with the thing"), (2, "nicht mit dem wetter und der sache"), (3, "avec cette chose là"), (4, None), (5, "12 34 !"), (5, "")]
    got = [(r.doc_id, r.lang_pred) for r in detect_language(documents(rows), learned).collect()]
    assert sorted(got) == [(1, "en"), (2, "de"), (3, "fr"), (4, "und"), (5, "und"), (5, "und")]
    assert detect_language(documents(rows), learn_profiles(documents([]))).select("lang_pred").distinct().count() == 1


def test_quality(documents):
    rng = random.Random(3)
    plain = [" ".join(f"w{rng.randrange(10**6)}x" for _ in range(n)) for n in (19, 20, 300)]
    again = " ".join(f"a{i}" for i in range(10))
    rows = [(i, t) for i, t in enumerate([*plain, f"{plain[2]}\n{again}\n{again}\n \n", None, "", "ab " * 5000, "a### " + "b$$$ " * 40])]
    got = {r.doc_id: r for r in judge_quality(documents(rows)).collect()}
    assert [got[i].kept for i in range(8)] == [False, True, True, True, False, False, False, False]
    assert (got[3].n_words, got[3].n_dup_lines, got[3].n_repeat_words) == (320, 1, 20)
    assert (got[6].n_repeat_words, got[7].n_symbols, got[4].n_words) == (5000, 123, 0)
    assert judge_quality(documents([])).count() == 0


def test_scripts_without_capitals_have_letters(documents):
    scripts = {"Arabic": 0x627, "Hebrew": 0x5D0, "Hindi": 0x915, "Thai": 0xE01, "Chinese": 0x4E00, "Korean": 0xAC00}
    rows = [(i, " ".join(chr(first + k % 20) + chr(first + k // 2) for k in range(40))) for i, first in enumerate(scripts.values())]
    got = {r.doc_id: r.broken_rule for r in judge_quality(documents([*rows, (9, " ".join(map(str, range(100, 140))))])).collect()}
    assert got == dict.fromkeys(range(len(rows))) | {9: "no_letters"}


def test_mixing_keeps_to_the_weights(documents):
    weights = {"a": 5, "b": 3, "c": 2}
    rows = [(i, "t", "en", "abc"[i % 3]) for i in range(3000)] + [(9000, "t", "en", None)]
    mixed = mix_sources(documents(rows), weights, block=4)
    got = sorted((r.mix_position, r.doc_id, r.source) for r in mixed.collect())
    assert sorted(d for _, d, _ in got) == sorted(r[0] for r in rows)
    assert len({p for p, _, _ in got}) == len(got)
    slots = {p // 4: s for p, _, s in got}
    seen = Counter()
    for slot in range(300):  # no source of the three has run out yet
        seen[slots.get(slot)] += 1
        assert all(abs(seen[s] - (slot + 1) * w / 11) < 1 for s, w in weights.items())
    assert mix_sources(documents([])).count() == 0


@pytest.mark.parametrize("ties", [False, True])
def test_vectors_equal_a_full_search(spark, ties):
    rng = np.random.default_rng(5)
    x = rng.integers(-2, 3, (600, 6)) / 2 if ties else rng.normal(size=(600, 6))
    rows = [(i, [float(v) for v in r]) for i, r in enumerate(x)]
    odd = [(600, None), (650, [1.0, None]), (700, [float("nan")] * 6), (750, []), (800, [1.0, 2.0]), (850, [1.0, 2.0])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in nearest_vectors(df, F.col("vec_id") % 50 == 0).collect()}
    whole = np.floor(256 * x.astype(np.float32).astype(float)).astype(int)
    expected = {(800, 1): (850, 256 * 256 * 5), (850, 1): (800, 256 * 256 * 5)}
    for q in range(0, 600, 50):
        best = sorted((-int(whole[i] @ whole[q]), i) for i in range(600) if i != q)[:5]
        expected |= {(q, k): (i, -s) for k, (s, i) in enumerate(best, 1)}
    assert got == expected


def test_search_stops_early():
    x = np.arange(6000).reshape(-1, 2)
    lists = SortedLists(np.arange(3000), x)
    lists.x = np.where(np.arange(3000)[:, None] < 2000, -(10**9), x)  # what is never read may hold anything
    none = np.zeros(0, np.int64)
    assert lists.best(-1, np.array([1, 1]), 2, none, none)[0].tolist() == [2999, 2998]
