"""The ranked search equals a scan that scores every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from tillwise.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def found_terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def scan(docs, items, k):
    """Item, rank, document and score by scoring everything."""
    counts = [(i, Counter(found_terms(text))) for i, text in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc_id, c in counts:
            score = 0
            for t in set(found_terms(text)) & c.keys():
                m = 100 - 50 + 50 * c.total() * n_docs // n_terms
                score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
            if score > 0:
                scores.append((-score, doc_id))
        out += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def test_terms():
    text = "Ab-CÉ_9\x7f\x80x ½ ÀZ\x00\x1fq日本 `~a"
    assert [t.decode() for t in lexical_search.terms(text)] == found_terms(text)
    assert lexical_search.terms(None) == lexical_search.terms("...") == []


@pytest.mark.parametrize("k", [1, 7])
def test_equals_a_scan(spark, documents, monkeypatch, k):
    monkeypatch.setattr(lexical_search, "BUCKET", 4)
    monkeypatch.setattr(lexical_search, "QUERIES", 5)
    monkeypatch.setattr(lexical_search, "BLOCK", 200)
    chance = random.Random(k)
    words = [f"w{int(chance.paretovariate(0.7)) % 90}" for _ in range(300)]
    docs = [(i, " ".join(chance.choices(words, k=chance.choice([1, 5, 30, 200])))) for i in range(150)]
    # Ties, an empty and a null text, one without terms, and one that repeats a single word.
    docs += [(900 - i, "same w1 text") for i in range(12)] + [(1000, ""), (1001, None), (1002, "?!"), (1003, "w2 " * 5000)]
    items = [(i, " ".join(chance.choices(words, k=chance.choice([1, 4, 20])))) for i in range(12)] + [(50, "same TEXT"), (51, None), (52, "unheard")]
    table = spark.createDataFrame(items, "item_id long, text string")
    got = lexical_search.rank_documents(documents(docs).repartition(3), table.union(table), k)
    assert sorted(map(tuple, got.collect())) == scan(docs, items, k)


def test_empty_tables(spark, documents):
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert lexical_search.rank_documents(documents([]), items).count() == 0
    assert lexical_search.rank_documents(documents([(1, None)]), items).count() == 0
    assert lexical_search.rank_documents(documents([(1, "a")]), items.limit(0)).count() == 0
