"""The similarity join links the pairs that a comparison of all pairs finds."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tillwise.llm import jaccard_join
from tillwise.llm.jaccard_join import jaccard_components, signatures


def expected(rows, words, percent):
    sets = []
    for _, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        grams = {tuple(w[i : i + words]) for i in range(len(w) - words + 1)} if len(w) >= words else {tuple(w)}
        sets.append(grams if w else set())
    n, least, links = len(rows), [r[0] for r in rows], [0] * len(rows)
    near = []
    for i in range(n):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                near.append((i, j))
                links[i] += 1
                links[j] += 1
    for _ in range(n):
        for i, j in near:
            least[i] = least[j] = min(least[i], least[j])
    return sorted((r[0], len(s), c, k) for r, s, c, k in zip(rows, sets, least, links))


def edited(rng, words, edits):
    out = list(words)
    for _ in range(edits):
        out[rng.randrange(len(out))] = f"new{rng.randrange(10**6)}"
    return " ".join(out)


@pytest.mark.parametrize("words, percent, block", [(4, 85, 512), (5, 80, 512), (4, 85, 3)])
def test_links_of_edited_copies(documents, monkeypatch, words, percent, block):
    """With three sets a block, most links lie between blocks."""
    monkeypatch.setattr(jaccard_join, "BLOCK_DOCS", block)
    rng = random.Random(words)
    rows = []
    for size in (3, 8, 12, 20, 45, 130, 400):
        for _ in range(3):
            base = [f"w{rng.randrange(5000)}" for _ in range(size)]
            for edits in (0, 0, 0, 1, 1, 2, 3, 5):
                rows.append((len(rows), edited(rng, base, edits if edits * 8 <= size else 0)))
    line = "this line stands in many texts of every kind"
    rows += [(len(rows) + i, f"{line}\nand w{i} x{i} y{i}") for i in range(40)]
    rng.shuffle(rows)
    got = jaccard_components(documents(rows), words, percent).collect()
    assert sorted(map(tuple, got)) == expected(rows, words, percent)


def test_odd_rows(documents):
    # The no-break space of row 5 ends no word.
    long = " ".join(str(i) for i in range(30000))
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "A b"), (5, "a\u00a0b"), (6, "a  B\n"), (7, long), (8, long + " end"), (9, "a b"), (10, "b a")]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in jaccard_components(documents(rows), 4, 85).collect()}
    assert got == {
        1: (0, 1, 0), 2: (0, 2, 0), 3: (0, 3, 0), 4: (1, 4, 2), 5: (1, 5, 0), 6: (1, 4, 2),
        7: (29997, 7, 1), 8: (29998, 7, 1), 9: (1, 4, 2), 10: (1, 10, 0),
    }


def test_repeated_ids_and_no_rows(documents):
    rows = [(1, "one two three four five"), (1, "other words here for the same id"), (2, "one two three four five"), (None, "x y z")]
    got = sorted(map(tuple, jaccard_components(documents(rows), 4, 85).collect()), key=str)
    assert got == [(1, 2, 1, 1), (1, 4, 1, 0), (2, 2, 1, 1), (None, 1, None, 0)]
    assert jaccard_components(documents([])).count() == 0


@pytest.mark.parametrize("percent", [80, 85])
def test_linked_sets_share_enough_signatures(percent):
    """Each pair alone, so that no other set's signatures help."""
    rng = np.random.default_rng(percent)
    for _ in range(20000):
        n = int(rng.integers(4, 40))
        grams = np.unique(rng.integers(0, 1 << 64, n + n * (100 - percent) // percent, np.uint64))
        one, other = grams[np.sort(rng.permutation(len(grams))[:n])], grams
        found = [{band: (need, set(s.tolist())) for band, need, s in signatures(x, percent)} for x in (one, other)]
        both = found[0].keys() & found[1].keys()
        assert any(len(found[0][b][1] & found[1][b][1]) >= max(found[0][b][0], found[1][b][0]) for b in both)


def test_empty_partitions_are_no_signatures():
    rng = np.random.default_rng(1)
    seen: set[int] = set()
    for n in [*range(1, 30), 300, 3000] * 20:
        own = {int(x) for _, _, s in signatures(np.unique(rng.integers(0, 1 << 64, n, np.uint64)), 80) for x in s}
        assert seen.isdisjoint(own)
        seen |= own


def test_signatures_are_few():
    """They are sorted and shuffled, so there must be fewer of them than n-grams."""
    rng = np.random.default_rng(2)
    for n in (50, 330, 2000, 13000):
        grams = np.unique(rng.integers(0, 1 << 64, n, np.uint64))
        assert sum(len(s) for _, _, s in signatures(grams, 80)) < 0.7 * n


@pytest.mark.parametrize("size", [1, 2, 3, 100])
def test_shared_signatures_across_batches(size):
    """Copies of one node share nothing; a signature's nodes meet wherever a batch ends."""
    rows = [(1, 5), (1, 5), (2, 4), (2, 4), (2, 6), (2, 7), (2, 7), (3, 8), (4, 1), (4, 9)]
    sig, node = (pa.array(c, pa.int64()) for c in zip(*rows))
    table = pa.table({"sig": sig, "node": node, "rule": pa.array([128] * len(rows)), "doc": pa.nulls(len(rows), pa.int64())})
    got = [tuple(r.values()) for b in jaccard_join._shared(iter(table.to_batches(size))) for r in b.to_pylist()]
    assert got == [(4, 128, 4), (6, 128, 4), (7, 128, 4), (1, 128, 1), (9, 128, 1)]
