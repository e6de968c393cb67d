"""Ranked lexical search: the best documents for each of a set of queries.

A document is a vector of impacts: for each of its terms, how much the term's
frequency counts given the document's length.  A query is a vector of its
terms' weights, and the score is their product.  Both sides share the weight
(each gets its square root), which leaves products as they are and makes vector
lengths say more.

Documents are put in buckets by length, longest first.  By Cauchy and Schwarz no
document can score more than its own length times the query's, so a query skips
each bucket, and with it all shorter ones, whose longest document is too short to
reach its best results so far.  Inside a bucket the query's heaviest coordinates
are multiplied first; the rest of a document can add at most the product of the
remaining lengths, which rules out most others.  Only documents that pass are
scored, in whole numbers.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.assembly import stage

#: Term counts that a task searches together, documents of a bucket at first, and queries that share one pass over the documents.
BLOCK, BUCKET, QUERIES = 2_000_000, 1024, 2048
#: Share of a query's squared length in its heaviest coordinates, which are multiplied first.
HEAVY = 0.7
#: Turns UTF-8 text into terms between spaces: capitals A-Z become small, other ASCII but digits and letters a space.
TO_TERMS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: str | None) -> list[bytes]:
    """Runs of letters and digits; every character beyond ASCII counts as one."""
    return (text or "").encode().translate(TO_TERMS).split()


def impact(tf: np.ndarray, m: np.ndarray) -> np.ndarray:
    """How much ``tf`` occurrences count in a document of relative length ``m`` (100 on average)."""
    return (1_000_000_000 * tf) // (1000 * tf + 20 * m)


class QuerySet:
    """Queries with the terms that occur in them, numbered."""

    def __init__(self, rows: list[tuple[int, str | None]]):
        self.ids = [i for i, _ in rows]
        found = [sorted(set(terms(text))) for _, text in rows]
        self.numbers = {t: i for i, t in enumerate(sorted({t for ts in found for t in ts}))}
        self.terms = [np.array([self.numbers[t] for t in ts], np.int64) for ts in found]


def _query_sets(queries: DataFrame, id_column: str, text_column: str) -> Iterator[QuerySet]:
    """The queries in sets of at most ``QUERIES``, so that few are held at a time."""
    held: list[tuple[int, str | None]] = []
    rows = queries.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id is not null")
    for row in rows.distinct().toLocalIterator():
        held.append((row[0], row[1]))
        if len(held) == QUERIES:
            yield QuerySet(held)
            held = []
    if held:
        yield QuerySet(held)


def _count(numbers: dict[bytes, int]):
    """Each document's length and its counts of the queries' terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, which, counts = [], [], []
            for text in batch.column(1):
                found = terms(text.as_py())
                tf = Counter(map(numbers.get, found))
                tf.pop(None, None)
                lengths.append(len(found))
                which.append(np.fromiter(tf.keys(), np.int32, len(tf)).tobytes())
                counts.append(np.fromiter(tf.values(), np.int32, len(tf)).tobytes())
            yield pa.record_batch(
                [batch.column(0), pa.array(lengths, pa.int64()), pa.array(which, pa.binary()), pa.array(counts, pa.binary())],
                names=["doc_id", "n", "terms", "tf"],
            )

    return run


def _holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents of a task hold each term."""
    held = np.zeros(0, np.int64)
    for batch in batches:
        found = np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int32))
        total = np.zeros(max(len(found), len(held)), np.int64)
        total[: len(held)] += held
        total[: len(found)] += found
        held = total
    terms = np.flatnonzero(held)
    yield pa.record_batch({"term": terms, "df": held[terms]})


class Buckets:
    """Documents of one block, longest vector first, with a list of holders for each term."""

    def __init__(self, ids: np.ndarray, m: np.ndarray, lengths: np.ndarray, terms: np.ndarray, tf: np.ndarray, weights: np.ndarray):
        docs = np.repeat(np.arange(len(ids)), lengths)
        impacts = impact(tf, m[docs])
        norms = np.sqrt(np.bincount(docs, weights[terms] * impacts.astype(float) ** 2, len(ids)))
        order = np.lexsort((ids, -norms))
        place = np.empty(len(ids), np.int64)
        place[order] = np.arange(len(ids))
        self.ids, self.norms = ids[order], norms[order]
        docs = place[docs]
        by_term = np.lexsort((docs, terms))
        self.docs, self.impacts = docs[by_term], impacts[by_term]
        self.starts = np.searchsorted(terms[by_term], np.arange(len(weights) + 1))

    def holders(self, term: int, start: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
        """Places from ``start`` to ``stop`` of documents with the term, counted from ``start``, and its impacts there."""
        a, b = self.starts[term], self.starts[term + 1]
        a, b = a + np.searchsorted(self.docs[a:b], (start, stop))
        return self.docs[a:b] - start, self.impacts[a:b]

    def search(self, query: np.ndarray, weights: np.ndarray, k: int, ids: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best of this block and of the results so far, ties by id; ``query`` has the heaviest terms first."""
        shares = np.cumsum(weights[query])
        length = math.sqrt(shares[-1])
        heavy = int(np.searchsorted(shares, HEAVY * shares[-1])) + 1
        light_length = math.sqrt(max(0, shares[-1] - shares[heavy - 1]))
        start, size = 0, BUCKET
        while start < len(self.ids):
            least = scores[-1] if len(scores) == k else 1
            # Bounds are in floating point; the margin covers its rounding.
            if self.norms[start] * length * (1 + 1e-9) < least:
                break
            stop = min(start + size, len(self.ids))
            sums, squares = np.zeros(stop - start, np.int64), np.zeros(stop - start)
            for t in query[:heavy]:
                at, x = self.holders(t, start, stop)
                sums[at] += weights[t] * x
                squares[at] += weights[t] * x.astype(float) ** 2
            rest = np.sqrt(np.maximum(self.norms[start:stop] ** 2 * (1 + 1e-9) - squares, 0)) * light_length
            possible = sums + rest * (1 + 1e-9) + 1 >= least
            if possible.any():
                for t in query[heavy:]:
                    at, x = self.holders(t, start, stop)
                    passed = possible[at]
                    sums[at[passed]] += weights[t] * x[passed]
                passed = np.flatnonzero(possible & (sums >= least))
                ids, scores = np.append(ids, self.ids[start:stop][passed]), np.append(scores, sums[passed])
                order = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[order], scores[order]
            start, size = stop, size * 2 if len(scores) == k else size
        return ids, scores


def _search(queries: QuerySet, weights: np.ndarray, n_docs: int, n_terms: int, k: int):
    """The best documents of a task for each query."""
    heaviest_first = [q[np.argsort(-weights[q], kind="stable")] for q in queries.terms]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries.ids)
        held: list[pa.RecordBatch] = []

        def search() -> None:
            rows = pa.Table.from_batches(held)
            which = [np.frombuffer(x, np.int32) for x in rows.column("terms").to_pylist()]
            tf = np.frombuffer(b"".join(rows.column("tf").to_pylist()), np.int32).astype(np.int64)
            n = rows.column("n").to_numpy()
            # Python's whole numbers do not overflow here; 50 * n * N may.
            m = np.array([50 + 50 * x * n_docs // n_terms for x in n.tolist()], np.int64)
            buckets = Buckets(rows.column("doc_id").to_numpy(), m, np.array([len(x) for x in which]), np.concatenate(which).astype(np.int64), tf, weights)
            for i, query in enumerate(heaviest_first):
                if len(query):
                    best[i] = buckets.search(query, weights, k, *best[i])

        size = 0
        for batch in batches:
            held.append(batch)
            size += pc.sum(pc.binary_length(batch.column(2))).as_py() // 4
            if size >= BLOCK:
                search()
                held, size = [], 0
        if held:
            search()
        yield pa.record_batch({
            "item_id": np.repeat(np.arange(len(best)), [len(i) for i, _ in best]),
            "doc_id": np.concatenate([i for i, _ in best]), "score": np.concatenate([s for _, s in best]),
        })

    return run


def rank_documents(
    documents: DataFrame, items: DataFrame, k: int = 50, item_column: str = "item_id", id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of the ``k`` best documents for each item.

    Documents without a term of the item are left out, so an item may have
    fewer than ``k`` or none.  Equal scores go to the smaller id.  Texts that
    are null or empty have no terms.  Each row is a document of its own, also
    if its id or text repeats; rows with a null id count for the corpus's
    figures but are not returned.  Repeated items count once, and those with
    a null id are left out.  Items are sent to the tasks in sets of
    bounded number, each with one pass over the documents.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    out = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for queries in _query_sets(items, item_column, text_column):
        counts = stage(rows.mapInArrow(_count(queries.numbers), "doc_id long, n long, terms binary, tf binary"), "term_counts")
        n_docs, n_terms = counts.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        holders = counts.select("terms").mapInArrow(_holders, "term long, df long").groupBy("term").agg(F.sum("df").alias("df"))
        weights = np.zeros(len(queries.numbers), np.int64)
        # One row for each term of the queries at most.
        for term, df in holders.collect():
            weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
        found = (
            counts.where("doc_id is not null and length(terms) > 0")
            .mapInArrow(_search(queries, weights, n_docs, n_terms, k), "item_id long, doc_id long, score long")
        )
        place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
        names = F.array(*map(F.lit, queries.ids))
        best = found.where("score > 0").withColumn("rank", place).where(F.col("rank") <= k)
        out = out.unionByName(best.select(F.element_at(names, (F.col("item_id") + 1).cast("int")).alias("item_id"), "rank", "doc_id", "score"))
    return out
