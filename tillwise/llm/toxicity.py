"""How likely a text is toxic, by the labelled texts most like it.

Terms are words and their first letters, which also catch the forms of a stem.
Of these, only terms that stand much more often in texts of one label than of
the other are kept.  Texts are compared by the cosine of their TF-IDF weights
over these terms.  The labelled examples lie in an inverted index whose lists
are cut into blocks, each with its highest weight.  Blocks are searched in
order of the best score they could hold, until none can change the result, so
the nearest examples are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.assembly import stage

from .samples import bounded_sample
from .wordhash import WordHasher, chunks, string_bytes

STEMS = (4, 5, 6, 7)
MOST_TERMS = 4096
NEIGHBOURS, BLOCK = 15, 512
#: Bytes of text whose terms a task holds at once (a single longer text is taken whole), and rows that it returns at once.
TEXT_BYTES, ROWS_OUT = 1 << 18, 256

#: ASCII characters other than letters and digits end a word.
_BREAKS = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])
_SAME = np.arange(256, dtype=np.uint8)


def term_counts(texts: pa.Array, hasher: WordHasher, known: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct terms and their counts for each text; with ``known`` (sorted), only those."""
    texts = texts.cast(pa.large_string())
    if known is not None:
        maybe = np.zeros(1 << 20, bool)
        maybe[known >> np.uint64(44)] = True
    for start, stop in chunks(texts, TEXT_BYTES):
        word, text, *stems = hasher.words(*string_bytes(pc.utf8_lower(texts.slice(start, stop - start))), STEMS)
        terms, owner = [], []
        for column in (word, *stems):
            keep = column > 0 if known is None else maybe[column >> np.uint64(44)]
            terms.append(column[keep])
            owner.append(text[keep])
        terms, owner = np.concatenate(terms), np.concatenate(owner)
        if known is not None and len(known):
            at = np.minimum(np.searchsorted(known, terms), len(known) - 1)
            terms, owner = terms[known[at] == terms], owner[known[at] == terms]
        order = np.argsort(owner, kind="stable")
        for part in np.split(terms[order], np.searchsorted(owner[order], np.arange(1, stop - start))):
            yield np.unique(part, return_counts=True)


@dataclass
class ExampleIndex:
    """Labelled examples by term, with what is needed to weigh and search them."""

    terms: np.ndarray
    rarity: np.ndarray
    ids: np.ndarray
    toxic: np.ndarray
    importance: np.ndarray
    #: Rate of label 1 over all examples, and over those without any of the terms.
    rate: float
    rate_without: float
    #: By term and block: where its entries start, and the highest weight among them.
    starts: np.ndarray
    highest: np.ndarray
    example: np.ndarray
    weight: np.ndarray

    def vector(self, terms: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the terms and their TF-IDF weights, of length 1 together."""
        at = np.searchsorted(self.terms, terms)
        weight = (1 + np.log(counts)) * self.rarity[at]
        return at, weight / np.sqrt((weight**2).sum())

    def nearest(self, at: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The examples with the highest cosine, at most ``NEIGHBOURS``, and their cosines."""
        most = weight @ self.highest[at]
        found, score, last = np.zeros(0, np.int64), np.zeros(0), 0.0
        for block in np.argsort(-most, kind="stable"):
            if most[block] <= 0 or (len(found) == NEIGHBOURS and most[block] < last - 1e-9):
                break
            here = np.zeros(BLOCK)
            for t, w in zip(at, weight):
                a, b = self.starts[t, block], self.starts[t, block + 1]
                here[self.example[a:b] - block * BLOCK] += w * self.weight[a:b]
            some = np.flatnonzero(here)
            found, score = np.append(found, some + block * BLOCK), np.append(score, here[some])
            order = np.lexsort((found, -score))[:NEIGHBOURS]
            found, score = found[order], score[order]
            last = score[-1] if len(score) else 0.0
        return found, score

    def judge(self, terms: np.ndarray, counts: np.ndarray) -> tuple[float, list[dict]]:
        """Score and the examples that it rests on most."""
        if not len(terms):
            return self.rate_without, []
        found, score = self.nearest(*self.vector(terms, counts))
        vote = score * self.importance[found]
        likely = (float(vote @ self.toxic[found]) + self.rate) / (float(vote.sum()) + 1)
        evidence = [{"doc_id": int(self.ids[i]), "toxic": int(self.toxic[i]), "cosine": float(s)} for i, s in zip(found[:3], score)]
        return likely, evidence


def learn_examples(documents: DataFrame, labels: DataFrame, sample: int = 3000) -> ExampleIndex:
    """An index of about ``sample`` labelled documents of each label at most.

    ``documents`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``toxic``.  Rows with a null text or label are left out.  Terms are chosen
    by their frequency under both labels in the sample.  The clean examples
    count for as many as they stand for, so scores keep the true rates.
    """
    labels = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = bounded_sample(labels, "toxic", "doc_id", sample)
    # The sample's ids are few, whatever the number of labels, so texts need not be shuffled to meet them.
    rows = documents.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = stage(rows.select("doc_id", "text", "toxic", "group_rows"), "labelled_examples")

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            toxic = batch.column(2).to_numpy()
            found = [t for t, _ in term_counts(batch.column(1), hasher)]
            for label in (0, 1):
                own = [t for t, x in zip(found, toxic) if x == label]
                if own:
                    terms, n = np.unique(np.concatenate(own), return_counts=True)
                    yield pa.record_batch({"term": terms.view(np.int64), "toxic": np.full(len(n), label), "n": n.astype(np.int64)})

    sizes = {r.toxic: r.n for r in rows.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    clean, bad = max(sizes.get(0, 0), 1), max(sizes.get(1, 0), 1)
    n = rows.mapInArrow(frequencies, "term long, toxic long, n long").groupBy("term").agg(
        F.sum(F.expr("if(toxic = 1, n, 0)")).alias("a"), F.sum(F.expr("if(toxic = 0, n, 0)")).alias("b")
    )
    chi = F.expr(f"({clean + bad}D * pow(a * {clean}D - b * {bad}D, 2)) / ({bad}D * {clean} * (a + b) * ({clean + bad}D - a - b + 0.5))")
    apart = F.expr(f"greatest((a + 0.5) / {bad} / ((b + 0.5) / {clean}), (b + 0.5) / {clean} / ((a + 0.5) / {bad}))")
    kept = n.withColumn("chi", chi).where((F.col("chi") >= 25) & (apart >= 4)).orderBy(F.desc("chi"), "term").limit(MOST_TERMS).collect()
    terms = np.array([r.term for r in kept], np.int64).view(np.uint64)
    order = np.argsort(terms)
    terms, held = terms[order], np.array([r.a + r.b for r in kept], float)[order]

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            found = list(term_counts(batch.column(1), hasher, terms))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), batch.column(3),
                 pa.array([np.searchsorted(terms, t) for t, _ in found], pa.list_(pa.int64())),
                 pa.array([c for _, c in found], pa.list_(pa.int64()))],
                names=["doc_id", "toxic", "group_rows", "terms", "counts"],
            )

    # The sample's size bounds what comes back.
    kind = "doc_id long, toxic int, group_rows long, terms array<long>, counts array<long>"
    examples = rows.mapInArrow(vectors, kind).collect()
    return _index(terms, np.log((clean + bad + 1) / (held + 1)), examples, sizes)


def _index(terms: np.ndarray, rarity: np.ndarray, examples: list, sizes: dict[int, int]) -> ExampleIndex:
    stands_for = {r.toxic: r.group_rows / sizes[r.toxic] for r in examples}
    least = min(stands_for.values(), default=1.0)
    share = lambda rows: (sum(stands_for[1] for r in rows if r.toxic) + 0.1) / (sum(stands_for[r.toxic] for r in rows) + 1)
    # Neighbours in the index share their weightiest term, which keeps the blocks' bounds low.
    some = sorted((r for r in examples if r.terms), key=lambda r: (max(r.terms, key=lambda t: rarity[t]), r.doc_id))
    blocks = -(-len(some) // BLOCK)
    out = ExampleIndex(
        terms, rarity, np.array([r.doc_id for r in some], np.int64), np.array([r.toxic for r in some], np.int64),
        np.array([stands_for[r.toxic] / least for r in some]), share(examples), share([r for r in examples if not r.terms]),
        np.zeros((len(terms), blocks + 1), np.int64), np.zeros((len(terms), blocks)), np.zeros(0, np.int64), np.zeros(0),
    )
    entries = [out.vector(terms[r.terms], np.array(r.counts)) for r in some]
    if entries:
        term, weight = (np.concatenate(x) for x in zip(*entries))
        example = np.repeat(np.arange(len(some)), [len(t) for t, _ in entries])
        order = np.lexsort((example, term))
        term, out.example, out.weight = term[order], example[order], weight[order]
        place = term * (blocks + 1) + out.example // BLOCK
        out.starts = np.searchsorted(place, np.arange(len(terms) * (blocks + 1))).reshape(len(terms), blocks + 1)
        np.maximum.at(out.highest, (term, out.example // BLOCK), out.weight)
    return out


def score_toxicity(documents: DataFrame, index: ExampleIndex, text_column: str = "text") -> DataFrame:
    """``documents`` with ``toxicity`` (0 to 1) and ``evidence``, the nearest examples.

    A text without any of the index's terms, also an empty or null one, gets
    the rate of label 1 among examples without them.
    """

    kind = pa.list_(pa.struct([("doc_id", pa.int64()), ("toxic", pa.int32()), ("cosine", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for start in range(0, len(batch), ROWS_OUT):
                part = batch.slice(start, ROWS_OUT)
                texts = part.column(part.schema.get_field_index(text_column))
                found = [index.judge(*x) for x in term_counts(texts, hasher, index.terms)]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array([f[0] for f in found], pa.float64()), pa.array([f[1] for f in found], kind)],
                    names=[*part.schema.names, "toxicity", "evidence"],
                )

    rows = documents.drop("toxicity", "evidence")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(run, f"{fields}, toxicity double, evidence array<struct<doc_id:bigint,toxic:int,cosine:double>>")
