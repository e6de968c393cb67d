"""The exact nearest vectors by inner product, with early stopping.

For each dimension the candidates' values are sorted.  A query reads all
these lists from its best end at once and scores every vector it meets.  No
vector further down can score more than the values just read allow, so the
search ends when that bound cannot beat the worst of the best found so far.

Candidates lie in blocks, each with its own lists.  A task takes a group of
queries through a few blocks, one after the other, and carries its best results
along, so later blocks end sooner.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK, QUERIES = 8192, 512
#: Entries first read from each list (twice as many each time after), and blocks that a task searches for a group of queries.
STEP, BLOCKS_A_TASK = 64, 4


def whole_numbers(batch: pa.RecordBatch) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """By dimension, the ids and ``floor(256 * x)`` of the vectors that take part."""
    out: dict[int, list] = {}
    for vec_id, vector in zip(batch.column(0).to_pylist(), batch.column(1)):
        if vec_id is None or not vector.is_valid or not len(vector) or vector.values.null_count:
            continue
        x = vector.values.to_numpy(zero_copy_only=False).astype(np.float64)
        if np.isfinite(x).all():
            out.setdefault(len(x), []).append((vec_id, np.floor(256 * x).astype(np.int64)))
    return {d: (np.array([i for i, _ in rows], np.int64), np.stack([x for _, x in rows])) for d, rows in out.items()}


def _pack(rows: int):
    """Blocks of at most ``rows`` vectors of one dimension, as bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}

        def blocks(d: int, least: int) -> Iterator[pa.RecordBatch]:
            ids, x = (np.concatenate(c) for c in zip(*held[d]))
            at = 0
            while len(ids) - at >= least:
                a, b = ids[at : at + rows], x[at : at + rows]
                yield pa.record_batch({"d": pa.array([d], pa.int32()), "ids": pa.array([a.tobytes()]), "x": pa.array([b.tobytes()])})
                at += rows
            held[d] = [(ids[at:], x[at:])]

        for batch in batches:
            for d, found in whole_numbers(batch).items():
                held.setdefault(d, []).append(found)
                if sum(len(i) for i, _ in held[d]) >= rows:
                    yield from blocks(d, rows)
        for d in held:
            yield from blocks(d, 1)

    return run


class SortedLists:
    """A block of candidates with its values sorted in every dimension."""

    def __init__(self, ids: np.ndarray, x: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.x = ids[order], x[order]
        self.down = np.argsort(-self.x, axis=0, kind="stable")
        self.highest = int(np.abs(self.x).max(initial=0))
        self.floats = self.x.astype(np.float64)

    def scores(self, rows: np.ndarray, q: np.ndarray) -> np.ndarray:
        """Inner products, in floating point where that is exact."""
        if self.highest * int(np.abs(q).max(initial=0)) * len(q) < 1 << 53:
            return (self.floats[rows] @ q.astype(np.float64)).astype(np.int64)
        return self.x[rows] @ q

    def best(self, query: int, q: np.ndarray, k: int, ids: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best of this block and of the results so far, ties by id."""
        n, dims = self.x.shape
        up, seen, axis = q < 0, np.zeros(n, bool), np.arange(dims)
        depth, step = 0, STEP
        while depth < n:
            to = min(depth + step, n)
            met = np.where(up, self.down[n - to : n - depth][::-1], self.down[depth:to])
            new = np.zeros(n, bool)
            new[met.ravel()] = True
            new &= ~seen
            seen |= new
            new = np.flatnonzero(new)
            new = new[self.ids[new] != query]
            found = self.scores(new, q)
            if len(found) > k:  # what scores less than the k-th of these is out
                high = found >= np.partition(found, len(found) - k)[len(found) - k]
                new, found = new[high], found[high]
            ids, scores = np.append(ids, self.ids[new]), np.append(scores, found)
            order = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[order], scores[order]
            bound = int(self.x[met[-1], axis] @ q)
            if len(ids) == k and bound < scores[-1]:
                break
            depth, step = to, step * 2
        return ids, scores


def _search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, best, queries = None, [], np.zeros(0, np.int64)

        def results() -> pa.RecordBatch:
            return pa.record_batch({
                "query_id": np.repeat(queries, [len(i) for i, _ in best]),
                "vec_id": np.concatenate([i for i, _ in best]), "score": np.concatenate([s for _, s in best]),
            })

        for batch in batches:
            for row in batch.to_pylist():
                if row["unit"] != group:
                    if best:
                        yield results()
                    group, queries = row["unit"], np.frombuffer(row["query_ids"], np.int64)
                    best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
                q = np.frombuffer(row["q"], np.int64).reshape(len(queries), row["d"])
                lists = SortedLists(np.frombuffer(row["ids"], np.int64), np.frombuffer(row["x"], np.int64).reshape(-1, row["d"]))
                best = [lists.best(int(i), v, k, *b) for i, v, b in zip(queries, q, best)]
        if best:
            yield results()

    return run


def nearest_vectors(vectors: DataFrame, queries: Column, k: int = 5, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k`` best candidates of each query.

    Vectors are turned into ``floor(256 * x)``.  ``queries`` is the condition
    that picks the query rows; candidates are all rows but those with the
    query's own id.  Equal scores go to the smaller id.  Vectors that are
    null or empty, or hold a null or non-finite component, take no part, and
    vectors only meet others of their length.  Rows that repeat an id and
    vector count once.  Fewer than ``k`` candidates are all returned.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("v"), queries.alias("is_query"))
    rows = rows.where("id is not null").distinct()

    def packed(rows: DataFrame, size: int) -> DataFrame:
        tasks = -(-rows.count() // size)
        return rows.select("id", "v").repartition(max(1, tasks)).mapInArrow(_pack(size), "d int, ids binary, x binary")

    blocks, asked = packed(rows, BLOCK), packed(rows.where("is_query"), QUERIES)
    asked = asked.select("d", F.col("ids").alias("query_ids"), F.col("x").alias("q"), F.xxhash64("ids").alias("query_group"))
    # Both sides are blocks of many vectors: each group of queries meets each block once.
    parts = -(-rows.count() // (BLOCK * BLOCKS_A_TASK)) or 1
    part = F.pmod(F.xxhash64("ids"), F.lit(parts))
    pairs = asked.join(blocks, "d").withColumn("unit", F.xxhash64("query_group", part)).repartition("unit").sortWithinPartitions("unit")
    found = pairs.mapInArrow(_search(k), "query_id long, vec_id long, score long").distinct()
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
