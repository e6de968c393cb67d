"""Which documents share most of their word n-grams, exactly and for all pairs.

Two documents link when the Jaccard similarity of their sets of word n-grams
reaches a threshold.  With all n-grams in one order, linked sets have some of
their first ones in common: if ``m`` is the most that one of them can lack, they
share ``k`` of the first ``m + k``.  So these are a set's signatures, and a
document that shares fewer than ``k`` with all others together links with none.

This is done twice.  First n-grams are in the order of their hashes, which takes
one look at each text and leaves out most documents.  For the rest the rarest
n-grams come first, so a passage that many texts share ties none together, and
those that still share enough form candidate groups.

Inside a group every pair is compared exactly, in blocks of bounded size.
Blocks are written once to the checkpoint folder, as sets of hashes, and the
tasks that compare two of them read them there.

Equal sets are one node of the graph throughout, known by a 64-bit hash, so
any number of copies costs one comparison.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.assembly import scratch_path, stage

from .components import components
from .warc import open_folder
from .wordhash import WordHasher, chunks, mix, string_bytes

#: Sets share signatures only with sets of similar size; the greatest of a band has so many times the n-grams of the least.
BAND_RATIO = 4
#: Signatures to share are about one in so many of the n-grams that linked sets share.
SHARE = 8
#: Most n-grams and most documents in one block of a candidate group.
BLOCK_GRAMS, BLOCK_DOCS = 1 << 18, 512
#: Counters for the frequency of n-grams, 8 bytes each.
SLOTS = 1 << 22
_STEP = np.uint64(0x9E3779B97F4A7C15)


@lru_cache
def size_bands(percent: int) -> np.ndarray:
    """Least set size of each band.  Linked sets lie in one band or in two that adjoin."""
    least = [1]
    while least[-1] < 1 << 40:
        least.append(max(least[-1] * BAND_RATIO, least[-1] * 100 // percent + 1))
    return np.array(least)


def gram_sets(texts: pa.Array, hasher: WordHasher, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's word n-grams.

    A text with fewer words has its whole sequence as one n-gram; one without
    words has none.
    """
    for start, stop in chunks(texts):
        word, text = hasher.words(*string_bytes(texts.slice(start, stop - start)))
        counts = np.bincount(text, minlength=stop - start)
        gram = word[: max(0, len(word) - words + 1)]
        for k in range(1, words):
            gram = gram * _STEP + word[k : len(word) - words + 1 + k]
        gram, ends = mix(gram), np.cumsum(counts)
        for n, end in zip(counts.tolist(), ends.tolist(), strict=True):
            if n >= words:
                yield np.unique(gram[end - n : end - words + 1])
            else:
                whole = np.full(min(n, 1), n, np.uint64)
                for k in range(end - n, end):
                    whole = mix(whole * _STEP + word[k])
                yield whole


def set_key(grams: np.ndarray) -> int:
    """A 64-bit hash of a whole set."""
    total = mix(np.array([mix(grams + _STEP).sum(dtype=np.uint64) + np.uint64(len(grams))]))
    return int(total.view(np.int64)[0])


def signatures(grams: np.ndarray, percent: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """Band, number of signatures that a linked set must share, and the signatures.

    ``grams`` are in an order that all sets have in common.  A set takes part in
    its own band and, if large enough to link with a larger set there, in the next.
    """
    size = len(grams)
    least = size_bands(percent)
    own = int(np.searchsorted(least, size, side="right")) - 1
    first = grams[: size * (100 - percent) // 100 + 1 + size * percent // (100 * SHARE)]
    # The smallest set that links with this one has the fewest signatures to share.
    need = 1 + -(-size * percent // 100) * percent // (100 * SHARE)
    for band in (own, own + 1):
        if band == own or 100 * size >= percent * least[band]:
            yield band, need, mix(first * np.uint64(2 * band + 3)).view(np.int64)


_SIGNATURES = "sig long, node long, rule long, doc long"
_SHARED = "node long, rule long, other long"


def _rules(sets: list[tuple[int, np.ndarray]], percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Signature, node, and needed number and band as one number, for each signature of the sets."""
    sig, node, rule = [np.zeros(0, np.int64)], [], []
    for key, grams in sets:
        for band, need, found in signatures(grams, percent):
            sig.append(found)
            node.append(key)
            rule.append(need * 128 + band)
    times = [len(found) for found in sig[1:]]
    return np.concatenate(sig), np.repeat(np.array(node, np.int64), times), np.repeat(np.array(rule, np.int64), times)


def _signature_rows(words: int, percent: int):
    """Per document a row with its set's key and, as ``-1 - rule``, size; for each new set its signatures."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        seen: set[int] = set()
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1)
            sets = gram_sets(texts, hasher, words)
            for start in range(0, len(ids), 512):
                keys, sizes, new = [], [], []
                for _, grams in zip(range(min(512, len(ids) - start)), sets):
                    key = set_key(grams)
                    keys.append(key)
                    sizes.append(len(grams))
                    if len(grams) and key not in seen:
                        seen.add(key)
                        new.append((key, grams))
                sig, node, rule = _rules(new, percent)
                keys = np.array(keys, np.int64)
                # Copies have one key, so their rows are dealt out by place as well.
                place = mix(keys.view(np.uint64) + np.arange(start, start + len(keys), dtype=np.uint64)).view(np.int64)
                yield pa.record_batch(
                    {
                        "sig": np.concatenate([place, sig]),
                        "node": np.concatenate([keys, node]),
                        "rule": np.concatenate([-1 - np.array(sizes, np.int64), rule]),
                        "doc": pa.concat_arrays([ids.slice(start, len(keys)).cast(pa.int64()), pa.nulls(len(sig), pa.int64())]),
                    }
                )

    return run


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by ``sig`` and ``node``: the document rows, and each signature that several nodes have.

    ``other`` is the document's id, or the least node with the signature.
    """
    # The last row is held back until the next shows whether another node has its signature.
    held, least, tied = np.zeros((3, 0), np.int64), 0, False
    for batch in batches:
        is_doc = batch.column(2).to_numpy() < 0
        if is_doc.any():
            docs = batch.filter(pa.array(is_doc))
            yield pa.record_batch([docs.column(1), docs.column(2), docs.column(3)], names=["node", "rule", "other"])
        rows = np.stack([batch.column(i).to_numpy()[~is_doc] for i in range(3)])
        rows = np.concatenate([held, rows], axis=1)
        if not rows.shape[1]:
            continue
        # Copies of a text in several tasks bring its signatures more than once.
        rows = rows[:, np.append(True, (rows[:2, 1:] != rows[:2, :-1]).any(axis=0))]
        sig, node, rule = rows
        same = np.append(False, sig[1:] == sig[:-1])
        start = np.maximum.accumulate(np.where(same, 0, np.arange(len(sig))))
        other = node[start]
        if held.shape[1]:
            other[start == 0], same[0] = least, tied
        keep = np.flatnonzero(same[:-1] | (sig[1:] == sig[:-1]))
        yield pa.record_batch({"node": node[keep], "rule": rule[keep], "other": other[keep]})
        held, least, tied = rows[:, -1:], other[-1], bool(same[-1])
    if tied:
        yield pa.record_batch({"node": held[1], "rule": held[2], "other": np.array([least])})


def _shared_signatures(rows: DataFrame) -> DataFrame:
    return rows.repartition("sig").sortWithinPartitions("sig", "node").mapInArrow(_shared, _SHARED)


def _enough(shared: DataFrame) -> DataFrame:
    """``node`` and ``rule`` where a node shares as many signatures as a linked one must."""
    return shared.groupBy("node", "rule").agg(F.count("*").alias("n")).where("n >= floor(rule / 128)").select("node", "rule")


def _linked(sets: list[np.ndarray], percent: int, apart: int = 0) -> np.ndarray:
    """Which pairs of sets reach the similarity, as a matrix.

    If ``apart`` is not 0, the sets before that place only meet those from it on.
    """
    n, size = len(sets), np.array([len(s) for s in sets])
    common = np.zeros((n, n), np.float32)
    if n <= 6:
        for i in range(n):
            for j in range(i):
                if 100 * min(size[i], size[j]) >= percent * max(size[i], size[j]):
                    common[i, j] = common[j, i] = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
    else:
        _, gram, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        row = np.repeat(np.arange(n), size)[times[gram] > 1]
        gram = np.cumsum(times > 1)[gram[times[gram] > 1]] - 1
        order = np.argsort(gram, kind="stable")
        row, gram = row[order], gram[order]
        for first in range(0, int((times > 1).sum()), 2048):
            a, b = np.searchsorted(gram, [first, first + 2048])
            has = np.zeros((n, 2048), np.float32)
            has[row[a:b], gram[a:b] - first] = 1
            if apart:
                common[:apart, apart:] += has[:apart] @ has[apart:].T
            else:
                common += has @ has.T
        if apart:
            common[apart:, :apart] = common[:apart, apart:].T
    both = common.astype(np.int64)
    out = 100 * both >= percent * (size[:, None] + size[None, :] - both)
    np.fill_diagonal(out, False)
    if apart:
        out[:apart, :apart] = out[apart:, apart:] = False
    return out


def _sets(words: int):
    """The sets of candidate documents, as bytes, for rows whose text is that of their node."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            nodes, sets = batch.column(0).to_pylist(), gram_sets(batch.column(2), hasher, words)
            for start in range(0, len(nodes), 512):
                found = list(zip(range(start, min(start + 512, len(nodes))), sets))
                # Rows that share an id bring texts of other nodes along.
                found = [(i, grams.tobytes()) for i, grams in found if set_key(grams) == nodes[i]]
                if found:
                    at, grams = zip(*found)
                    rows = batch.select([0, 1]).take(pa.array(at))
                    yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(grams, pa.binary())], names=["node", "copies", "grams"])

    return run


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many n-grams of all sets fall into each slot."""
    count = np.zeros(SLOTS, np.int64)
    for grams in (g for b in batches for g in b.column(0)):
        np.add.at(count, (np.frombuffer(grams.as_buffer(), np.uint64) % np.uint64(SLOTS)).astype(np.int64), 1)
    slots = np.flatnonzero(count)
    yield pa.record_batch({"slot": slots, "n": count[slots]})


def _rarest(often: Broadcast, percent: int):
    """The signatures of each set with its rarest n-grams first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 512):
                sets = []
                for key, data in zip(batch.column(0).slice(start, 512).to_pylist(), batch.column(1).slice(start, 512)):
                    grams = np.frombuffer(data.as_buffer(), np.uint64)
                    order = np.argsort(often.value[(grams % np.uint64(SLOTS)).astype(np.int64)], kind="stable")
                    sets.append((key, grams[order]))
                sig, node, rule = _rules(sets, percent)
                yield pa.record_batch({"sig": sig, "node": node, "rule": rule, "doc": pa.nulls(len(sig), pa.int64())})

    return run


def _candidate_groups(sets: DataFrame, percent: int) -> DataFrame:
    """``node`` and ``component`` of candidate groups, between which no sets link.

    Frequencies are counts of hash slots, an array of fixed size; they only
    decide the order, so clashes cost time but lose no link.
    """
    slots = sets.select("grams").mapInArrow(_counts, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    often = np.zeros(SLOTS, np.int64)
    often[slots["slot"].to_numpy()] = slots["n"].to_numpy()
    often = sets.sparkSession.sparkContext.broadcast(often)
    rare = sets.select("node", "grams").mapInArrow(_rarest(often, percent), _SIGNATURES)
    shared = stage(_shared_signatures(rare), "rare")
    return components(shared.join(_enough(shared), ["node", "rule"]).select("node", "other"))


_BLOCKS = "component long, block int, file string, offset long, length long"


def _store(folder: str):
    """Writes the sets of rows sorted by component and block; returns where each block lies."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (b for b in batches if len(b))
        first = next(batches, None)
        if first is None:
            return
        store, path = open_folder(folder)
        name, rows, at, block = uuid.uuid4().hex, [], 0, None
        held: dict[int, tuple[int, bytes]] = {}
        with store.open_output_stream(f"{path}/{name}", compression=None) as file:

            def end_block() -> None:
                nonlocal at
                if held:
                    copies, sets = zip(*held.values())
                    head = [np.array(x, np.int64) for x in ([len(held)], list(held), copies, [len(s) // 8 for s in sets])]
                    data = b"".join((*(x.tobytes() for x in head), *sets))
                    file.write(data)
                    rows.append((*block, name, at, len(data)))
                    at += len(data)
                    held.clear()

            for batch in chain([first], batches):
                for component, number, node, copies, grams in zip(*(c.to_pylist() for c in batch.columns)):
                    if block != (component, number):
                        end_block()
                        block = component, number
                    held[node] = copies, grams
            end_block()
        if rows:
            yield pa.record_batch([pa.array(c) for c in zip(*rows)], schema=pa.schema(
                [("component", pa.int64()), ("block", pa.int32()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())]
            ))

    return run


def _links_between(node: np.ndarray, copies: np.ndarray, sets: list[np.ndarray], apart: int, percent: int) -> pa.RecordBatch | None:
    """Each node that links with another, one node of its class here, and the number of documents it links with."""
    linked = _linked(sets, percent, apart)
    root = np.arange(len(node))
    while True:  # the least index reachable; a block's longest path bounds the steps
        least = np.where(linked, root[None, :], len(node)).min(axis=1, initial=len(node))
        after = np.minimum(root, least)
        after = after[after]
        if (after == root).all():
            break
        root = after
    some = linked.any(axis=1)
    if not some.any():
        return None
    return pa.record_batch({"node": node[some], "other": node[root[some]], "links": (linked @ copies)[some].astype(np.int64)})


def _compare(folder: str, percent: int):
    """Links between the two blocks of each row, or inside one where both are the same."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)

        @lru_cache(4)
        def read(name: str, offset: int, length: int) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
            with store.open_input_file(f"{path}/{name}") as file:
                file.seek(offset)
                data = np.frombuffer(file.read(length), np.int64)
            n = int(data[0])
            node, copies, sizes = data[1:].reshape(-1)[: 3 * n].reshape(3, n)
            return node, copies, np.split(data[3 * n + 1 :].view(np.uint64), np.cumsum(sizes)[:-1])

        for row in (r for b in batches for r in b.to_pylist()):
            node, copies, sets = read(*(row[c] for c in ("file", "offset", "length")))
            apart = 0
            if row["block"] != row["block_2"]:
                apart = len(node)
                node_2, copies_2, sets_2 = read(*(row[c] for c in ("file_2", "offset_2", "length_2")))
                node, copies, sets = np.append(node, node_2), np.append(copies, copies_2), sets + sets_2
            if (out := _links_between(node, copies, sets, apart, percent)) is not None:
                yield out

    return run


def jaccard_components(
    documents: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` of every row of ``documents``.

    Texts are lower-cased (A-Z) and split at white space; two documents link
    when their sets of ``words``-word n-grams have ``percent`` similarity or
    more.  ``component_id`` is the least id reachable by links and
    ``n_links`` the number of other rows linked directly.  A text without
    words (or null) has no n-grams and links with nothing.  Repeated rows,
    and rows that share an id, are documents of their own.  Rows with a null
    id take part; if a component has no other ids, its id is null.  An empty
    table gives no rows.
    """
    docs = documents.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("text"))
    rows = _shared_signatures(docs.mapInArrow(_signature_rows(words, percent), _SIGNATURES))
    rows = stage(rows.select("node", "rule", F.when(F.col("rule") < 0, F.col("other")).alias("doc")), "signatures")

    members = rows.where("rule < 0").select("doc", "node", (-1 - F.col("rule")).alias("size"))
    classes = members.where("size > 0").groupBy("node").agg(
        F.min("doc").alias("least"), F.first("size").alias("size"), F.count("*").alias("copies")
    )
    links = _links(docs, rows.where("rule >= 0"), classes, words, percent)
    found = stage(links, "links")
    group = components(found.select("node", "other"))
    degree = found.groupBy("node").agg(F.sum("links").alias("links"))
    classes = classes.join(group, "node", "left").join(degree, "node", "left")
    ids = classes.where("component is not null").groupBy("component").agg(F.min("least").alias("component_id"))
    classes = classes.join(ids, "component", "left").select(
        "node",
        F.coalesce("component_id", "least").alias("component_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    return members.join(classes, "node", "left").select(
        F.col("doc").alias(id_column),
        F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc")).alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def _links(docs: DataFrame, shared: DataFrame, classes: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs of linked nodes that connect every component, with each node's links."""
    near = _enough(shared).select("node").distinct().join(classes, "node").select("node", "copies", F.col("least").alias("id"))
    texts = docs.join(near, F.col("doc").eqNullSafe(F.col("id"))).select("node", "copies", "text")
    sets = stage(texts.mapInArrow(_sets(words), "node long, copies long, grams binary"), "sets")

    groups = _candidate_groups(sets, percent).join(classes.select("node", "size"), "node")
    blocks = groups.groupBy("component").agg(
        F.ceil(F.greatest(F.sum("size") / BLOCK_GRAMS, F.count("*") / BLOCK_DOCS)).cast("int").alias("blocks")
    )
    groups = groups.join(blocks, "component").select("component", F.pmod(F.hash("node"), "blocks").alias("block"), "node")
    sets = groups.join(sets, "node").select("component", "block", "node", "copies", "grams")
    sets = sets.repartition("component", "block").sortWithinPartitions("component", "block")
    folder = scratch_path(docs.sparkSession, "blocks")
    store, path = open_folder(folder)
    store.create_dir(path, recursive=True)
    first = stage(sets.mapInArrow(_store(folder), _BLOCKS), "block_places")
    second = first.select("component", *(F.col(c).alias(f"{c}_2") for c in ("block", "file", "offset", "length")))
    pairs = first.join(second, "component").where("block <= block_2")
    # A row is small but stands for two blocks of texts, so rows are dealt out by number, which keeps them from being merged.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = pairs.repartition(tasks, "component", "block", "block_2").sortWithinPartitions("component", "block", "block_2")
    return pairs.mapInArrow(_compare(folder, percent), "node long, other long, links long")
