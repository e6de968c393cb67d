"""The tree of beginnings that conversations share.

Conversations that start with the same turns can share the work for them: a
batch that is ordered by this tree computes each shared beginning once.  The
tree has a node for every distinct beginning, with how many conversations pass
it, how many branches lead on, and how much text is saved by sharing.

Turns are replaced by numbers from a dictionary of all distinct turns, and equal
conversations by one row.  The rest is dealt into ranges of this order, and each
range builds ternary search trees of bounded size: the middle conversation goes
in first, then the middle of each half, which keeps a tree balanced.  Only
beginnings shared across the border of two trees have nodes in both; these are
added up at the end.  For that, each tree is told how many turns it has in common
with its neighbours.

One conversation is held as 12 bytes a turn by one task; nothing else is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.assembly import stage

#: A turn in a packed conversation: its number in the dictionary and the bytes of its text.
TURN = np.dtype([("number", ">u8"), ("size", ">u4")])
#: Turns of a tree (a single longer conversation makes one alone), and conversation ids that a row lists, at most.
TREE, LISTED = 20_000, 50_000
FOLLOWERS, LONGEST_OPENING = 5, 8


def pack_conversations(turns: DataFrame, conv_column: str = "conv_id", turn_column: str = "turn") -> DataFrame:
    """``conv_id`` and ``turns``, its turns in order, each as :data:`TURN`.

    A null turn number goes first; equal numbers are ordered by a digest of
    role and text.  Null roles and texts are empty ones.  Rows with a null
    conversation id are left out.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    rows = turns.where(F.col(conv_column).isNotNull()).select(
        F.col(conv_column).cast("long").alias("conv_id"),
        F.col(turn_column).cast("long").alias("turn"),
        F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(" "), role, text), 256)).alias("digest"),
        F.octet_length(text).alias("size"),
    )
    known = stage(rows.groupBy("digest").agg(F.first("size").alias("size")).withColumn("number", F.monotonically_increasing_id()), "turns")
    code = F.concat(F.lpad(F.hex("number"), 16, "0"), F.lpad(F.hex("size"), 8, "0"))
    rows = rows.select("conv_id", "turn", "digest").join(known.select("digest", code.alias("code")), "digest")
    # The list holds 24 characters a turn, not its text.
    place = F.struct(F.col("turn").isNotNull().alias("placed"), F.coalesce("turn", F.lit(0)).alias("turn"), "digest", "code")
    in_order = F.array_sort(F.collect_list(place))
    return rows.groupBy("conv_id").agg(F.unhex(F.array_join(F.transform(in_order, lambda t: t.code), "")).alias("turns"))


def with_shared_openings(turns: DataFrame) -> DataFrame:
    """Packed conversations in which groups of five neighbours share openings of different lengths.

    The first ``h`` turns of conversation ``c`` are replaced by those of
    ``c - c % 5``, ``h`` being the CRC-32 of ``c`` in decimal, modulo 9.  A
    shorter or missing first conversation gives what it has.
    """
    own = stage(pack_conversations(turns), "conversations")
    width = TURN.itemsize
    first = own.where(F.col("conv_id") % FOLLOWERS == 0).select(
        F.col("conv_id").alias("first_id"), F.substring("turns", 1, width * LONGEST_OPENING).alias("opening")
    )
    taken = (F.crc32(F.col("conv_id").cast("string").cast("binary")) % (LONGEST_OPENING + 1) * width).cast("int")
    opening = F.coalesce(F.substring(F.col("opening"), F.lit(1), taken), F.lit(b""))
    rest = F.substring(F.col("turns"), taken + 1, F.length("turns"))
    joined = own.join(first, F.col("conv_id") - F.col("conv_id") % FOLLOWERS == F.col("first_id"), "left")
    return joined.select("conv_id", F.concat(opening, rest).alias("turns"))


def _list_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fuses neighbouring rows of equal conversations into one that lists their ids."""
    turns, ids = None, []

    def row() -> pa.RecordBatch:
        listed = ",".join(map(str, ids))
        return pa.record_batch({"turns": pa.array([turns], pa.binary()), "least": [ids[0]], "n": [len(ids)], "ids": [listed]})

    for batch in batches:
        for found, conv_id in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if ids and (found != turns or len(ids) >= LISTED):
                yield row()
                ids = []
            turns = found
            ids.append(conv_id)
    if ids:
        yield row()


def in_common(a: bytes, b: bytes) -> int:
    """How many turns two packed conversations start with in common."""
    n = min(len(a), len(b)) // TURN.itemsize
    differ = np.flatnonzero(np.frombuffer(a, TURN, n) != np.frombuffer(b, TURN, n))
    return int(differ[0]) if len(differ) else n


def _borders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns that each range has in common with the one before and after it; -1 without one."""
    for batch in batches:
        rows = batch.to_pylist()
        yield pa.record_batch({
            "range": pa.array([r["range"] for r in rows], pa.int32()),
            "before": pa.array([-1 if r["before"] is None else in_common(r["before"], r["first"]) for r in rows], pa.int32()),
            "after": pa.array([-1 if r["after"] is None else in_common(r["last"], r["after"]) for r in rows], pa.int32()),
        })


class TernaryTree:
    """A ternary search tree over the conversations of one range, given in order.

    Node ``i`` has a turn, smaller and greater turns at the same depth in
    ``less`` and ``more``, and the turn that follows in ``next``; 0 is none.
    Node 0 is the root, the beginning without turns.
    """

    def __init__(self, conversations: list[bytes]):
        self.turn, self.size, self.depth, self.parent = [0], [0], [0], [0]
        self.less, self.more, self.next = [0], [0], [0]
        #: The conversation that ends at a node.
        self.end: dict[int, int] = {}
        halves = [(0, len(conversations))]
        while halves:
            start, stop = halves.pop()
            if start < stop:
                middle = (start + stop) // 2
                self._insert(middle, np.frombuffer(conversations[middle], TURN))
                halves += [(start, middle), (middle + 1, stop)]

    def _insert(self, which: int, turns: np.ndarray) -> None:
        above, turn = 0, self.turn
        for number, size in zip(turns["number"].tolist(), turns["size"].tolist()):
            side, at, node = self.next, above, self.next[above]
            while node and turn[node] != number:
                side, at = (self.less, node) if number < turn[node] else (self.more, node)
                node = side[at]
            if not node:
                node = side[at] = len(turn)
                for column, value in (
                    (turn, number), (self.size, size), (self.depth, self.depth[above] + 1), (self.parent, above),
                    (self.less, 0), (self.more, 0), (self.next, 0),
                ):
                    column.append(value)
            above = node
        self.end[above] = which


    def path(self, turns: bytes, depth: int) -> Iterator[tuple[int, bytes]]:
        """The first ``depth`` nodes below the root on a conversation's way, each with a digest of its beginning."""
        node, key = 0, hashlib.sha256()
        for turn in np.frombuffer(turns, TURN)[:depth]:
            node, number = self.next[node], int(turn["number"])
            while self.turn[node] != number:
                node = self.less[node] if number < self.turn[node] else self.more[node]
            key.update(turn.tobytes())
            yield node, key.digest()


class Conversations:
    """Distinct conversations in order, with their members."""

    def __init__(self):
        self.turns: list[bytes] = []
        self.least: list[int] = []
        self.n: list[int] = []
        self.ids: list = []
        self.size = 0

    def add(self, row: dict) -> None:
        """Adds a new conversation, or further members of the last one."""
        if self.turns and self.turns[-1] == row["turns"]:
            self.n[-1] += row["n"]
            self.ids[-1].update(b"," + row["ids"].encode())
            return
        self.turns.append(row["turns"])
        self.least.append(row["least"])
        self.n.append(row["n"])
        self.ids.append(hashlib.sha256(row["ids"].encode()))
        self.size += len(row["turns"]) // TURN.itemsize


def summarise(tree_id: int, found: Conversations, before: int, after: int) -> pa.RecordBatch:
    """The figures of every node of the tree over ``found``.

    ``before`` and ``after`` are the turns in common with the neighbours.  A
    node that the tree before has too counts as a node there, and here only
    adds members, so that the figures of a node's parts add up.
    """
    tree = TernaryTree(found.turns)
    keys: dict[int, bytes] = {0: b""} if max(before, after) >= 0 else {}
    known = {0} if before >= 0 else set()
    for node, key in tree.path(found.turns[0], max(before, 0)):
        keys[node] = key
        known.add(node)
    continued = {0} if after == 0 else set()
    for node, key in tree.path(found.turns[-1], max(after, 0)):
        keys[node] = key
        continued = {node}

    n = len(tree.turn)
    least, n_convs, n_children, n_leaves, saved, ends = [None] * n, [0] * n, [0] * n, [0] * n, [0] * n, [None] * n
    # A node comes after the one above it, so going backwards meets whole subtrees first.
    for node in range(n - 1, -1, -1):
        which = tree.end.get(node)
        if which is not None:
            n_convs[node] += found.n[which]
            ends[node] = found.ids[which].hexdigest()
            if least[node] is None or found.least[which] < least[node]:
                least[node] = found.least[which]
        if tree.next[node] == 0 and node not in continued:
            n_leaves[node] = 1
        new = node not in known
        saved[node] += (n_convs[node] - new) * tree.size[node]
        if node:
            above = tree.parent[node]
            n_convs[above] += n_convs[node]
            n_children[above] += new
            n_leaves[above] += n_leaves[node]
            saved[above] += saved[node]
            if least[above] is None or least[node] < least[above]:
                least[above] = least[node]
    parents = [None, *tree.parent[1:]]
    return pa.record_batch({
        "tree": pa.array([tree_id] * n, pa.int64()),
        "key": pa.array([keys.get(i) for i in range(n)], pa.binary()),
        "parent_key": pa.array([None if p is None else keys.get(p) for p in parents], pa.binary()),
        "conv_id": pa.array(least, pa.int64()),
        "depth": pa.array(tree.depth, pa.int64()),
        "parent_conv_id": pa.array([None if p is None else least[p] for p in parents], pa.int64()),
        "n_convs": pa.array(n_convs, pa.int64()),
        "n_children": pa.array(n_children, pa.int64()),
        "n_leaves": pa.array(n_leaves, pa.int64()),
        "saved_tokens": pa.array(saved, pa.int64()),
        "ends_sha256": pa.array(ends, pa.string()),
    })


NODES = (
    "tree long, key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, "
    "n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
)


def _grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trees over the ranges of a task, whose rows come in order."""
    found, held, before, number = Conversations(), None, -1, 0
    for batch in batches:
        for row in batch.to_pylist():
            new_range = held is None or held["range"] != row["range"]
            if found.turns and (new_range or found.size >= TREE and row["turns"] != found.turns[-1]):
                after = held["after"] if new_range else in_common(found.turns[-1], row["turns"])
                yield summarise((held["range"] << 32) + number, found, before, after)
                found, before, number = Conversations(), after, number + 1
            if new_range:
                before, number = row["before"], 0
            found.add(row)
            held = row
    if found.turns:
        yield summarise((held["range"] << 32) + number, found, before, held["after"])


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row for every distinct beginning of the packed ``conversations`` (``conv_id``, ``turns``).

    ``conv_id`` is the smallest of the conversations that start so and
    ``depth`` the beginning's number of turns; together they name the node.
    ``parent_conv_id`` names the node one turn shorter.  ``n_convs`` counts the
    conversations, ``n_children`` the different next turns and ``n_leaves`` the
    longest beginnings below.  ``saved_tokens`` is the text, in bytes, that
    conversations need not repeat from here on, each turn being kept once.
    ``ends_sha256`` is the digest of the ids, in order and joined by commas, of
    the conversations that end here.  The beginning without turns belongs to
    all, also to those without any turn.  An empty table has no nodes.
    """
    spark = conversations.sparkSession
    packed = stage(conversations.select("conv_id", "turns"), "packed_conversations")
    n_turns = packed.agg(F.coalesce(F.sum(F.length("turns")), F.lit(0))).first()[0] // TURN.itemsize
    ranges = max(1, min(-(-n_turns // TREE), int(spark.conf.get("spark.sql.shuffle.partitions"))))

    in_order = packed.select("turns", "conv_id").repartitionByRange(ranges, "turns", "conv_id").sortWithinPartitions("turns", "conv_id")
    listed = in_order.mapInArrow(_list_members, "turns binary, least long, n long, ids string")
    listed = stage(listed.repartitionByRange(ranges, "turns").withColumn("range", F.spark_partition_id()), "conversation_ranges")

    # One row for each range.
    ends = listed.groupBy("range").agg(F.min("turns").alias("first"), F.max("turns").alias("last"))
    in_turn = Window.orderBy("range")
    ends = ends.select("range", "first", "last", F.lag("last").over(in_turn).alias("before"), F.lead("first").over(in_turn).alias("after"))
    borders = ends.mapInArrow(_borders, "range int, before int, after int")
    dealt = listed.join(F.broadcast(borders), "range").repartition(ranges, "range").sortWithinPartitions("range", "turns", "least")
    nodes = stage(dealt.mapInArrow(_grow, NODES), "trie_nodes")

    parts = nodes.where("key is not null")
    merged = parts.groupBy("key", "parent_key", "depth").agg(
        F.min("tree").alias("tree"), F.min("conv_id").alias("conv_id"), F.lit(None).cast("long").alias("parent_conv_id"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")), F.max("ends_sha256").alias("ends_sha256"),
    )
    # A node below a merged one takes its parent's id from there, tree by tree, so that a busy parent stays spread.
    parents = parts.select("tree", "key").join(merged.select("key", F.col("conv_id").alias("merged_id")), "key")
    parents = parents.withColumnRenamed("key", "parent_key")
    whole = nodes.where("key is null").unionByName(merged).join(parents, ["tree", "parent_key"], "left")
    return whole.select(
        "conv_id", "depth", F.coalesce("merged_id", "parent_conv_id").alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
