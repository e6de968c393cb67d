"""Byte-level byte-pair encoding by replaying merges over a whole part of the corpus.

A task gathers the words of many documents, each distinct one once.  Nearly all
are short, and are merged side by side: words of as many tokens lie in one table,
and each takes its first merge by rank in the same step, which leaves it one token
shorter.

The bytes of long words are laid out in one row.  An index lists, for every pair of
neighbouring tokens, the places where it stands in any word.  The merges are then
replayed in rank order, each at all its places at once; a merge touches only the
pairs beside it, and moves those in the index.

Works with rank files in the form that the ``tiktoken`` library reads: one
base64 token and its rank per line.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How texts are split into words; no token reaches over the end of one.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of text that share one replay, and of remembered words, at most (a single longer text is taken whole).
REPLAYED, REMEMBERED = 1 << 22, 1 << 25
#: Bytes of a word up to which it is merged side by side with others; the work for a word grows with their square.
SHORT = 64
ROWS_OUT = 256


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Tokens and their ranks, which are also their ids."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


class MergeReplay:
    """Encodes sets of words by the ranks of a vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values()) + 2)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        # The last token stands for the end of a word: joined to anything, it is longer than every token.
        self.tokens[-1] = bytes(max(map(len, ranks)))
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self.first_pairs = np.array([ranks.get(bytes([a, b]), -1) for a in range(256) for b in range(256)], np.int64)
        # Every two tokens that make a third, as one number, and the rank of that one; the last entry is above all numbers.
        halves = [
            (ranks[token[:i]] * len(self.tokens) + ranks[token[i:]], rank)
            for token, rank in ranks.items() for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks
        ]
        self.halves, self.wholes = np.array([*sorted(halves), (len(self.tokens) ** 2, -1)], np.int64).T.copy()

    def encode(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word, as little-endian unsigned 32-bit integers; words must not be empty."""
        short = iter(self._encode_short([w for w in words if len(w) <= SHORT]))
        long = iter(self._encode_long([w for w in words if len(w) > SHORT]))
        return [next(short if len(w) <= SHORT else long) for w in words]

    def _joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each two tokens' merge, or -1."""
        both = left.astype(np.int64) * len(self.tokens) + right
        at = np.searchsorted(self.halves, both)
        return np.where(self.halves[at] == both, self.wholes[at], -1)

    def _encode_short(self, words: list[bytes]) -> list[bytes]:
        out = [b""] * len(words)
        by_length: dict[int, list[int]] = {}
        for i, w in enumerate(words):
            by_length.setdefault(len(w), []).append(i)
        width = max(by_length, default=0)
        # A row for each word: its tokens, then the end of the word.  As unsigned numbers, pairs of rank -1 come last.
        number, ids, pairs = np.zeros(0, np.int64), np.zeros((0, width + 1), np.uint32), np.zeros((0, width + 1), np.uint32)
        never = np.uint32(0xFFFFFFFF)
        while width:
            new = by_length.get(width, [])
            text = np.frombuffer(b"".join([words[i] for i in new]), np.uint8).reshape(-1, width).astype(np.int64)
            new_ids, new_pairs = np.full((2, len(new), width + 1), never)
            new_ids[:, :-1], new_ids[:, -1] = self.byte_ids[text], len(self.tokens) - 1
            new_pairs[:, :-2] = self.first_pairs[text[:, :-1] * 256 + text[:, 1:]].astype(np.uint32)
            number, ids, pairs = np.append(number, np.array(new, np.int64)), np.concatenate([ids, new_ids]), np.concatenate([pairs, new_pairs])

            here = pairs.argmin(axis=1)
            merged = pairs[np.arange(len(here)), here]
            left = merged != never
            packed = ids[~left, :-1].astype("<u4").tobytes()
            for nth, i in enumerate(number[~left].tolist()):
                out[i] = packed[nth * width * 4 : (nth + 1) * width * 4]

            number, here, merged = number[left], here[left], merged[left]
            stays = np.arange(width + 1) != here[:, None] + 1
            ids, pairs = ids[left][stays].reshape(-1, width), pairs[left][stays].reshape(-1, width)
            row = np.arange(len(here))
            ids[row, here] = merged
            # Before the first token comes column -1, the end of the word, which joins with nothing.
            pairs[row, here] = self._joined(merged, ids[row, here + 1]).astype(np.uint32)
            pairs[row, here - 1] = self._joined(ids[row, here - 1], merged).astype(np.uint32)
            width -= 1
        return out

    def _encode_long(self, words: list[bytes]) -> list[bytes]:
        if not words:
            return []
        row = np.frombuffer(b"".join(words), np.uint8).astype(np.int64)
        ends = np.cumsum([len(w) for w in words])
        pairs = np.full(len(row), -1, np.int64)
        pairs[:-1] = self.first_pairs[row[:-1] * 256 + row[1:]]
        pairs[ends - 1] = -1
        ids = np.array(self._replay(self.byte_ids[row].tolist(), pairs, ends), np.int64)
        left = ids >= 0
        stops = np.concatenate([[0], np.cumsum(left)[ends - 1]]) * 4
        packed = ids[left].astype("<u4").tobytes()
        return [packed[a:b] for a, b in zip(stops.tolist(), stops[1:].tolist())]

    def _replay(self, ids: list[int], pairs: np.ndarray, ends: np.ndarray) -> list[int]:
        """Applies every merge; places swallowed by the token before them become -1."""
        index = self._index(pairs)
        waiting = sorted(index)
        after, before = np.arange(1, len(ids) + 1), np.arange(-1, len(ids))
        after[ends - 1] = before[ends] = -1
        # Place -1, the last of each list, is the end of every word.
        after, before, pair_at = after.tolist(), before.tolist(), [*pairs.tolist(), -1]
        ids.append(len(self.tokens) - 1)
        rank_of, tokens = self.ranks.get, self.tokens
        while waiting:
            merged = heappop(waiting)
            token, places = tokens[merged], index.pop(merged)
            places.sort()
            for nth, here in enumerate(places, 1):
                if pair_at[here] != merged:
                    continue  # a merge beside it, or an overlapping one before it, took a token of this pair
                gone = after[here]
                after[here] = following = after[gone]
                before[following] = here
                previous = before[here]
                ids[here] = merged
                ids[gone] = pair_at[gone] = -1
                pair_at[here] = behind = rank_of(token + tokens[ids[following]], -1)
                pair_at[previous] = ahead = rank_of(tokens[ids[previous]] + token, -1)
                if behind >= 0:
                    if behind in index:
                        index[behind].append(here)
                    else:
                        index[behind] = [here]
                        heappush(waiting, behind)
                if ahead >= 0:
                    if ahead in index:
                        index[ahead].append(previous)
                    else:
                        index[ahead] = [previous]
                        heappush(waiting, ahead)
                if 0 <= behind < merged or 0 <= ahead < merged:
                    # An earlier merge has become possible, and goes first.
                    index[merged] = places[nth:]
                    heappush(waiting, merged)
                    break
        return ids[:-1]

    @staticmethod
    def _index(pairs: np.ndarray) -> dict[int, list[int]]:
        """The places of each pair that can merge, by the rank of its merge."""
        places = np.flatnonzero(pairs >= 0)
        places = places[np.argsort(pairs[places], kind="stable")]
        ranks, starts = np.unique(pairs[places], return_index=True)
        return dict(zip(ranks.tolist(), map(np.ndarray.tolist, np.split(places, starts[1:])))) if len(ranks) else {}


class CorpusEncoder:
    """Encodes batches of texts and remembers the words it has seen."""

    def __init__(self, rank_lines: bytes, pattern: str = WORDS):
        self.ranks = read_ranks(rank_lines)
        self.replay = MergeReplay(self.ranks)
        # In Python, \s also takes four control characters that are no white space.
        self.words = regex.compile(pattern.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))
        self.wide_gap = regex.compile(r"\p{White_Space} \p{White_Space}")
        self.unassigned = regex.compile(r"\p{Cn}")
        self.library = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=self.ranks, special_tokens={})
        self._forget()

    def _forget(self) -> None:
        self.word_ids: dict[str, bytes] = {}
        self.run_ids: dict[str, bytes] = {"": b""}
        self.remembered = 0

    def _runs(self, text: str) -> list[str]:
        """The text cut before single spaces, where a word always begins.

        A space between two other white space characters may lie inside a
        word; texts that hold one stay whole.
        """
        if self.wide_gap.search(text):
            return [text]
        first, *others = text.split(" ")
        return [first, *[" " + run for run in others]]

    def _learn(self, runs: Iterable[str]) -> None:
        """Finds the ids of runs of words that are not yet known."""
        alone: list[str] = []
        split: dict[str, list[str]] = {}
        for run in runs:
            if not run.isascii() and self.unassigned.search(run):
                # Only the library can say what a character is that Python's tables don't know yet.
                self.run_ids[run] = np.array(self.library.encode_ordinary(run), "<u4").tobytes()
            else:
                words = self.words.findall(run)
                if words == [run]:
                    alone.append(run)
                else:
                    split[run] = words
            self.remembered += len(run)
        new = list(set(alone).union(*split.values()).difference(self.word_ids))
        encoded = [w.encode() for w in new]
        self.word_ids.update((w, self.ranks[b].to_bytes(4, "little")) for w, b in zip(new, encoded) if b in self.ranks)
        rest = [(w, b) for w, b in zip(new, encoded) if b not in self.ranks]
        self.word_ids.update(zip([w for w, _ in rest], self.replay.encode([b for _, b in rest])))
        self.remembered += sum(map(len, new))
        ids = self.word_ids.__getitem__
        self.run_ids.update(zip(alone, map(ids, alone)))
        for run, words in split.items():
            self.run_ids[run] = b"".join(map(ids, words))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text, as little-endian unsigned 32-bit integers."""
        out: list[bytes] = []
        rest = iter(texts)
        for text in rest:
            part, size = [self._runs(text)], len(text)
            while size < REPLAYED and (following := next(rest, None)) is not None:
                part.append(self._runs(following))
                size += len(following)
            if self.remembered > REMEMBERED:
                self._forget()
            self._learn({run for runs in part for run in runs}.difference(self.run_ids))
            out.extend(b"".join(map(self.run_ids.__getitem__, runs)) for runs in part)
        return out


def encode(
    documents: DataFrame, ranks_file: str, pattern: str = WORDS, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``doc_id``, ``ids`` and ``n_tokens`` for every row.

    ``ids`` holds the token ids as little-endian unsigned 32-bit integers.
    There are no special tokens.  A null or empty text has no tokens.
    Repeated ids and rows, and other columns, do not matter.  The ranks are
    read where the query is built and sent to the tasks.
    """
    with open(ranks_file, "rb") as f:
        lines = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = CorpusEncoder(lines, pattern)
        for batch in batches:
            ids = iter(encoder.encode([t or "" for t in batch.column(1).to_pylist()]))
            for start in range(0, len(batch), ROWS_OUT):
                part = batch.column(0).slice(start, ROWS_OUT)
                yield pa.record_batch([part, pa.array(list(islice(ids, len(part))), pa.binary())], names=["id", "ids"])

    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    encoded = rows.mapInArrow(run, "id long, ids binary")
    return encoded.select(F.col("id").alias(id_column), "ids", (F.length("ids") / 4).cast("long").alias("n_tokens"))


def decode(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that the tokens of ``ids`` stand for; null ``ids`` give none."""
    with open(ranks_file, "rb") as f:
        lines = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = {rank: token for token, rank in read_ranks(lines).items()}.__getitem__
        for batch in batches:
            at = batch.schema.get_field_index("ids")
            for start in range(0, len(batch), ROWS_OUT):
                part = batch.slice(start, ROWS_OUT)
                ids = (np.frombuffer(x.as_py() or b"", "<u4").tolist() for x in part.column(at))
                texts = pa.array([b"".join(map(tokens, x)) for x in ids], pa.binary())
                yield pa.RecordBatch.from_arrays([*part.columns, texts], names=[*part.schema.names, "decoded"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(run, f"{fields}, decoded binary")
