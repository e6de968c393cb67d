"""Byte-pair encoding of documents to token ids, and back.

Merges never cross a place that no vocabulary token spans.  A word is
therefore cut between two bytes that stand side by side in no token, the
fragments are encoded on their own, and their ids are concatenated.  Fragments
repeat far more often than words, so few reach the merge rules.

Reads tokenizer files of the ``tokenizers`` library whose words are split by a
pattern, mapped to byte characters and closed by an end-of-word mark.
"""

from __future__ import annotations

import json
import unicodedata
from array import array
from collections.abc import Callable, Iterator
from operator import add

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Runs of characters and fragments remembered by a task at most; beyond that it starts afresh.
REMEMBERED = 300_000
ROWS_OUT = 256


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte: itself where it has one, else one from 256 on."""
    own = {b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174}
    others = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(256 + i) for i, b in enumerate(others)}


class _Memory(dict):
    """Remembers what ``make`` returns for a key."""

    def __init__(self, make: Callable[[str], bytes]):
        self.make = make

    def __missing__(self, key: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        out = self[key] = self.make(key)
        return out


class _Unassigned(Exception):
    """A word holds a character that Python's Unicode tables don't know yet."""


class FragmentEncoder:
    """Encodes texts by the rules of a tokenizer file, given as its JSON text."""

    def __init__(self, rules: str):
        spec = json.loads(rules)
        model, (split, _) = spec["model"], spec["pre_tokenizer"]["pretokenizers"]
        self.mark = model["end_of_word_suffix"]
        self.library = Tokenizer.from_str(rules)
        self.last = self.library.model
        self.inner = Tokenizer.from_str(json.dumps(spec | {"model": model | {"end_of_word_suffix": None}})).model
        self.pattern = regex.compile(split["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}"))
        self.to_chars = byte_characters()
        self.table = str.maketrans({chr(b): c for b, c in self.to_chars.items()})
        self.joined = self._joined_pairs(model["vocab"])
        self.special = {t["content"]: np.array([t["id"]], "<u4").tobytes() for t in spec["added_tokens"]}
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.runs = _Memory(self._run)
        self.inner_ids, self.last_ids = _Memory(self._ids(self.inner)), _Memory(self._ids(self.last))

    def _joined_pairs(self, vocabulary: dict[str, int]) -> set[str]:
        """Neighbouring characters inside any token; those that end a word carry the mark."""
        pairs: set[str] = set()
        for token in vocabulary:
            chars = token.removesuffix(self.mark)
            pairs.update(map(add, chars, chars[1:]))
            if token.endswith(self.mark) and len(chars) > 1:
                pairs.add(chars[-2:] + self.mark)
        return pairs

    @staticmethod
    def _ids(model) -> Callable[[str], bytes]:
        return lambda fragment: array("I", [t.id for t in model.tokenize(fragment)]).tobytes()

    def fragments(self, word: str) -> list[str]:
        """The parts of a word, as byte characters, between its certain cuts."""
        chars = word.encode().decode("latin-1").translate(self.table)
        pairs = list(map(add, chars, chars[1:]))
        if pairs:
            pairs[-1] += self.mark
        if self.joined.issuperset(pairs):
            return [chars]
        cuts = [0, *(i for i, p in enumerate(pairs, 1) if p not in self.joined), len(chars)]
        return [chars[a:b] for a, b in zip(cuts, cuts[1:])]

    def _run(self, run: str) -> bytes:
        """Ids of characters without white space, which may be several words."""
        if not run.isascii() and any(unicodedata.category(c) == "Cn" for c in run):
            raise _Unassigned
        return b"".join(map(self._word, self.pattern.findall(run)))

    def _word(self, word: str) -> bytes:
        *inner, last = self.fragments(word)
        if not inner:
            return self._ids(self.last)(last)
        return b"".join([*map(self.inner_ids.__getitem__, inner), self.last_ids[last]])

    def _plain(self, text: str) -> bytes:
        # Lower-casing is per character: a capital sigma never becomes a final one.
        plain = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        # str.split() also splits at these four, which are no white space to the pattern.
        odd = any(c in plain for c in "\x1c\x1d\x1e\x1f")
        try:
            return b"".join(map(self.runs.__getitem__, self.pattern.findall(plain) if odd else plain.split()))
        except _Unassigned:  # whether it is a letter, and its lower case, only the library can say
            split = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(text))
            to_bytes = {c: b for b, c in self.to_chars.items()}
            return b"".join(self._word(bytes(map(to_bytes.__getitem__, w)).decode()) for w, _ in split)

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        if self.specials is None or not self.specials.search(text):
            return self._plain(text)
        return b"".join(self.special.get(part) or self._plain(part) for part in self.specials.split(text))


def encode(
    documents: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text", position_column: str | None = None
) -> DataFrame:
    """``doc_id``, ``ids`` and ``n_tokens`` for every row, and its ``position_column`` if one is named.

    ``ids`` holds the token ids as little-endian unsigned 32-bit integers.
    Special tokens written in a text are taken as such and none are added.  A
    null or empty text has no tokens.  Rows are encoded one by one, so
    repeated ids and rows, and other columns, do not matter.  The tokenizer
    file is read where the query is built and sent to the tasks.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        rules = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = FragmentEncoder(rules)
        for batch in batches:
            for start in range(0, len(batch), ROWS_OUT):
                part = batch.slice(start, ROWS_OUT)
                ids = [encoder.encode(t.as_py() or "") for t in part.column(1)]
                yield pa.record_batch([part.column(0), pa.array(ids, pa.binary()), part.column(2)], names=["id", "ids", "position"])

    position = F.lit(None) if position_column is None else F.col(position_column)
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"), position.cast("long").alias("position"))
    encoded = rows.mapInArrow(run, "id long, ids binary, position long")
    place = [] if position_column is None else [F.col("position").alias(position_column)]
    return encoded.select(F.col("id").alias(id_column), "ids", (F.length("ids") / 4).cast("long").alias("n_tokens"), *place)


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``encoded`` with ``decoded``: the tokens of ``ids``, special ones too, with a space between them.

    Null ``ids`` give an empty text.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = json.load(f)
    tokens = spec["model"]["vocab"] | {t["content"]: t["id"] for t in spec["added_tokens"]}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = {i: t for t, i in tokens.items()}.__getitem__
        for batch in batches:
            at = batch.schema.get_field_index("ids")
            for start in range(0, len(batch), ROWS_OUT):
                part = batch.slice(start, ROWS_OUT)
                ids = (np.frombuffer(x.as_py() or b"", "<u4").tolist() for x in part.column(at))
                texts = pa.array([" ".join(map(names, x)) for x in ids], pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, texts], names=[*part.schema.names, "decoded"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(run, f"{fields}, decoded string")
