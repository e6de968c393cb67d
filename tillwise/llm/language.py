"""The language of a text by the ranks of its most frequent letter n-grams.

A profile lists a language's most frequent sequences of one to three letters
in order.  A text is compared with each profile by how far its own most
frequent sequences are out of place there, and the nearest profile wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .samples import bounded_sample

PROFILE = 400
UNKNOWN = "und"


@lru_cache
def letter_codes() -> np.ndarray:
    """A 10-bit code for every character: 0 unless it is a letter."""
    letter = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    code = np.arange(0x110000)
    code[1024:] = 1 + code[1024:] * 40503 % 1023
    return np.where(letter, code, 0).astype(np.uint32)


def letter_grams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct sequences of one to three letters, with one break between words, and their counts."""
    code = letter_codes()[np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), "<u4")]
    if not code.any():
        return np.zeros(0, np.uint32), np.zeros(0, np.int64)
    code = np.concatenate([[0], code, [0]]).astype(np.uint32)
    code = code[np.concatenate([[True], (code[1:] | code[:-1]) > 0])]
    two = code[:-1] << np.uint32(10) | code[1:]
    grams = np.concatenate([code[code > 0] | np.uint32(1 << 30), two | np.uint32(2 << 30), two[:-1] << np.uint32(10) | code[2:]])
    grams.sort()
    at = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
    return grams[at], np.diff(np.append(at, len(grams)))


def most_frequent(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The first ``PROFILE`` n-grams by count, ties by code."""
    return grams[np.argsort(-counts, kind="stable")[:PROFILE]]


@dataclass(frozen=True)
class Profiles:
    """N-grams of all languages in order, and the rank of each in each language."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray

    def nearest(self, text: str | None) -> tuple[str, float]:
        """The language and a score from 0 to 1: one less the mean distance, as a share of the largest."""
        top = most_frequent(*letter_grams(text))
        if not len(top) or not self.languages:
            return UNKNOWN, 0.0
        at = np.minimum(np.searchsorted(self.grams, top), len(self.grams) - 1)
        rank = np.where(self.grams[at] == top, self.ranks[:, at], 2 * PROFILE)
        away = np.minimum(np.abs(rank - np.arange(len(top))), PROFILE).mean(axis=1) / PROFILE
        return self.languages[int(away.argmin())], float(1 - away.min())


def learn_profiles(labelled: DataFrame, sample: int = 2000, language: str = "lang", id_column: str = "doc_id", text_column: str = "text") -> Profiles:
    """Profiles from about ``sample`` texts of each language at most.

    Rows without a language or text are left out.  No rows give no profiles.
    """
    rows = labelled.select(F.col(language).alias("lang"), F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    rows = bounded_sample(rows.where("lang is not null and text is not null"), "lang", "id", sample)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = np.array(batch.column(0).to_pylist(), dtype=object)
            for name in dict.fromkeys(languages.tolist()):
                parts = [letter_grams(batch.column(1)[int(i)].as_py()) for i in np.flatnonzero(languages == name)]
                grams, at = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
                n = np.bincount(at, np.concatenate([p[1] for p in parts]), len(grams)).astype(np.int64)
                yield pa.record_batch({"lang": pa.array([name] * len(grams), pa.string()), "gram": grams.astype(np.int64), "n": n})

    counts = rows.select("lang", "text").mapInArrow(count, "lang string, gram long, n long")
    counts = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    # At most PROFILE rows for each language.
    top = counts.withColumn("rank", F.row_number().over(order) - 1).where(F.col("rank") < PROFILE).collect()
    languages = sorted({r.lang for r in top})
    grams = np.unique(np.array([r.gram for r in top], np.uint32))
    ranks = np.full((len(languages), len(grams)), 2 * PROFILE)
    for r in top:
        ranks[languages.index(r.lang), np.searchsorted(grams, r.gram)] = r["rank"]
    return Profiles(languages, grams, ranks)


def detect_language(documents: DataFrame, profiles: Profiles, text_column: str = "text") -> DataFrame:
    """``documents`` with ``lang_pred`` and ``lang_score``.

    A text that is null, empty or without a letter is ``und`` with score 0, as
    is every text if no language was learned.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [profiles.nearest(t.as_py()) for t in batch.column(batch.schema.get_field_index(text_column))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                names=[*batch.schema.names, "lang_pred", "lang_score"],
            )

    rows = documents.drop("lang_pred", "lang_score")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(run, f"{fields}, lang_pred string, lang_score double")
