"""Shared helpers for the tests of the training-data operators."""

from __future__ import annotations

import pytest


@pytest.fixture()
def documents(spark):
    """Makes a documents table from ``(doc_id, text)`` pairs, or longer rows with language and source."""

    def make(rows):
        full = [(r[0], r[1], r[2] if len(r) > 2 else "en", r[3] if len(r) > 3 else "a", len(r[1] or "")) for r in rows]
        return spark.createDataFrame(full, "doc_id long, text string, lang string, source string, n_chars long")

    return make
