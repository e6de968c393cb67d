"""The corpus pipeline's last stages keep the order of the mixed stream."""

from __future__ import annotations

import corpus_pipeline
from tillwise.llm.mixing import mix_sources
from tillwise.operators.assembly import stage


def test_token_ids_keep_their_place_in_the_stream(spark, documents):
    docs = documents([(i, f"text {i}", "en", "aaab"[i % 4]) for i in range(400)])
    expected = [r.doc_id for r in mix_sources(docs).orderBy("mix_position").collect()]
    stored = stage(corpus_pipeline.mix(spark, docs, ""), "mixed")
    tokens = stage(corpus_pipeline.tokenize(spark, stored.repartition(7), ""), "tokens")
    got = tokens.orderBy("mix_position").collect()
    assert [r.doc_id for r in got] == expected
    assert all(len(r.ids) == 4 * r.n_tokens > 0 for r in got)
