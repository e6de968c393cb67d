"""Ready-to-run jobs over folders of ``documents``, ``pages``, ``conversations`` and other tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (
    bpe, byte_bpe, conversation_trie, html_text, jaccard_join, language, lexical_search, mixing, quality_rules, toxicity, url_filter, vector_search, warc,
)

URL_RULES = [
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
]
#: A document with at least this score counts as toxic.
TOXIC = 0.3


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def remainder(divisor: int):
    """``crc32(doc_id as text)`` modulo ``divisor``, which splits documents for learning and testing."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor, F.lit(0))


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's address."""
    return url_filter.judge_urls(table(spark, data_dir, "pages"), URL_RULES)


def toxicity_index(spark: SparkSession, data_dir: str) -> toxicity.ExampleIndex:
    """Labelled examples from the documents that are for learning."""
    known = table(spark, data_dir, "labels").where(remainder(4) != 2)
    return toxicity.learn_examples(table(spark, data_dir, "documents"), known)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, with the examples that speak for it."""
    scored = toxicity.score_toxicity(table(spark, data_dir, "documents").select("doc_id", "text"), toxicity_index(spark, data_dir))
    return scored.select(
        "doc_id",
        (remainder(4) == 2).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC).cast("int").alias("predicted"),
        "evidence",
    )


def language_profiles(spark: SparkSession, data_dir: str) -> language.Profiles:
    """Profiles from the documents that are for learning."""
    return language.learn_profiles(table(spark, data_dir, "documents").where(remainder(5) != 0))


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document."""
    found = language.detect_language(table(spark, data_dir, "documents").select("doc_id", "text"), language_profiles(spark, data_dir))
    return found.select("doc_id", (remainder(5) == 0).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_text(table(spark, data_dir, "pages"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word sequences."""
    return jaccard_join.jaccard_components(table(spark, data_dir, "documents"), words=4, percent=85)


def mixed_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in a stream that mixes all sources evenly."""
    mixed = mixing.mix_sources(table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "source", "mix_slot", "mix_position")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality figures of every document and whether it is kept."""
    return quality_rules.judge_quality(table(spark, data_dir, "documents"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    encoded = bpe.encode(table(spark, data_dir, "documents"), tokenizer_file())
    return bpe.decode(encoded, tokenizer_file()).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's record as read back from web archives written for this run."""
    archive = warc.write_archive(table(spark, data_dir, "pages"))
    return warc.read_archive(spark, archive).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector."""
    return vector_search.nearest_vectors(table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every beginning that conversations share, with the text that sharing it saves."""
    return conversation_trie.prefix_trie(conversation_trie.with_shared_openings(table(spark, data_dir, "conversations")))


def byte_token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's byte-level token ids and of the bytes decoded from them."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    decoded = byte_bpe.decode(byte_bpe.encode(table(spark, data_dir, "documents"), ranks), ranks)
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def documents_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty documents that match each benchmark item best."""
    return lexical_search.rank_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
