"""From crawled documents to token ids: the stages that prepare a training corpus.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame; all but the
last return the columns of ``documents``.  ``run`` writes each stage's result to
the checkpoint folder and reads it for the next, so a lost machine repeats one
stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm import queries
from tillwise.llm.bpe import encode
from tillwise.llm.jaccard_join import jaccard_components
from tillwise.llm.language import UNKNOWN, detect_language
from tillwise.llm.mixing import mix_sources
from tillwise.llm.toxicity import score_toxicity
from tillwise.operators.assembly import stage

#: Texts further than this from every known language are taken as none of them.
LEAST_LANGUAGE_SCORE = 0.2


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents without letters and those in none of the corpus's languages."""
    found = detect_language(docs, queries.language_profiles(spark, data_dir))
    known = (F.col("lang_pred") != UNKNOWN) & (F.col("lang_score") >= LEAST_LANGUAGE_SCORE)
    return found.where(known).select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that score as toxic."""
    scored = score_toxicity(docs, queries.toxicity_index(spark, data_dir))
    return scored.where(F.col("toxicity") < queries.TOXIC).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near copies, keep the document with the least id; repeated rows stay once."""
    groups = jaccard_components(docs, words=5, percent=80)
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("first_id"))
    return docs.join(first, F.col("doc_id").eqNullSafe(F.col("first_id")), "left_semi").dropDuplicates(["doc_id", "text"])


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put the documents in the order of the mixed stream."""
    return mix_sources(docs).orderBy("mix_position").select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document and ``mix_position``, its place in the mixed stream.

    Files are read back in any order, so the place is a column.  It depends only
    on the documents' ids and sources; sort by it to read the stream.
    """
    return encode(mix_sources(docs), queries.tokenizer_file(), position_column="mix_position")


STAGES = [
    ("known languages", keep_known_languages),
    ("not toxic", drop_toxic),
    ("one of similar", keep_one_of_similar),
    ("mixed sources", mix),
    ("token ids", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents in ``data_dir``."""
    docs = queries.table(spark, data_dir, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
