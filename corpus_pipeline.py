"""A corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that its predecessor kept, and its decisions take
effect.  :func:`run` writes every stage's result as Parquet and reads it back as the
next one's input, so that a lost executor or a stopped run repeats one stage at most.
Decisions are joined back by ``doc_id``: documents without an id are dropped at the first stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbflow.llm.common import read, session, work_folder, written
from ebbflow.llm.exact_dedup import exact_duplicates
from ebbflow.llm.language_id import predict_languages
from ebbflow.llm.ngram_join import ngram_join
from ebbflow.llm.packing import pack_documents
from ebbflow.llm.toxicity import score_toxicity


def _keep(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The documents whose ids are among the kept ones, with all their columns."""
    return docs.join(kept.select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told."""
    session(spark)
    return _keep(docs, predict_languages(docs, docs).filter("accepted"))


def not_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents predicted to be toxic."""
    return _keep(docs, score_toxicity(docs, docs, read(spark, data_dir, "labels")).filter("predicted = 0"))


def distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    session(spark)
    return _keep(docs, exact_duplicates(docs).filter("kept"))


def no_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    session(spark)
    return _keep(docs, ngram_join(docs).filter("doc_id = class_id"))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the remaining documents into sequences of 4096 tokens."""
    session(spark)
    return pack_documents(docs, 4096)


STAGES = [
    ("language", known_language),
    ("toxicity", not_toxic),
    ("exact duplicates", distinct_texts),
    ("near duplicates", no_near_duplicates),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages, one after the other, on the documents of a data folder."""
    docs, folder = read(spark, data_dir, "documents"), work_folder(session(spark), "corpus")
    for i, (name, stage) in enumerate(STAGES):
        docs = written(stage(spark, docs, data_dir), folder, f"{i}-{name.replace(' ', '-')}")
    return docs
