"""The text operators applied to the tables of a data folder: each takes (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbflow.llm.bpe_codec import decode_bytes, encode_bytes
from ebbflow.llm.common import read, session, work_folder, written
from ebbflow.llm.exact_dedup import exact_duplicates
from ebbflow.llm.language_id import predict_languages
from ebbflow.llm.ngram_join import ngram_join
from ebbflow.llm.packing import pack_documents
from ebbflow.llm.sentencepiece_codec import decoded, encode_texts, piece_table
from ebbflow.llm.token_store import stored_documents, write_token_store
from ebbflow.llm.top_k import top_k
from ebbflow.llm.toxicity import score_toxicity


def fold(parts: int) -> Column:
    """A document's fold for held-out checks, from a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token pieces, packed into sequences of 4096 tokens."""
    return pack_documents(read(spark, data_dir, "documents"), 4096)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near duplicates and number of links of each document: word 5-grams, similarity 0.8."""
    return ngram_join(read(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document; every fourth fold is kept from learning."""
    docs = read(spark, data_dir, "documents")
    found = predict_languages(docs, docs.filter(fold(4) != 2))
    return found.select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score", "accepted")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of equal texts of each document, and whether it is the one that stays."""
    return exact_duplicates(read(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document; every fifth fold is kept from learning."""
    docs = read(spark, data_dir, "documents")
    found = score_toxicity(docs, docs.filter(fold(5) != 0), read(spark, data_dir, "labels"))
    return found.select("doc_id", (fold(5) == 0).alias("held_out"), "score", "predicted")


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents written as directly addressable token ids, and what the files hold for each."""
    path = os.path.join(work_folder(session(spark), "token-store"), "ids")
    write_token_store(read(spark, data_dir, "documents"), path)
    return stored_documents(spark, path)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches, by integer inner product, of every hundredth embedding among all others."""
    x = F.col("embedding")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    vectors = read(spark, data_dir, "embeddings").filter(x.isNotNull() & finite).select(
        "vec_id", F.transform(x, lambda v: F.floor(v.cast("double") * 1024)).alias("vector"))
    return top_k(vectors, vectors.filter("vec_id % 100 = 0"), 10)


def sentencepiece_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and checksum of each document's SentencePiece ids, and whether decoding gives its text again."""
    pieces = piece_table(spark)
    coded = encode_texts(read(spark, data_dir, "documents"), pieces)
    return coded.select("doc_id", F.size("ids").alias("n_tokens"), F.crc32(F.array_join("ids", ",")).alias("ids_crc32"),
                        (decoded(F.col("ids"), pieces) == F.coalesce("text", F.lit(""))).alias("restored"))


def bpe_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of each document's byte-level BPE ids, and the digest of the text decoded from them."""
    coded = written(encode_bytes(read(spark, data_dir, "documents")), work_folder(spark, "bpe"), "ids")
    return decode_bytes(coded.select("doc_id", "ids", F.size("ids").cast("bigint").alias("n_tokens"),
                                     F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"))).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))
