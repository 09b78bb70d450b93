"""Near-duplicate texts: a similarity join on word n-grams with Bayesian pruning of candidates.

1. Every text gets MinHash values of its word 5-grams.  Texts with the same words
   become one class right away; only its first document goes on.
2. Texts that share a band of MinHash values are candidates.  Their values are
   compared some at a time: a pair is dropped as soon as the posterior probability
   that its Jaccard similarity reaches the threshold falls below a tolerance
   (BayesLSH, Satuluri and Parthasarathy, 2012, with a uniform prior).
3. Texts connected by the remaining pairs are compared exactly, all with all, on
   their full sets of 5-grams.

Large buckets and large groups are cut into blocks, and each task compares two
blocks.  Tasks return sums and spanning links, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbflow.llm.common import block_pairs, sorted_groups, text_slices, work_folder, written
from ebbflow.llm.components import connected_components, local_components

BANDS, ROWS, STEP = 32, 5, 32
HASHES = BANDS * ROWS
SLOTS = 1 << 20
FEATURES = "doc_id bigint, digest binary, bands array<bigint>, signature binary"


def word_ngrams(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the texts' n-grams and words, each back to back with the offsets of the texts.

    Words are lower-cased and split at white space.  A text of 1 to n - 1 words is one n-gram.
    """
    words = pc.utf8_split_whitespace(pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), "")))
    coded = words.flatten().dictionary_encode()
    names = coded.dictionary.to_numpy(zero_copy_only=False)
    hashes = pd.util.hash_array(names.astype(object), categorize=False)[np.asarray(coded.indices)]
    real = np.append(False, names != "")[np.asarray(coded.indices) + 1]  # white space at an end leaves an empty word
    at = np.append(0, np.cumsum(real))[np.asarray(words.offsets, dtype=np.int64)]
    hashes = hashes[real]
    size = np.diff(at)
    padded = np.append(hashes, np.zeros(n, np.uint64))
    grams = np.zeros(len(hashes), np.uint64)
    left = np.repeat(at[1:], size) - np.arange(len(hashes))  # words from here to the end of the text
    for k in range(n):
        word = padded[k:k + len(hashes)]
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + np.where(left > k, word, np.uint64(k + 1))
    grams ^= grams >> np.uint64(32)
    first = np.arange(len(hashes)) == np.repeat(at[:-1], size)
    whole = (left >= n) | first
    return grams[whole], np.append(0, np.cumsum(whole))[at], hashes, at


def minhash_values(grams: np.ndarray, at: np.ndarray) -> np.ndarray:
    """MinHash values of each text with n-grams, one row per text."""
    rng = np.random.default_rng(11)
    factor = rng.integers(1 << 31, size=HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    shift = rng.integers(1 << 32, size=HASHES, dtype=np.uint32)
    short = (grams * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(32)).astype(np.uint32)
    out, room = np.empty((len(at) - 1, HASHES), np.uint32), np.empty_like(short)
    for k in range(HASHES):
        np.multiply(short, factor[k], out=room)
        room += shift[k]
        room ^= room >> np.uint32(15)
        out[:, k] = np.minimum.reduceat(room, at[:-1])
    return out


def text_features(docs: DataFrame, n: int) -> DataFrame:
    """Word digest, band keys and short MinHash values of each text with at least one word."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", 1 << 20):
                grams, at, words, word_at = word_ngrams(part.column("text"), n)
                full = np.flatnonzero(np.diff(at))
                if not len(full):
                    continue
                values = minhash_values(grams, np.append(at[full], at[-1]))
                bands = np.tile(np.arange(BANDS, dtype=np.uint64), (len(full), 1))
                for k in range(ROWS):
                    bands = (bands + values[:, k::ROWS]) * np.uint64(0x9E3779B97F4A7C15)
                    bands ^= bands >> np.uint64(29)
                digest = [digest_of(words[word_at[i]:word_at[i + 1]]) for i in full]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(full)), pa.array(digest, pa.binary()),
                     pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, dtype=np.int32), bands.astype(np.int64).ravel()),
                     pa.array([v.tobytes() for v in values.astype(np.uint16)], pa.binary())],
                    names=["doc_id", "digest", "bands", "signature"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(describe, FEATURES)


def digest_of(words: np.ndarray) -> bytes:
    import hashlib
    return hashlib.blake2b(words.tobytes(), digest_size=16).digest()


def least_matches(threshold: float, tolerance: float) -> list[tuple[int, int]]:
    """After how many compared values a pair needs how many matches to stay.

    With a uniform prior the similarity has a Beta(m + 1, n - m + 1) posterior after m
    matches in n; its upper tail is a binomial sum.
    """
    out = []
    for n in range(STEP, HASHES + 1, STEP):
        tail, m = 0.0, -1
        while tail < tolerance:
            m += 1
            tail += comb(n + 1, m) * threshold ** m * (1 - threshold) ** (n + 1 - m)
        out.append((n, m))
    return out


def pairs_between(own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs to compare in a group: between its two blocks, or within its only block."""
    if own.min() == own.max():
        return np.triu_indices(len(own), 1)
    a, b = np.flatnonzero(own == own.min()), np.flatnonzero(own != own.min())
    return np.repeat(a, len(b)), np.tile(b, len(a))


def likely_links(features: DataFrame, threshold: float, tolerance: float, block: int, folder: str) -> DataFrame:
    """Links (a, b) that connect all candidate pairs which the Bayesian test keeps."""
    needed = least_matches(threshold, tolerance)
    shared = features.select("doc_id", F.explode("bands").alias("band"))
    sizes = shared.groupBy("band").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    grouped = written(shared.join(sizes, "band"), folder, "grouped")
    # near duplicates share many bands; a group with the same members in several bands is compared in one of them
    compared = (grouped.groupBy("band", "n").agg(F.min("doc_id").alias("lowest"), F.bit_xor(F.xxhash64("doc_id")).alias("mixed"))
                .groupBy("n", "lowest", "mixed").agg(F.min("band").alias("band")).select("band"))
    members = grouped.join(compared, "band", "left_semi").join(features.select("doc_id", "signature"), "doc_id")

    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["band", "low", "high"]):
            own, ids = np.asarray(group.column("own")), np.asarray(group.column("doc_id"))
            if group.column("low")[0].as_py() != group.column("high")[0].as_py() and own.min() == own.max():
                continue  # one of the two blocks is empty
            values = np.frombuffer(b"".join(group.column("signature").to_pylist()), np.uint16).reshape(len(ids), HASHES)
            i, j = pairs_between(own)
            matches, seen = np.zeros(len(i), np.int64), 0
            for n, least in needed:
                matches += (values[i, seen:n] == values[j, seen:n]).sum(axis=1)
                stay = matches >= least
                i, j, matches, seen = i[stay], j[stay], matches[stay], n
            if len(i):
                label = local_components(len(ids), i, j)
                linked = label != np.arange(len(ids))
                yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[label[linked]])], names=["a", "b"])

    return block_pairs(members, "band", "n", "doc_id", block).mapInArrow(prune, "a bigint, b bigint")


def shared_counts(grams: np.ndarray, at: np.ndarray, columns: int = 1 << 14) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of each text, and how many each two texts share."""
    n = len(at) - 1
    row = np.repeat(np.arange(n), np.diff(at))
    order = np.lexsort((row, grams))
    gram, row = grams[order], row[order]
    once = np.append(True, (gram[1:] != gram[:-1]) | (row[1:] != row[:-1]))[:len(gram)]
    gram, row = gram[once], row[once]
    size = np.bincount(row, minlength=n)
    column = np.cumsum(np.append(0, gram[1:] != gram[:-1]))[:len(gram)]
    common = np.bincount(column)[column] > 1
    row, column = row[common], column[common]
    column = np.cumsum(np.append(0, column[1:] != column[:-1]))[:len(column)]
    shared = np.zeros((n, n), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, columns):
        a, b = np.searchsorted(column, [first, first + columns])
        has = np.zeros((n, int(column[b - 1]) - first + 1), np.float32)
        has[row[a:b], column[a:b] - first] = 1
        shared += has @ has.T
    return size, shared


def ngram_join(docs: DataFrame, n: int = 5, threshold: float = 0.8, tolerance: float = 1e-6, block: int = 256) -> DataFrame:
    """Each document's class of near duplicates and its number of links.

    Two texts are linked when the Jaccard similarity of their word ``n``-grams is at
    least ``threshold``; a class is what links connect.  ``docs`` needs ``doc_id`` and
    ``text``; other columns are ignored.  Returns one row per input row: ``doc_id,
    class_id, n_links``.  ``class_id`` is the smallest id of the class, the document's
    own if nothing is linked to it.  ``n_links`` counts all linked documents, exact
    copies included.  A null text or one without words is never linked.  Rows repeated
    with one id count as copies.  A null id keeps a null class and no links.

    A pair at the threshold fails to become a candidate with a probability of 3 in a
    million; ``tolerance`` bounds the risk of the Bayesian test.
    """
    folder = work_folder(docs.sparkSession, "ngram-join")
    features = written(text_features(docs, n), folder, "features")
    classes = written(features.filter("doc_id is not null").groupBy("digest")
                      .agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("copies")), folder, "classes")
    firsts = features.join(classes.select(F.col("first").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    groups = connected_components(likely_links(firsts, threshold, tolerance, 2 * block, folder), folder, "likely")
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("n"))
    # a fixed number of slots, so small enough to broadcast, keeps most texts without a partner out of the shuffle
    texts = docs.select(F.col("doc_id").cast("bigint"), "text").withColumn("slot", F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS)))
    wanted = groups.select(F.pmod(F.xxhash64("node"), F.lit(SLOTS)).alias("slot")).distinct()
    # the narrow tables are joined first, so that texts pass one join only
    placed = (groups.withColumnRenamed("node", "doc_id").join(classes.select(F.col("first").alias("doc_id"), "copies"), "doc_id")
              .join(sizes, "component"))
    members = texts.join(F.broadcast(wanted), "slot", "left_semi").drop("slot").join(placed, "doc_id")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["component", "low", "high"]):
            own, ids = np.asarray(group.column("own")), np.asarray(group.column("doc_id"))
            if group.column("low")[0].as_py() != group.column("high")[0].as_py() and own.min() == own.max():
                continue
            grams, at, _, _ = word_ngrams(group.column("text").combine_chunks(), n)
            size, shared = shared_counts(grams, at)
            i, j = pairs_between(own)
            linked = (shared[i, j] >= threshold * (size[i] + size[j] - shared[i, j]) - 1e-6) & (ids[i] != ids[j])
            i, j = i[linked], j[linked]
            copies = np.asarray(group.column("copies"))
            links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(ids[local_components(len(ids), i, j)]),
                                              pa.array(links.astype(np.int64))], names=["a", "b", "links"])

    verified = written(block_pairs(members, "component", "n", "doc_id", block)
                       .mapInArrow(verify, "a bigint, b bigint, links bigint"), folder, "verified")
    links = verified.groupBy(F.col("a").alias("first")).agg(F.sum("links").alias("links"))
    final = connected_components(verified.select("a", "b"), folder, "linked").withColumnRenamed("node", "first")
    described = (classes.join(links, "first", "left").join(final, "first", "left")
                 .select("digest", F.coalesce("component", "first").alias("class_id"),
                         (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    known = features.filter("doc_id is not null").select("doc_id", "digest").dropDuplicates(["doc_id"]).join(described, "digest")
    return (docs.select(F.col("doc_id").cast("bigint")).join(known.drop("digest"), "doc_id", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")))
