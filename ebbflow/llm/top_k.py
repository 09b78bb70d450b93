"""Exact top-k inner products with Fagin's threshold algorithm.

Candidates are dealt into blocks.  Inside a block every dimension has a list of its
candidates sorted by value.  The lists are read from both ends, further in each
round, and every candidate met is scored in full.  The values where reading has
got to bound the score of all candidates not met yet.  When that bound is below
a query's k-th best score, the block is done for this query.

Which candidates a round meets does not depend on the query.  So a block is put into
the order in which its candidates are met, and a round is one matrix product for
many queries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FOUND = "query_id bigint, vec_id bigint, score bigint"
#: Scores that a task holds at once.
SCORES = 1 << 18


def exact_type(vectors: np.ndarray, queries: np.ndarray) -> type:
    """Floats, which multiply much faster, where they hold every inner product of these integers exactly."""
    largest = [max(int(x.max()), -int(x.min())) for x in (vectors, queries)]
    return np.float64 if vectors.shape[1] * largest[0] * largest[1] < 2 ** 53 else np.int64


class SortedLists:
    """A block of vectors in the order in which reading the sorted list of each dimension meets them.

    The first round reads ``first`` entries from both ends of each list, every other one twice as many as that before.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, first: int):
        n, size = vectors.shape
        depths = [min(first, n)]
        while 2 * depths[-1] < n:
            depths.append(min(2 * depths[-1] + first, n))
        depths = np.array(depths)
        from_end = np.minimum(np.arange(n), np.arange(n)[::-1])
        round_of = np.searchsorted(depths, from_end, side="right")
        met = np.full(n, len(depths))
        self.low, self.high = np.empty((2, len(depths), size), vectors.dtype)
        for d in range(size):
            order = np.argsort(vectors[:, d])
            met[order] = np.minimum(met[order], round_of)
            self.low[:, d], self.high[:, d] = vectors[order[depths - 1], d], vectors[order[n - depths], d]
        by_round = np.argsort(met, kind="stable")
        self.ids, self.vectors = ids[by_round], vectors[by_round]
        self.ends = np.cumsum(np.bincount(met, minlength=len(depths)))

    def top(self, ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each query its id, repeated, and ids and scores of its k best candidates.

        Candidates with the query's own id are left out; ties go to the smaller id.
        """
        n, start, left = len(self.ids), 0, np.arange(len(ids))
        lowest = -np.inf if queries.dtype == np.float64 else np.iinfo(np.int64).min
        scores = np.empty((len(ids), n), queries.dtype)
        for end, low, high in zip(self.ends, self.low, self.high):
            asked = queries[left]
            new = asked @ self.vectors[start:end].T
            new[ids[left, None] == self.ids[start:end]] = lowest
            scores[left, start:end] = new
            kth = np.partition(scores[left, :end], end - k, axis=1)[:, end - k] if end >= k else np.full(len(left), lowest)
            bound = np.maximum(asked, 0) @ high + np.minimum(asked, 0) @ low
            done = (kth > bound) | (end == n)
            for i, least in zip(left[done], kth[done]):
                place = np.flatnonzero(scores[i, :end] >= least)
                place = place[self.ids[place] != ids[i]]
                best = place[np.lexsort((self.ids[place], -scores[i, place]))[:k]]
                yield np.full(len(best), ids[i]), self.ids[best], scores[i, best].astype(np.int64)
            start, left = end, left[~done]
            if not len(left):
                return


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, block: int = 20_000, query_block: int = 2_000) -> DataFrame:
    """The ``k`` candidates with the largest inner product for each query, itself excluded.

    Both tables have ``vec_id`` and ``vector`` (array<bigint>); other columns are
    ignored.  Returns ``query_id, rank, vec_id, score``; fewer than ``k`` rows where
    there are fewer candidates.  Equal scores go to the smaller id.  Rows with a null
    id, a null vector or a null component take no part.  Only vectors of the same
    length are compared.  Each task compares one block of queries with one block of
    candidates, so neither table has to fit into a task.
    """
    def usable(df: DataFrame) -> DataFrame:
        return df.select("vec_id", "vector").filter(
            "vec_id is not null and vector is not null and not exists(vector, x -> x is null)")

    def dealt(df: DataFrame, blocks: int) -> DataFrame:
        return df.withColumn("own", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))

    vectors, queries = usable(vectors), usable(queries)
    n, m = max(1, -(-vectors.count() // block)), max(1, -(-queries.count() // query_block))
    size = F.size("vector").alias("size")
    pairs = (dealt(vectors, n).select(size, F.col("own").alias("b"), F.explode(F.sequence(F.lit(0), F.lit(m - 1))).alias("q"),
                                      F.lit(False).alias("asks"), "vec_id", "vector")
             .unionByName(dealt(queries, m).select(
                 size, F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n - 1).cast("bigint"))).alias("b"),
                 F.col("own").cast("int").alias("q"), F.lit(True).alias("asks"), "vec_id", "vector")))

    def search(table: pa.Table) -> pa.Table:
        size = table.column("size")[0].as_py()
        values = np.asarray(table.column("vector").combine_chunks().flatten()).reshape(-1, size)
        ids, asks = np.asarray(table.column("vec_id")), np.asarray(table.column("asks"))
        found = []
        if asks.any() and not asks.all():
            kind = exact_type(values[~asks], values[asks])
            lists = SortedLists(ids[~asks], values[~asks].astype(kind), 4 * k)
            some = max(1, SCORES // len(lists.ids))
            for at in range(0, int(asks.sum()), some):
                found += lists.top(ids[asks][at:at + some], values[asks][at:at + some].astype(kind), k)
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
        return pa.table(columns, names=["query_id", "vec_id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (pairs.groupBy("size", "b", "q").applyInArrow(search, FOUND)
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
