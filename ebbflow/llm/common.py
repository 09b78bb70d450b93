"""Helpers shared by the text operators."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession

from ebbflow.session import prepare, run_folder

#: Rows per Arrow batch sent to Python workers: long texts make rows of many kilobytes.
ARROW_ROWS = 1000


def session(spark: SparkSession) -> SparkSession:
    """The session with the library's settings and Arrow batches small enough for texts."""
    prepare(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ARROW_ROWS))
    return spark


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A table of the data folder."""
    return session(spark).read.parquet(f"{data_dir}/{table}.parquet")


def work_folder(spark: SparkSession, name: str) -> str:
    """A new folder for the written tables of one call, on the shared file system."""
    return run_folder(spark, name)


def written(df: DataFrame, folder: str, name: str) -> DataFrame:
    """The rows written as Parquet and read back, so that later steps don't repeat the work."""
    path = os.path.join(folder, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_slices(batch: pa.RecordBatch, column: str, max_bytes: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``max_bytes`` of text; a longer text stays whole, alone."""
    n = batch.num_rows
    if not n:
        return
    size = np.asarray(pa.compute.fill_null(pa.compute.binary_length(batch.column(column)), 0), dtype=np.int64)
    part = np.cumsum(size) // max_bytes
    cuts = np.flatnonzero(np.diff(part)) + 1
    for start, end in zip(np.r_[0, cuts], np.r_[cuts, n]):
        yield batch.slice(int(start), int(end - start))


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes back to back, and the n + 1 offsets of the texts in them; null is empty."""
    texts = pa.compute.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """One table per group from batches sorted by ``keys``; a group may span batches.

    Many groups are tiny, so this saves the cost of a Python call from Spark for each.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [np.asarray(batch.column(k)) for k in keys]
        cuts = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
        if held and any(held[-1].column(k)[-1].as_py() != batch.column(k)[0].as_py() for k in keys):
            yield pa.Table.from_batches(held)
            held = []
        for start, end in zip([0, *cuts.tolist()], cuts.tolist()):
            yield pa.Table.from_batches([*held, batch.slice(start, end - start)])
            held = []
        held.append(batch.slice(int(cuts[-1]) if len(cuts) else 0))
    if held:
        yield pa.Table.from_batches(held)


def block_pairs(rows: DataFrame, key: str, size: str, member: str, block: int) -> DataFrame:
    """Deal each group's members into blocks and repeat each row for every pair of blocks it is in.

    Adds ``own`` (the row's block), ``low`` and ``high`` (the pair).  A task then compares
    two blocks of about ``block`` members, however large the group is.
    """
    from pyspark.sql import functions as F
    blocks = F.ceil(F.col(size) / F.lit(block)).cast("int")
    dealt = (rows.withColumn("own", F.pmod(F.xxhash64(member), blocks).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1))))
    return (dealt.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}).drop("other")
            .repartition(key, "low", "high").sortWithinPartitions(key, "low", "high"))
