"""Token ids in directly addressable codes: any token can be read without decoding its block.

An id is split into 8-bit chunks, lowest first.  Level 0 holds the first chunk of
every id, level 1 the second chunk of those ids that have one, and so on.  Beside
the chunks, a level keeps a continuation bitmap (does this id go on in the next
level?) and a rank directory (set bits before every block of 512).  The place of
an id's next chunk is the rank of its bit, so one token costs a few lookups.

The store is a Parquet folder.  Its rows are segments in ascending document order:

=============  ===============  =====================================================
column         type             meaning
=============  ===============  =====================================================
shard          int              file group; shards are in document order
start          bigint           tokens of the shard before the segment
doc_ids        array<bigint>    documents of the segment, in order
lengths        array<bigint>    tokens of each document, with its end id
codes          binary           the segment's tokens, see :func:`encode_ids`
=============  ===============  =====================================================
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ebbflow.llm.common import text_slices
from ebbflow.llm.token_ids import encoder, tokenizer_file

STORE = "shard int, start bigint, doc_ids array<bigint>, lengths array<bigint>, codes binary"
_BLOCK = 64  # bytes of bitmap for each entry of the rank directory


def _padded(bits: np.ndarray) -> np.ndarray:
    """The bitmap with zero bytes up to a whole block."""
    return np.pad(bits, (0, -len(bits) % _BLOCK))


def encode_ids(ids: np.ndarray) -> bytes:
    """Levels one after the other: count of ids, chunks, continuation bitmap, rank directory."""
    rest, parts = ids.astype(np.uint32), []
    while len(rest):
        more = rest > 255
        bits = _padded(np.packbits(more, bitorder="little"))
        before = np.cumsum(np.bitwise_count(bits).reshape(-1, _BLOCK).sum(axis=1, dtype=np.uint32), dtype=np.uint32)
        parts += [struct.pack("<Q", len(rest)), (rest & 255).astype(np.uint8).tobytes(), bits.tobytes(),
                  np.r_[np.uint32(0), before[:-1]].astype("<u4").tobytes()]
        rest = rest[more] >> 8
    return b"".join(parts)


class CodedIds:
    """Read access to a segment's tokens: ``codes[i]`` for one, :meth:`all` for every one."""

    def __init__(self, data: bytes):
        self.levels, at = [], 0
        while at < len(data):
            n = struct.unpack_from("<Q", data, at)[0]
            blocks = -(-n // (8 * _BLOCK))
            chunks = np.frombuffer(data, np.uint8, n, at + 8)
            bits = np.frombuffer(data, np.uint8, blocks * _BLOCK, at + 8 + n)
            before = np.frombuffer(data, "<u4", blocks, at + 8 + n + len(bits))
            self.levels.append((chunks, bits, before))
            at += 8 + n + len(bits) + 4 * blocks

    def __len__(self) -> int:
        return len(self.levels[0][0]) if self.levels else 0

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < len(self):
            raise IndexError(i)
        value = 0
        for level, (chunks, bits, before) in enumerate(self.levels):
            value |= int(chunks[i]) << (8 * level)
            byte, bit = divmod(i, 8)
            if not bits[byte] >> bit & 1:
                break
            block = byte // _BLOCK
            i = (int(before[block]) + int(np.bitwise_count(bits[block * _BLOCK:byte]).sum())
                 + int(bits[byte] & ((1 << bit) - 1)).bit_count())
        return value

    def all(self) -> np.ndarray:
        ids = np.zeros(0, np.uint32)
        for chunks, bits, _ in reversed(self.levels):
            whole = chunks.astype(np.uint32)
            whole[np.unpackbits(bits, count=len(chunks), bitorder="little").view(bool)] |= ids << np.uint32(8)
            ids = whole
        return ids


def write_token_store(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = 1) -> None:
    """Encode every text and write the store, in ascending ``doc_id`` order.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null or
    empty text holds its end id only.  A null id comes first; rows with the same
    id are all written, in any order.  An empty table writes an empty store.
    """
    file = tokenizer_file(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            for part in text_slices(batch, "text"):
                ids, at = encoder(file).encode(part.column("text"), end_id)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([shard], pa.int32()), pa.array([start], pa.int64()),
                     pa.array([part.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                     pa.array([np.diff(at)], pa.list_(pa.int64())), pa.array([encode_ids(ids)], pa.binary())],
                    names=["shard", "start", "doc_ids", "lengths", "codes"])
                start += len(ids)

    (docs.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, STORE).write.parquet(path))


def stored_documents(spark: SparkSession, path: str) -> DataFrame:
    """Each document of a store: ``doc_id, start, n_tokens, ids_crc32``, read from the coded ids.

    ``start`` counts the tokens of all documents before it; ``ids_crc32`` covers
    the ids as little-endian unsigned 32-bit integers.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, lengths = CodedIds(row["codes"]).all().astype("<u4"), np.array(row["lengths"], np.int64)
                ends = np.cumsum(lengths)
                crc = [zlib.crc32(ids[e - n:e]) for e, n in zip(ends, lengths)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["shard"]] * len(ends), pa.int32()), pa.array(row["doc_ids"], pa.int64()),
                     pa.array(row["start"] + ends - lengths), pa.array(lengths), pa.array(crc, pa.int64())],
                    names=["shard", "doc_id", "place", "n_tokens", "ids_crc32"])

    store = spark.read.schema(STORE).parquet(path)
    found = store.mapInArrow(decode, "shard int, doc_id bigint, place bigint, n_tokens bigint, ids_crc32 bigint")
    tokens = F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, n: a + n)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row for each shard
    shards = (store.groupBy("shard").agg(F.sum(tokens).alias("n"))
              .select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base")))
    return (found.join(F.broadcast(shards), "shard")
            .select("doc_id", (F.col("base") + F.col("place")).alias("start"), "n_tokens", "ids_crc32"))
