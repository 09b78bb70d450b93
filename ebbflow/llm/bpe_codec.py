"""Encoding and decoding with a byte-level BPE vocabulary, by batched merge rounds in numpy.

A text is cut at special tokens and at single spaces.  The distinct chunks that a worker
has not seen are split into words by the tokenizer's pattern and encoded together: the
words' symbols lie in one flat array, and in every round each word merges its lowest-ranked pair.  A pair's
rank is found by binary search over the sorted keys of all merges.  Finished words leave
the array, so a round costs only what is still to be merged.

Texts are encoded where they are read: nothing is shuffled or sent to the driver.
"""

from __future__ import annotations

import json
import sys
import types
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from ebbflow.llm.common import text_slices, utf8_bytes
from ebbflow.llm.token_ids import CACHED_CHUNKS, byte_letters, tokenizer_file

#: The split pattern of byte-level vocabularies.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
NO_RANK = np.iinfo(np.int64).max
#: Bytes of words that are merged at once.
ROUND_BYTES = 1 << 22


def _flat(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The parts' bytes back to back, and their n + 1 offsets."""
    return np.frombuffer(b"".join(parts), np.uint8), np.cumsum([0, *map(len, parts)])


def _gather(values: np.ndarray, at: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chosen slices of ``values`` (slice i is at[i]:at[i + 1]) back to back, and their offsets."""
    length = np.diff(at)[which]
    ends = np.append(0, np.cumsum(length))
    return values[np.repeat(at[which] - ends[:-1], length) + np.arange(ends[-1])], ends


def before_words(data: np.ndarray) -> np.ndarray:
    """Where UTF-8 text can be cut without changing its words: at single spaces between visible characters.

    The split pattern starts a new word at such a space.  Of the characters beyond ASCII
    only those of two bytes from U+00C0 on count as visible here.
    """
    visible, wide = (data > 32) & (data < 127), (data >= 0xC3) & (data < 0xE0)
    cut = data == 32
    cut[:1] = cut[-1:] = False
    cut[1:] &= visible[:-1] | np.append(False, wide[:-2])[:len(data) - 1]
    cut[:-1] &= (visible | wide)[1:]
    return cut


class Bpe:
    """A byte-level BPE vocabulary from a tokenizer file."""

    def __init__(self, path: str):
        import regex
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        vocabulary, merges = settings["model"]["vocab"], settings["model"]["merges"]
        byte_of = {letter: byte for byte, letter in byte_letters().items()}
        special = {t["content"]: t["id"] for t in settings["added_tokens"]}
        tokens = [b""] * (max([*vocabulary.values(), *special.values()]) + 1)
        for token, i in vocabulary.items():
            tokens[i] = bytes(map(byte_of.__getitem__, token))
        for token, i in special.items():
            tokens[i] = token.encode()
        self.token_bytes, self.token_at = _flat(tokens)
        self.byte_id = np.array([vocabulary[letter] for _, letter in sorted(byte_letters().items())], np.int64)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        keys = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in pairs], np.int64)
        self.rank = np.argsort(keys, kind="stable")
        self.keys = keys[self.rank]
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        self.special = special
        self.words = regex.compile(SPLIT).findall
        self.parts = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")").split if special else None
        self.forget()

    def forget(self) -> None:
        """Start with the special tokens as the only known words."""
        self.known = {word: i for i, word in enumerate(self.special)}
        self.ids = np.fromiter(self.special.values(), np.int32)
        self.at = np.arange(len(self.special) + 1)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of symbols; ``NO_RANK`` if nothing merges them."""
        key = left << 32 | right
        place = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[place] == key, self.rank[place], NO_RANK)

    def merge(self, symbols: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of words (word i is at[i]:at[i + 1]) to the end; returns ids and offsets."""
        n = len(at) - 1
        word = np.repeat(np.arange(n), np.diff(at))
        done_word, done = [], []
        rank = np.full(len(symbols), NO_RANK)  # of each symbol with the next one
        inside = np.flatnonzero(word[1:] == word[:-1])
        rank[inside] = self.ranks(symbols[inside], symbols[inside + 1])
        while len(symbols):
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            length = np.diff(np.append(starts, len(word)))
            least = np.minimum.reduceat(rank, starts)
            finished = np.repeat(least == NO_RANK, length)
            if finished.any():
                done_word.append(word[finished])
                done.append(symbols[finished])
                stay = ~finished
                symbols, word, rank = symbols[stay], word[stay], rank[stay]
                least, length = least[least != NO_RANK], length[least != NO_RANK]
                if not len(symbols):
                    break
            first = np.flatnonzero(rank == np.repeat(least, length))
            # of overlapping pairs (aaa) every second one merges, from the left
            run = np.cumsum(np.append(True, np.diff(first) != 1)) - 1
            begin = first[np.flatnonzero(np.append(True, np.diff(first) != 1))]
            first = first[(first - begin[run]) % 2 == 0]
            symbols[first] = self.merged[rank[first]]
            keep = np.ones(len(symbols), bool)
            keep[first + 1] = False
            place = np.cumsum(keep) - 1
            symbols, word, rank, first = symbols[keep], word[keep], rank[keep], place[first]
            # the pairs that end or begin with a merged symbol are new
            new = np.zeros(len(word), bool)
            new[first] = new[first[first > 0] - 1] = True
            new = np.flatnonzero(new)
            rank[new] = NO_RANK
            new = new[:-1] if new[-1] == len(word) - 1 else new
            new = new[word[new] == word[new + 1]]
            rank[new] = self.ranks(symbols[new], symbols[new + 1])
        word, ids = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (done_word, done))
        order = np.argsort(word, kind="stable")
        return ids[order].astype(np.int32), np.append(0, np.cumsum(np.bincount(word, minlength=n)))

    def learn(self, chunks: list[str]) -> None:
        """Encode new chunks and remember them, in this order."""
        if not chunks:
            return
        words, ends = [], [0]
        for chunk in chunks:
            words += self.words(chunk)
            ends.append(len(words))
        coded = pa.array(words, pa.large_string()).dictionary_encode()
        data, at = utf8_bytes(coded.dictionary)
        cuts = np.unique(np.searchsorted(at, np.arange(0, at[-1] + ROUND_BYTES, ROUND_BYTES)).clip(max=len(at) - 1))
        merged = [self.merge(self.byte_id[data[at[a]:at[b]]], at[a:b + 1] - at[a]) for a, b in zip(cuts[:-1], cuts[1:])]
        ids, length = (np.concatenate([np.zeros(0, np.int32), *x]) for x in zip(*((i, np.diff(e)) for i, e in merged)))
        ids, at = _gather(ids, np.append(0, np.cumsum(length)), np.asarray(coded.indices))
        self.ids = np.concatenate([self.ids, ids])
        self.at = np.concatenate([self.at, at[ends[1:]] + self.at[-1]])
        self.known.update(zip(chunks, range(len(self.known), len(self.known) + len(chunks))))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts back to back, and the n + 1 offsets of the texts in them; null is empty."""
        ends, special = np.arange(len(texts) + 1), None
        if self.special and any(pc.any(pc.match_substring(texts, token)).as_py() for token in self.special):
            parts = [self.parts(text or "") for text in texts.to_pylist()]
            ends = np.cumsum([0, *map(len, parts)])
            texts = pa.array([part for each in parts for part in each], pa.large_string())
            special = np.array([part in self.special for each in parts for part in each])
        data, at = utf8_bytes(texts)
        cut = before_words(data)
        if special is not None:
            cut &= ~np.repeat(special, np.diff(at))
        cut[at[:-1][np.diff(at) > 0]] = True
        start = np.append(np.flatnonzero(cut), len(data))
        chunks = pa.Array.from_buffers(pa.large_string(), len(start) - 1, [None, pa.py_buffer(start), pa.py_buffer(data)])
        coded = chunks.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.known) + len(distinct) > CACHED_CHUNKS:
            self.forget()
        place = np.fromiter(map(self.known.get, distinct, repeat(-1)), np.int64, len(distinct))
        new = np.flatnonzero(place < 0)
        place[new] = len(self.known) + np.arange(len(new))
        self.learn([distinct[i] for i in new.tolist()])
        ids, found = _gather(self.ids, self.at, place[np.asarray(coded.indices)])
        return ids, found[np.searchsorted(start, at[ends])]

    def decode(self, ids: np.ndarray, at: np.ndarray) -> list[str]:
        """The text of each slice of ids; bytes that are not UTF-8 become U+FFFD."""
        data, ends = _gather(self.token_bytes, self.token_at, ids)
        data, ends = data.tobytes(), ends[at].tolist()
        return [data[a:b].decode("utf-8", "replace") for a, b in zip(ends[:-1], ends[1:])]


def vocabulary(path: str) -> Bpe:
    """This worker's vocabulary for a tokenizer file, kept from task to task on a module of its own."""
    store = sys.modules.setdefault("_ebbflow_bpe", types.ModuleType("_ebbflow_bpe"))
    if not hasattr(store, "by_path"):
        store.by_path = {}
    if path not in store.by_path:
        store.by_path[path] = Bpe(path)
    return store.by_path[path]


def encode_bytes(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Each document's ids: ``doc_id, ids``, one row per input row.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null or empty
    text has no ids.  The strings of special tokens become their ids.  ``tokenizer`` is
    the path of a byte-level BPE file, by default ``byte_bpe_50k.json`` in the folder that
    TOKENIZER_DIR names.
    """
    file = tokenizer_file(tokenizer, "byte_bpe_50k.json")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                ids, at = vocabulary(file).encode(part.column("text"))
                lists = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists], names=["doc_id", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids array<int>")


def decode_bytes(coded: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """The rows of ``coded`` with ``text`` in place of ``ids``: what the ids stand for; null or no ids give an empty text."""
    file = tokenizer_file(tokenizer, "byte_bpe_50k.json")
    kept = [f for f in coded.schema.fields if f.name not in ("ids", "text")]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            at = np.append(0, np.cumsum(np.asarray(pc.fill_null(pc.list_value_length(ids), 0), np.int64)))
            texts = vocabulary(file).decode(np.asarray(ids.flatten()), at)
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), pa.array(texts, pa.string())],
                                             names=[*(f.name for f in kept), "text"])

    return coded.select(*(f.name for f in kept), "ids").mapInArrow(decode, StructType([*kept, StructField("text", StringType())]))
