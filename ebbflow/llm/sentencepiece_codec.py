"""Encoding and decoding with a SentencePiece BPE model, through a lattice of pieces.

A text is cut into words (a run of spaces and what follows), and a worker encodes each
distinct word once.  The words' substrings of bounded length are joined with the piece
table, one character longer at each step, which leaves the edges of a lattice.  A fold
over the lattice then merges neighbouring symbols, best piece first, until no piece joins
two of them.  For a BPE model this, not the path with the largest sum of scores, is what
the model means.

Texts are encoded where they are read: nothing is shuffled, written or sent to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ebbflow.llm.common import text_slices, utf8_bytes
from ebbflow.llm.token_ids import CACHED_CHUNKS, tokenizer_file

#: Characters of words that are folded at once; a longer word is folded alone.
FOLD_CHARS = 1 << 16
_SPACE = "▁"  # stands for a space in pieces
_NONE = np.iinfo(np.int32).max  # the level of an edge that no piece has


def piece_table(spark: SparkSession, model: str | None = None) -> DataFrame:
    """``piece, id, score, utf8`` of the model's pieces; ``utf8`` is the text's bytes in hexadecimal."""
    from sentencepiece import SentencePieceProcessor
    known = SentencePieceProcessor(model_file=tokenizer_file(model, "piece_bpe_32k.model"))
    rows = []
    for i in range(known.get_piece_size()):
        piece = known.id_to_piece(i)
        if known.is_byte(i):
            rows.append((piece, i, None, piece[3:5]))
        elif not known.is_control(i) and not known.is_unknown(i):
            rows.append((piece, i, known.get_score(i), piece.replace(_SPACE, " ").encode().hex().upper()))
    return spark.createDataFrame(rows, "piece string, id int, score double, utf8 string")


def fold(level: np.ndarray) -> np.ndarray:
    """Where symbols begin once no piece joins two neighbours: one flag per character.

    ``level[d, a]`` ranks the piece of ``d + 1`` characters that begins at ``a`` (0 is the
    best; ``_NONE``: no such piece), and is overwritten.  The result is that of merging one
    best pair at a time, the first of equal ones.  Each round merges all pairs that no better
    piece can still take a symbol from, and the best pair of each stretch that no piece crosses.
    """
    longest, n = level.shape
    begins = np.ones(n + 1, bool)
    while True:
        at = np.flatnonzero(begins)
        size = at[2:] - at[:-2]
        pair = np.where(size <= longest, level[np.minimum(size, longest) - 1, at[:-2]], _NONE)
        if (pair == _NONE).all():
            return begins[:-1]
        # the best piece across each position, of those that still begin and end with a symbol
        across, best = np.full(n + 1, _NONE, np.int32), np.full(n, _NONE, np.int32)
        for d in range(min(longest, n) - 1, 0, -1):
            level[d, :n - d][~(begins[:n - d] & begins[d + 1:])] = _NONE
            np.minimum(best, level[d], out=best)
            np.minimum(across[d:n], best[:n - d], out=across[d:n])
        left, right = across[at[:-2]], across[at[2:]]
        sure = np.flatnonzero((pair < _NONE) & (pair <= left) & (pair <= right))
        # sure pairs that overlap are equal (aaa): every second one merges, from the left
        opens = np.append(True, np.diff(sure) != 1)[:len(sure)]
        first = sure[opens][np.cumsum(opens) - 1]
        sure = sure[((sure - first) % 2 == 0) & (pair[first] < left[first])]
        stretch = np.flatnonzero(np.append(True, across[at[1:-2]] == _NONE))
        order = np.minimum.reduceat(pair.astype(np.int64) * len(at) + np.arange(len(pair)), stretch)
        top = order[order < _NONE * len(at)] % len(at)
        begins[at[np.append(sure, top) + 1]] = False


class PieceCoder:
    """Encodes arrays of texts with the rows of a piece table; remembers the ids of the words it has seen."""

    def __init__(self, pieces: list[Row]):
        usable = [p for p in pieces if p["score"] is not None]
        self.first_byte = min((p["id"] for p in pieces if p["score"] is None), default=None)
        self.ids = np.array([p["id"] for p in usable], np.int32)
        self.level = np.unique([-p["score"] for p in usable], return_inverse=True)[1].astype(np.int32)
        self.longest = max(len(p["piece"]) for p in usable)
        # every beginning of a piece is a node, found by its own beginning and its last character
        node, step = {"": 0}, []
        for p in usable:
            for end in range(1, len(p["piece"]) + 1):
                if p["piece"][:end] not in node:
                    step.append(node[p["piece"][:end - 1]] << 21 | ord(p["piece"][end - 1]))
                    node[p["piece"][:end]] = len(node)
        order = np.argsort(step)
        self.steps, self.next = np.array(step, np.int64)[order], order + 1
        self.piece = np.full(len(node), -1, np.int32)
        self.piece[[node[p["piece"]] for p in usable]] = np.arange(len(usable))
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.coded = pa.array([], pa.list_(pa.int32()))

    def edges(self, points: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The piece of ``d + 1`` characters from each position, or -1, as row ``d``; ``end`` is where the position's word ends."""
        found = np.full((self.longest, len(points)), -1, np.int32)
        start, node = np.arange(len(points)), np.zeros(len(points), np.int64)
        for d in range(self.longest):
            inside = start + d < end[start]
            start, node = start[inside], node[inside]
            step = node << 21 | points[start + d]
            place = np.minimum(np.searchsorted(self.steps, step), len(self.steps) - 1)
            hit = self.steps[place] == step
            start, node = start[hit], self.next[place[hit]]
            found[d, start] = self.piece[node]
        return found

    def encode_words(self, words: list[str]) -> pa.ListArray:
        """The ids of each word; a character without a piece becomes its UTF-8 bytes."""
        points = np.frombuffer("".join(words).replace(" ", _SPACE).encode("utf-32-le"), np.uint32).astype(np.int64)
        at = np.cumsum([0, *map(len, words)])
        found = self.edges(points, np.repeat(at[1:], np.diff(at)))
        begin = np.flatnonzero(fold(np.where(found < 0, _NONE, self.level[found])))
        piece = found[np.diff(np.append(begin, len(points))) - 1, begin]
        strange = piece < 0
        char = points[begin]
        count = np.where(strange, 1 + (char > 0x7F) + (char > 0x7FF) + (char > 0xFFFF), 1)
        ids = np.repeat(self.ids[piece], count)
        if strange.any():
            data = char[strange].astype("<u4").tobytes().decode("utf-32-le").encode()
            ids[np.repeat(strange, count)] = np.frombuffer(data, np.uint8).astype(np.int32) + self.first_byte
        ends = np.append(0, np.cumsum(count))[np.searchsorted(begin, at)]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))

    def learn(self, words: list[str]) -> None:
        """Encode new words and remember them, in this order."""
        part = np.cumsum([0, *map(len, words)])[:-1] // FOLD_CHARS
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(words)]
        self.coded = pa.concat_arrays([self.coded, *(self.encode_words(words[a:b]) for a, b in zip(cuts, cuts[1:]) if a < b)])
        self.known.update(zip(words, range(len(self.known), len(self.coded))))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text; null and empty texts have none."""
        data, at = utf8_bytes(texts)
        filled = np.diff(at) > 0
        data = np.insert(data, at[:-1][filled], 32)  # the model puts a space before each text
        at = at + np.append(0, np.cumsum(filled))
        cut = data == 32
        cut[1:] &= (data[:-1] != 32) & (data[:-1] != _SPACE.encode()[-1])  # a written space sign may go on in a space
        cut[at[:-1][filled]] = True
        start = np.append(np.flatnonzero(cut), len(data))
        words = pa.Array.from_buffers(pa.large_string(), len(start) - 1, [None, pa.py_buffer(start), pa.py_buffer(data)]).dictionary_encode()
        distinct = words.dictionary.to_pylist()
        if len(self.known) + len(distinct) > CACHED_CHUNKS:
            self.forget()
        place = np.fromiter(map(self.known.get, distinct, repeat(-1)), np.int64, len(distinct))
        new = np.flatnonzero(place < 0)
        place[new] = len(self.known) + np.arange(len(new))
        self.learn([distinct[i] for i in new.tolist()])
        coded = self.coded.take(pa.array(place[np.asarray(words.indices)]))
        ends = np.asarray(coded.offsets)[np.searchsorted(start, at)]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), coded.flatten())


def encode_texts(docs: DataFrame, pieces: DataFrame) -> DataFrame:
    """Each document's ids: ``doc_id, text, ids``, one row per input row.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null or empty
    text has no ids, and an empty table gives an empty one.  A worker needs some 300 bytes
    for each character of the longest word, so a text without spaces may have millions.
    """
    coder = PieceCoder(pieces.collect())  # the vocabulary bounds it

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                yield pa.RecordBatch.from_arrays([*part.columns, coder.encode(part.column("text"))], names=["doc_id", "text", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, text string, ids array<int>")


def decoded(ids: Column, pieces: DataFrame) -> Column:
    """The text that the ids stand for; no ids give an empty text, null gives null."""
    utf8 = {r["id"]: r["utf8"] for r in pieces.select("id", "utf8").collect()}  # the vocabulary bounds it
    table = F.split(F.lit(" ".join(utf8.get(i, "") for i in range(max(utf8) + 1))), " ")
    joined = F.array_join(F.transform(ids, lambda i: F.try_element_at(table, i + 1)), "")
    return F.substr(F.decode(F.unhex(joined), "UTF-8"), F.lit(2))  # without the first space


def decode_ids(coded: DataFrame, pieces: DataFrame) -> DataFrame:
    """The text of each row of ids: ``doc_id, text``."""
    return coded.select("doc_id", decoded(F.col("ids"), pieces).alias("text"))
