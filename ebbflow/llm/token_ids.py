"""Token ids of whole texts with a tokenizer file of the ``tokenizers`` library.

The tokenizer's split rule never joins characters across white space, so a text's
ids are the ids of its white-space-separated chunks in order.  Chunks repeat a
lot: each distinct chunk is encoded once per worker and then looked up.
"""

from __future__ import annotations

import os
import sys
import types
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Distinct chunks that a worker remembers before it starts again.
CACHED_CHUNKS = 1_000_000


def tokenizer_file(path: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The given path, or the named file in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte: itself if printable, else 256 and up."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(rest)}


def _is_plain(chunk: str) -> bool:
    """Whether a chunk is one word, perhaps with a full stop or comma: it needs no further splitting.

    Other capitals than A-Z are left to the tokenizer's own lower-casing.
    """
    word = chunk[:-1] if chunk[-1] in ".," else chunk
    return word.isalpha() and (word.isascii() or word == word.lower() and unicodedata.is_normalized("NFC", word))


class ChunkEncoder:
    """Encodes arrays of texts; remembers the ids of the chunks it has seen.

    Most chunks are plain words.  They skip the tokenizer's normalising and split
    rules, which cost more than the merges: a second copy of the tokenizer gets many
    of them in one string, and the ids that end a word show where each one stops.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers
        self.tokenizer, self.merger = Tokenizer.from_file(path), Tokenizer.from_file(path)
        self.merger.normalizer, self.merger.pre_tokenizer = None, pre_tokenizers.WhitespaceSplit()
        self.letters = byte_letters()
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.forget()

    def forget(self) -> None:
        self.known = {"": 0}
        self.starts = np.zeros(2, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def learn(self, chunks: list[str]) -> None:
        plain, other = [], []
        for c in chunks:
            (plain if _is_plain(c) else other).append(c)
        self._remember(plain, *self._merge([c.lower() for c in plain]))
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast(other, add_special_tokens=False)]
        self._remember(other, np.array([i for e in encoded for i in e], np.uint32),
                       np.cumsum(np.fromiter(map(len, encoded), np.int64, len(encoded))))

    def _merge(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of plain chunks back to back, and where each chunk ends."""
        marked = [c[-1] in ".," for c in chunks]
        spaced = [f"{c[:-1]} {c[-1]}" if m else c for c, m in zip(chunks, marked)]
        lines = [" ".join(spaced[i:i + 200]) for i in range(0, len(spaced), 200)]
        lines = [x if x.isascii() else " ".join(w.encode().decode("latin-1").translate(self.letters)
                                                for w in x.split(" ")) for x in lines]
        ids = [np.array(e.ids, np.uint32) for e in self.merger.encode_batch_fast(lines, add_special_tokens=False)]
        ids = np.concatenate([np.zeros(0, np.uint32), *ids])
        return ids, np.flatnonzero(self.ends_word[ids])[np.cumsum(np.array(marked, np.int64) + 1) - 1] + 1

    def _remember(self, chunks: list[str], ids: np.ndarray, ends: np.ndarray) -> None:
        self.known.update(zip(chunks, range(len(self.known), len(self.known) + len(chunks))))
        self.starts = np.concatenate([self.starts, ends + self.starts[-1]])
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts back to back, each text followed by ``end_id``, and the n + 1 offsets."""
        chunks = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
        coded = chunks.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.known) + len(distinct) > CACHED_CHUNKS:
            self.forget()
        new = [c for c in distinct if c not in self.known]
        if new:
            self.learn(new)
        place = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))
        # the end id is one more chunk after each text
        at = np.asarray(chunks.offsets, dtype=np.int64)
        which = np.insert(place[np.asarray(coded.indices)], at[1:], -1)
        begin = np.append(self.starts[:-1], len(self.ids))[which]
        length = np.append(np.diff(self.starts), 1)[which]
        ends = np.append(0, np.cumsum(length))
        source = np.repeat(begin - ends[:-1], length) + np.arange(ends[-1])
        return np.append(self.ids, np.uint32(end_id))[source], ends[at + np.arange(len(at))]


def encoder(path: str) -> ChunkEncoder:
    """This worker's encoder for a tokenizer file, kept from task to task.

    Functions reach the workers by value, so a module variable would not outlive
    the task; the encoder hangs on a module of its own instead.
    """
    store = sys.modules.setdefault("_ebbflow_encoders", types.ModuleType("_ebbflow_encoders"))
    if not hasattr(store, "by_path"):
        store.by_path = {}
    if path not in store.by_path:
        store.by_path[path] = ChunkEncoder(path)
    return store.by_path[path]
