"""Toxicity by compression distance: which dictionary shortens a text's windows more, the toxic or the ordinary one.

One zstandard dictionary is trained on toxic texts, one of the same size on
ordinary texts.  Each holds the words whose share of documents speaks for its side,
the most frequent ones last, where matches are cheapest.  A window is one word,
repeated so that the cost of its first copy stands out from the frame's fixed cost.
Its two compressed lengths and its own length fall into a cell, and labelled texts
calibrate how much more often toxic texts have windows of that cell.  A text's score
is a logistic function, fitted on other labelled texts, of its windows' evidence.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbflow.llm.common import text_slices

DICTIONARY_BYTES = 8192
WINDOW_BYTES = 40
COPIES = 3
_EDGES = " .,;:!?\"'()[]|"
_CELLS = (WINDOW_BYTES + 1) << 14


def windows(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct words of the texts in lower case, the word at each place, and the texts' offsets."""
    words = pc.utf8_split_whitespace(pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), "")))
    coded = pc.utf8_trim(words.flatten(), characters=_EDGES).dictionary_encode()
    return coded.dictionary.to_pylist(), np.asarray(coded.indices), np.asarray(words.offsets, dtype=np.int64)


def compressed_lengths(dictionary: bytes, parts: list[bytes]) -> np.ndarray:
    """Length of each window, repeated, when compressed on its own with the dictionary."""
    settings = zstandard.ZstdCompressionParameters.from_level(
        9, source_size=128, dict_size=DICTIONARY_BYTES, min_match=4, write_checksum=False, write_content_size=False, write_dict_id=False)
    known = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    compressor = zstandard.ZstdCompressor(dict_data=known, compression_params=settings)
    repeated = [(b" " + p) * COPIES + b" " for p in parts]
    size = np.fromiter(map(len, repeated), np.uint64, len(repeated))
    segments = np.stack([np.cumsum(size) - size, size], axis=1).astype(np.uint64)
    made = compressor.multi_compress_to_buffer(zstandard.BufferWithSegments(b"".join(repeated), segments.tobytes()), threads=1)
    return np.fromiter((len(made[i]) for i in range(len(made))), np.int64, len(parts))


@dataclass
class ToxicityModel:
    ordinary: bytes
    toxic: bytes
    evidence: np.ndarray = field(default_factory=lambda: np.zeros(_CELLS, np.float32))
    weight: float = 0.0
    bias: float = 0.0

    def cells(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The cells of the words' windows, and the word of each; a long word has several windows."""
        coded = [w.encode() for w in words]
        count = np.array([max(1, -(-len(w) // WINDOW_BYTES)) for w in coded], np.int64)
        parts = [w[i:i + WINDOW_BYTES] for w in coded for i in range(0, max(1, len(w)), WINDOW_BYTES)]
        if not parts:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        lengths = [np.minimum(compressed_lengths(d, parts), 127) for d in (self.ordinary, self.toxic)]
        return np.array([len(p) for p in parts]) << 14 | lengths[0] << 7 | lengths[1], np.repeat(np.arange(len(words)), count)

    def word_evidence(self, words: list[str]) -> np.ndarray:
        """For each word, by how much its strongest window speaks for a toxic text; small amounts count nothing."""
        cells, word = self.cells(words)
        out = np.zeros(len(words), np.float32)
        np.maximum.at(out, word, self.evidence[cells] - 0.5)
        return out

    def evidence_of(self, texts: pa.Array, known: dict[str, float]) -> np.ndarray:
        """Evidence of each whole text.  ``known`` keeps the words' evidence between calls."""
        words, which, at = windows(texts)
        new = [w for w in words if w not in known]
        if len(known) + len(new) > 1_000_000:
            known.clear()
            new = words
        known.update(zip(new, self.word_evidence(new).tolist()))
        value = np.fromiter(map(known.__getitem__, words), np.float32, len(words))
        total = np.append(0, np.cumsum(value[which], dtype=np.float64))
        return (total[at[1:]] - total[at[:-1]]) / np.sqrt(np.maximum(np.diff(at), 1))

    def score(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.weight * evidence + self.bias, -30, 30)))


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: dict[int, int], max_chars: int) -> tuple[list, dict]:
    """About so many texts of each class (toxic, text), chosen by a hash of the id, and the count of each class among ``docs``.

    Of a longer text one stretch of ``max_chars`` characters is taken, from a place the hash decides.
    """
    known = (labels.filter("toxic in (0, 1)").join(docs.select("doc_id"), "doc_id", "left_semi")
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    counts = {r[0]: r[1] for r in known.groupBy("toxic").count().collect()}
    draw = F.pmod(F.xxhash64("doc_id", F.lit("toxicity sample")), F.lit(1 << 30))
    share = F.when(F.col("toxic") == 1, 2.0 ** 30 * per_class[1] / counts.get(1, 1)).otherwise(
        2.0 ** 30 * per_class[0] / counts.get(0, 1))
    start = F.lit(1) + F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text") - max_chars, F.lit(0)) + 1).cast("int")
    # the sample's ids are bounded by per_class, so they go to the texts and not the other way round
    rows = (docs.select("doc_id", "text").filter("text is not null").join(F.broadcast(known.filter(draw < share)), "doc_id")
            .select("toxic", F.substring("text", start, F.lit(max_chars)).alias("text"))
            .limit(2 * sum(per_class.values())).collect())
    return sorted((r["toxic"], r["text"]) for r in rows), counts


def _dictionary(words: list[tuple[int, str]]) -> bytes:
    return (" ".join(w for _, w in sorted(words)) + " ").encode()[-DICTIONARY_BYTES:]


def train(sample: list[tuple[int, str]], counts: dict[int, int], seed: int = 5) -> ToxicityModel | None:
    """Fit dictionaries and evidence on four fifths of the texts, and the logistic function on the rest."""
    order = np.random.default_rng(seed).permutation(len(sample))
    sample = [sample[i] for i in order]
    learn, rest = sample[len(sample) // 5:], sample[:len(sample) // 5]
    if any(len({t for t, _ in part}) < 2 for part in (learn, rest)):
        return None
    found, size = (Counter(), Counter()), Counter(t for t, _ in learn)
    for toxic, text in learn:
        found[toxic].update({w.strip(_EDGES) for w in text.lower().split()})
    least = max(3, size[1] // 170)
    toxic = [(n, w) for w, n in found[1].items() if n >= least and n / size[1] > 30 * (found[0][w] + 0.5) / size[0]]
    taken = {w for _, w in toxic}
    model = ToxicityModel(_dictionary([(n, w) for w, n in found[0].items() if n >= 3 and w not in taken]), _dictionary(toxic))
    words = list(found[0] | found[1])
    cells, word = model.cells(words)
    texts = [np.array([c[w] for w in words], np.float64)[word] for c in found]
    seen = [np.bincount(cells, t, _CELLS) for t in texts]
    both = 5 * (seen[0] + seen[1]) / max(seen[0].sum() + seen[1].sum(), 1) + 0.02
    model.evidence = (np.log((seen[1] + both) / max(seen[1].sum(), 1))
                      - np.log((seen[0] + both) / max(seen[0].sum(), 1))).astype(np.float32)
    _fit_logistic(model, rest, counts)
    return model


def _fit_logistic(model: ToxicityModel, rest: list[tuple[int, str]], counts: dict[int, int]) -> None:
    """Newton steps on weighted texts, so that the classes count as in all labelled rows."""
    label = np.array([t for t, _ in rest])
    value = model.evidence_of(pa.array([x for _, x in rest], pa.string()), {})
    share = np.array([counts[0] / (label == 0).sum(), counts[1] / (label == 1).sum()])[label]
    share /= share.mean()
    x, beta = np.stack([value / max(value.std(), 1e-9), np.ones(len(value))], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (share * (p - label)) + 0.01 * beta
        bend = (x * (share * p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2)
        step = np.linalg.solve(bend, slope)
        beta -= step / max(1.0, np.abs(step).max() / 2)
    model.weight, model.bias = float(beta[0] / max(value.std(), 1e-9)), float(beta[1])


def score_toxicity(docs: DataFrame, labelled: DataFrame, labels: DataFrame, toxic_texts: int = 2500,
                   ordinary_texts: int = 9000, max_chars: int = 6000) -> DataFrame:
    """The toxicity of every whole text, learned from the texts of ``labelled`` and ``labels.toxic``.

    ``docs`` and ``labelled`` need ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and
    ``toxic`` (0, 1 or null); other columns are ignored.  Returns one row per input row:
    ``doc_id, score, predicted``; ``predicted`` is 1 from a score of 0.5.  A null or empty
    text has no evidence and so a low score.  Only labels of ``labelled`` documents are
    used; of two labels for one id the toxic one counts.  The model is fitted on about
    ``toxic_texts`` and ``ordinary_texts`` labelled rows, at most ``max_chars`` characters
    of each.  Where the labels lack one class, every score is 0.
    """
    model = train(*labelled_sample(labelled, labels, {0: ordinary_texts, 1: toxic_texts}, max_chars))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, float] = {}
        for batch in batches:
            for part in text_slices(batch, "text"):
                value = model.score(model.evidence_of(part.column("text"), known)) if model else np.zeros(part.num_rows)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(value), pa.array((value >= 0.5).astype(np.int32))],
                                                 names=["doc_id", "score", "predicted"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(score, "doc_id bigint, score double, predicted int")
