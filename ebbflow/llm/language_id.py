"""Language identification with averaged hashed subword embeddings and a linear softmax.

A text is the mean of the embeddings of its byte 3-grams and 4-grams, hashed into
a fixed number of buckets; a linear layer turns the mean into one logit for each
language.  Embeddings and layer are trained together by stochastic gradient
descent in numpy.  A temperature fitted on texts kept from training calibrates
the probabilities.

A softmax is as sure of a language that it never saw as of any other.  So a text is
rejected by how familiar its 4-grams are, whichever of the languages has them: texts
that mix languages stay.  The bound lies between the texts kept from training and
the same texts with their language left out or their letters shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbflow.llm.common import text_slices, utf8_bytes

UNKNOWN = "und"
BUCKETS_LOG2 = 16
#: A text of so many bytes counts half by its own 4-grams.
SHORT_BYTES = 20
#: Bytes as the model sees them: letters in lower case, every other ASCII character a space.
_SEEN = np.arange(256, dtype=np.uint32)
_SEEN[:128] = [ord(chr(c).lower()) if chr(c).isalpha() else 32 for c in range(128)]


def gram_buckets(text: np.ndarray) -> np.ndarray:
    """Buckets of the 3-gram and the 4-gram that start at each byte, as two rows; the text has 3 bytes more."""
    b = _SEEN[text]
    three = b[:-3] | b[1:-2] << 8 | b[2:-1] << 16
    mixed = np.stack([three ^ np.uint32(0xFF000000), three | b[3:] << 24]) * np.uint32(0x9E3779B1)
    return mixed >> np.uint32(32 - BUCKETS_LOG2)


@dataclass
class LanguageModel:
    languages: list[str]
    table: np.ndarray  # logit contribution of each bucket: embedding times linear layer
    bias: np.ndarray
    temperature: float
    familiar: np.ndarray  # of each bucket's 4-gram: log of its frequency against an even spread
    usual: float = 0.0
    least_familiar: float = -np.inf

    def logits(self, data: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Logits of texts given back to back; an empty text has the bias only."""
        size = np.diff(at)
        full = np.flatnonzero(size)
        out = np.repeat(self.bias[None, :], len(size), axis=0)
        if len(full):
            buckets = gram_buckets(np.append(data, np.full(3, 32, np.uint8)))
            for k in range(len(self.languages)):
                column = np.ascontiguousarray(self.table[:, k])
                sums = np.add.reduceat(column[buckets[0]] + column[buckets[1]], at[full], dtype=np.float64)
                out[full, k] += sums / (2 * size[full])
        return out

    def familiarity(self, data: np.ndarray, at: np.ndarray, familiar: np.ndarray | None = None) -> np.ndarray:
        """Mean familiarity of the texts' 4-grams; short texts, which tell little, lean to the usual value."""
        size = np.diff(at)
        full, total = np.flatnonzero(size), np.zeros(len(size))
        if len(full):
            buckets = gram_buckets(np.append(data, np.full(3, 32, np.uint8)))[1]
            total[full] = np.add.reduceat((self.familiar if familiar is None else familiar)[buckets], at[full], dtype=np.float64)
        return (total + SHORT_BYTES * self.usual) / (size + SHORT_BYTES)

    def confidence(self, logits: np.ndarray) -> np.ndarray:
        scaled = logits / self.temperature
        e = np.exp(scaled - scaled.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)


def labelled_sample(docs: DataFrame, per_language: int, max_chars: int) -> list[tuple[str, str]]:
    """About ``per_language`` texts of each language, chosen by a hash of the id.

    Of a longer text one stretch of ``max_chars`` characters is taken, from a place
    that the hash decides, so that the driver gets a bounded amount of text.
    """
    rows = docs.filter("lang is not null and length(text) > 0")
    counts = {r[0]: r[1] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return []
    draw = F.pmod(F.xxhash64("doc_id", F.lit("language sample")), F.lit(1 << 30))
    share = F.element_at(F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, 2.0 ** 30 * per_language / n)]),
                         F.col("lang"))
    start = F.lit(1) + F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text") - max_chars, F.lit(0)) + 1).cast("int")
    picked = (rows.filter(draw < share).select("lang", F.substring("text", start, F.lit(max_chars)).alias("text"))
              .limit(2 * per_language * len(counts)).collect())
    return sorted((r["lang"], r["text"]) for r in picked)


def train(sample: list[tuple[str, str]], dimensions: int = 8, epochs: int = 6, seed: int = 7) -> LanguageModel | None:
    """Fit the model on (language, text) pairs; a fifth of them calibrates it. None without pairs."""
    if not sample:
        return None
    rng = np.random.default_rng(seed)
    languages = sorted({lang for lang, _ in sample})
    pieces, kept = [], []
    for i in rng.permutation(len(sample)):
        lang, text = sample[i]
        data, target = text.encode(), languages.index(lang)
        if rng.random() < 0.2:
            kept.append((target, data))
        for _ in range(0 if kept and kept[-1][1] is data else 1 + min(len(data) // 200, 15)):
            size = int(rng.integers(20, 400))  # short pieces teach the model short texts
            start = int(rng.integers(0, max(1, len(data) - size)))
            pieces.append((target, data[start:start + size]))
    embeddings = rng.normal(0, 0.1, (1 << BUCKETS_LOG2, dimensions)).astype(np.float32)
    layer, bias = rng.normal(0, 0.1, (dimensions, len(languages))), np.zeros(len(languages))
    share = np.bincount([t for t, _ in pieces], minlength=len(languages)) / max(len(pieces), 1)
    for epoch in range(epochs):
        rate = 1 - epoch / epochs
        order = rng.permutation(len(pieces))
        for chosen in np.array_split(order, max(1, len(order) // 64)):
            grams = [gram_buckets(np.frombuffer(pieces[i][1] + b"   ", np.uint8)).ravel() for i in chosen]
            size = np.array([len(g) for g in grams])
            flat, target = np.concatenate(grams), np.array([pieces[i][0] for i in chosen])
            mean = np.add.reduceat(embeddings[flat], np.cumsum(size) - size) / size[:, None]
            scores = mean @ layer + bias
            error = np.exp(scores - scores.max(axis=1, keepdims=True))
            error /= error.sum(axis=1, keepdims=True)
            error[np.arange(len(chosen)), target] -= 1
            error /= (len(languages) * share[target] * len(chosen))[:, None]  # each language weighs the same
            step = np.repeat(error @ layer.T / size[:, None], size, axis=0)
            layer -= 2 * rate * mean.T @ error
            bias -= 2 * rate * error.sum(axis=0)
            np.subtract.at(embeddings, flat, (200 * rate * step).astype(np.float32))
    counts = np.zeros((len(languages), 1 << BUCKETS_LOG2))
    for target, data in pieces:
        counts[target] += np.bincount(gram_buckets(np.frombuffer(data + b"   ", np.uint8))[1], minlength=1 << BUCKETS_LOG2)
    model = LanguageModel(languages, (embeddings @ layer).astype(np.float32), bias, 1.0, _familiar(counts))
    _calibrate(model, kept)
    _set_bound(model, kept, counts, rng)
    return model


def _familiar(counts: np.ndarray) -> np.ndarray:
    """For each bucket, the largest log frequency in any language, within bounds so that no single 4-gram decides."""
    share = (counts + 0.5) / (counts.sum(axis=1, keepdims=True) / counts.shape[1] + 0.5)
    return np.clip(np.log(share).max(axis=0), -2, 2).astype(np.float32)


def _set_bound(model: LanguageModel, kept: list[tuple[int, bytes]], counts: np.ndarray, rng: np.random.Generator) -> None:
    """The familiarity that best parts the kept texts from foreign ones; a lost text weighs as much as ten let in."""
    if not kept:
        return

    def score(texts: list[bytes], familiar: np.ndarray | None = None) -> np.ndarray:
        return model.familiarity(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]), familiar)

    texts = [d[:400] for _, d in kept]
    model.usual = float(np.median(score(texts)))
    own = score(texts)
    foreign = [score([bytes(rng.permutation(np.frombuffer(t, np.uint8))) for t in texts])]
    for k in range(len(counts) if len(counts) > 1 else 0):
        left_out = [t for t, (target, _) in zip(texts, kept) if target == k]
        if left_out:
            foreign.append(score(left_out, _familiar(np.delete(counts, k, axis=0))))
    bounds = np.linspace(min(own.min(), *(f.min() for f in foreign)), np.median(own), 200)
    loss = [10 * (own < b).mean() + np.mean([(f >= b).mean() for f in foreign]) for b in bounds]
    model.least_familiar = float(bounds[int(np.argmin(loss))])


def _calibrate(model: LanguageModel, kept: list[tuple[int, bytes]]) -> None:
    """Temperature with the smallest loss."""
    if not kept:
        return
    data = [d[:200] for _, d in kept]
    logits = model.logits(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)]))
    target = np.array([t for t, _ in kept])
    losses = {}
    for model.temperature in np.geomspace(0.05, 20, 60):
        losses[model.temperature] = -np.log(model.confidence(logits)[np.arange(len(kept)), target] + 1e-9).mean()
    model.temperature = float(min(losses, key=losses.get))


def predict_languages(docs: DataFrame, labelled: DataFrame, per_language: int = 500,
                      max_chars: int = 4000) -> DataFrame:
    """The language of every whole text, learned from the texts and ``lang`` of ``labelled``.

    ``docs`` needs ``doc_id`` and ``text``, ``labelled`` also ``lang``; other columns
    are ignored.  Returns one row per input row: ``doc_id, lang_pred, score,
    accepted``.  ``score`` is the calibrated probability of the prediction.  A null
    text or one without a letter gets ``und`` and score 0.  ``accepted`` is false for
    ``und`` and for texts in a language that was not learned or in none.  The model is fitted
    on about ``per_language`` texts of each language, at most ``max_chars``
    characters of each.  Without labelled rows every text is ``und``.
    """
    model = train(labelled_sample(labelled, per_language, max_chars))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", 1 << 20):
                data, at = utf8_bytes(part.column("text"))
                letters = np.add.reduceat(np.append(_SEEN[data] != 32, False), at[:-1]) * (np.diff(at) > 0)
                score, best = np.zeros(len(at) - 1), np.zeros(len(at) - 1, int)
                known = np.zeros(len(at) - 1, bool)
                if model:
                    # other bytes than ASCII letters may still hold no letter: look at those texts closely
                    plain = np.add.reduceat(np.append((_SEEN[data] != 32) & (data < 128), False), at[:-1])
                    known = letters > 0
                    for i in np.flatnonzero(known & (plain == 0)):
                        known[i] = any(c.isalpha() for c in data[at[i]:at[i + 1]].tobytes().decode())
                    sure = model.confidence(model.logits(data, at))
                    best, score = sure.argmax(axis=1), np.where(known, sure.max(axis=1), 0.0)
                names = [model.languages[b] if k else UNKNOWN for b, k in zip(best, known)]
                accepted = known & (model.familiarity(data, at) >= model.least_familiar) if model else known
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(names, pa.string()), pa.array(score),
                                                  pa.array(accepted)], names=["doc_id", "lang_pred", "score", "accepted"])

    return (docs.select(F.col("doc_id").cast("bigint"), "text")
            .mapInArrow(predict, "doc_id bigint, lang_pred string, score double, accepted boolean"))
