"""Spelling variants: words one letter apart, and for each word the more frequent form that it stands for.

Two words are near if one inserted, deleted or replaced letter makes them equal.  Near
words are the pairs that a composition of three finite automata accepts: the minimal
acceptor of the vocabulary, a transducer that makes one edit, and the acceptor again.

One automaton for a whole vocabulary would not fit a task, so the composition is cut by
its initial state.  Two near words share their first or their last half.  Words are
therefore grouped by each half; a group's automaton starts in the state that the shared
half leads to and holds only what follows it (read backwards for last halves).  A very
large group is dealt into blocks, and each task composes the acceptors of two of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbflow.llm.common import block_pairs, sorted_groups, work_folder, written
from ebbflow.llm.exact_dedup import ascii_lower

LETTERS = "[A-Za-zÀ-ÿ]+"


class Acceptor:
    """The minimal automaton of sorted, distinct words.

    ``arcs[state]`` gives for each letter the next state and how many words of ``state``
    come before those that go on with the letter.  Adding this up along a path numbers
    the words in their order, so that pairs are found as numbers, without their letters.
    """

    def __init__(self, words: list[str]):
        self.arcs, self.final, self.size = [{}], [False], [0]
        self.known: dict = {}
        path, last = [0], ""
        for word in words:
            self._close(path, last, len(commonprefix([word, last])))
            for _ in word[len(path) - 1:]:
                path.append(self._state())
            self.final[path[-1]], last = True, word
        self._close(path, last, 0)
        self._number(0)

    def _state(self) -> int:
        self.arcs.append({})
        self.final.append(False)
        self.size.append(0)
        return len(self.arcs) - 1

    def _number(self, state: int) -> None:
        """Count the state's words, and those before each of its arcs."""
        n = int(self.final[state])
        for letter, child in self.arcs[state].items():
            self.arcs[state][letter] = (child, n)
            n += self.size[child]
        self.size[state] = n

    def _close(self, path: list[int], word: str, shared: int) -> None:
        """End the path after ``shared`` letters of ``word``; states equal to known ones are replaced by them."""
        while len(path) > shared + 1:
            state = path.pop()
            self._number(state)
            self.arcs[path[-1]][word[len(path) - 1]] = self.known.setdefault((self.final[state], *self.arcs[state].items()), state)


def equal_rests(a: Acceptor, b: Acceptor, start: tuple[int, int, int, int], barred: str = "") -> Iterator[tuple[int, int]]:
    """Numbers of the words of two states that go on alike, though not with the letter ``barred``."""
    todo = [start]
    while todo:
        p, i, q, j = todo.pop()
        if a is b and p == q and not barred:
            yield from zip(range(i, i + a.size[p]), range(j, j + a.size[p]))
            continue
        if a.final[p] and b.final[q]:
            yield i, j
        others = b.arcs[q]
        todo += [(c, i + n, others[letter][0], j + others[letter][1])
                 for letter, (c, n) in a.arcs[p].items() if letter in others and letter != barred]
        barred = ""


def one_edit_pairs(a: Acceptor, b: Acceptor) -> Iterator[tuple[int, int]]:
    """Numbers of all words of ``a`` and ``b`` that are one edit apart; within one acceptor each pair comes once.

    Follows both acceptors along equal letters and makes the edit at the first place
    where the words differ: after a letter that only one of them has, the other may not
    go on with the same letter.
    """
    todo = [(0, 0, 0, 0)]
    while todo:
        p, i, q, j = todo.pop()
        if a is b and a.size[p] < 2:
            continue
        for x, (c, n) in a.arcs[p].items():
            yield from equal_rests(a, b, (c, i + n, q, j), x)
            for y, (d, m) in b.arcs[q].items():
                if x == y:
                    todo.append((c, i + n, d, j + m))
                elif a is not b or x < y:
                    yield from equal_rests(a, b, (c, i + n, d, j + m))
        if a is not b:
            for y, (d, m) in b.arcs[q].items():
                yield from equal_rests(a, b, (p, i, d, j + m), y)


def near_words(vocabulary: DataFrame, block: int = 4096) -> DataFrame:
    """All pairs of near words, both ways round: ``word, near, near_n``.

    ``vocabulary`` has distinct words in ``word`` and a number ``n`` for each.  ``block``
    bounds the words of a group that a task holds at once (twice this number).
    """
    # words of 2h and 2h + 1 letters meet by halves of h letters; those of 2h + 2 come too, for words one letter shorter
    half = F.floor(F.length("word") / 2).cast("int")
    sides = F.array(F.struct(F.lit("<").alias("side"), F.col("word").alias("read")), F.struct(F.lit(">").alias("side"), F.reverse("word").alias("read")))
    rows = (vocabulary.filter("word != ''").withColumn("half", F.explode(F.when(F.length("word") % 2 == 0, F.array(half, half - 1)).otherwise(F.array(half))))
            .select("word", "n", "half", F.inline(sides))
            .select("word", "n", "half", F.concat("side", F.substr("read", F.lit(1), F.col("half"))).alias("key"), F.substr("read", F.col("half") + 1).alias("rest")))
    sizes = rows.groupBy("key").agg(F.count(F.lit(1)).alias("members")).filter("members > 1")

    def compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["key", "low", "high"]):
            low, high, half = (group.column(c)[0].as_py() for c in ("low", "high", "half"))
            blocks: dict = {low: [], high: []}
            for own, *row in zip(*(group.column(c).to_pylist() for c in ("own", "rest", "word", "n"))):
                blocks[own].append(row)
            if not all(blocks.values()):
                continue
            acceptors = {own: Acceptor([r[0] for r in sorted(rows)]) for own, rows in blocks.items()}
            left, right = (sorted(blocks[own]) for own in (low, high))
            backwards, found = group.column("key")[0].as_py()[0] == ">", []
            for i, j in one_edit_pairs(acceptors[low], acceptors[high]):
                (_, a, n), (_, b, m) = left[i], right[j]
                # longer words meet by longer halves, and words that share both halves met by the first one
                if min(len(a), len(b)) < 2 * half + 2 and not (backwards and a[:half] == b[:half]):
                    found += [(a, b, m), (b, a, n)]
            if found:
                words, near, counts = zip(*found)
                yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(near), pa.array(counts, pa.int64())], names=["word", "near", "near_n"])

    return (block_pairs(rows.join(sizes, "key"), "key", "members", "word", block)
            .mapInArrow(compose, "word string, near string, near_n bigint"))


def text_words(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """``doc_id`` and ``word`` for every run of Latin letters of at least ``min_length``; A-Z become lower case.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null text has no words.
    """
    run = F.col("run")
    return (docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(LETTERS), 0)).alias("run"))
            .filter(F.length(run) >= min_length)
            .select("doc_id", F.when(run.rlike("[A-Z]"), ascii_lower(run)).otherwise(run).alias("word")))


def _followed(forms: DataFrame, most: int, folder: str) -> DataFrame:
    """``word`` and ``root``, the end of the chain of forms; a form is twice as frequent as its word, so chains are short."""
    roots = written(forms.select("word", F.col("form").alias("root")), folder, "roots-0")
    for turn in range(1, 1 + math.ceil(math.log2(max(2, math.log2(max(2, most)))))):
        above = roots.select(F.col("word").alias("root"), F.col("root").alias("above"))
        roots = written(roots.join(above, "root", "left").select("word", F.coalesce("above", "root").alias("root")), folder, f"roots-{turn}")
    return roots


def group_variants(words: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """Each frequent word with its form: ``word, form, root, n, n_near, form_n``.

    ``words`` has a row for every occurrence, in the column ``word``; other columns and
    nulls are ignored.  Words of at least ``min_length`` letters and ``min_count``
    occurrences (``n``) take part.  ``form`` is the most frequent of the near words (of
    equally frequent ones the first in code-point order) if it is at least twice as
    frequent as the word, else null; ``root`` is where following the forms ends, the
    word itself if it has none.  ``n_near`` counts the near words.  An empty table gives
    an empty result.
    """
    folder = work_folder(words.sparkSession, "spelling")
    counted = words.filter(F.length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    vocabulary = written(counted.filter(F.col("n") >= min_count), folder, "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    near = near_words(vocabulary).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    has_form = -F.col("best.less") >= 2 * F.col("n")
    found = written(vocabulary.join(near, "word", "left")
                    .select("word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
                            F.when(has_form, F.col("best.form")).alias("form"), F.when(has_form, -F.col("best.less")).alias("form_n")), folder, "found")
    most = vocabulary.agg(F.max("n")).first()[0] or 0
    roots = _followed(found.filter("form is not null"), most, folder)
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
