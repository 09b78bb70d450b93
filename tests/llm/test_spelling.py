"""Spelling variants against brute force. All words are made up."""

import random

import pytest
from pyspark.sql import functions as F

from ebbflow.llm.spelling import Acceptor, group_variants, near_words, one_edit_pairs, text_words


def is_near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def some_words(seed, count=80, letters="abc", longest=7):
    rng = random.Random(seed)
    return sorted({"".join(rng.choice(letters) for _ in range(rng.randint(0, longest))) for _ in range(count)})


@pytest.mark.parametrize("seed", range(20))
def test_composition_accepts_the_near_pairs(seed):
    words = some_words(seed)
    whole = Acceptor(words)
    assert whole.size[0] == len(words)
    assert sorted(tuple(sorted(p)) for p in one_edit_pairs(whole, whole)) == [
        (i, j) for i, a in enumerate(words) for j, b in enumerate(words) if i < j and is_near(a, b)]
    left, right = words[::2], words[1::2]
    assert sorted(one_edit_pairs(Acceptor(left), Acceptor(right))) == [
        (i, j) for i, a in enumerate(left) for j, b in enumerate(right) if is_near(a, b)]


@pytest.mark.parametrize("block", [4096, 10])
def test_every_near_pair_is_found_once(spark, block):
    words = [w for w in some_words(1, 600, "abé", 8) if w] + ["x" * 20_000, "x" * 20_001]
    table = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n bigint")
    got = [tuple(r) for r in near_words(table, block).collect()]
    want = {(a, b, j) for a in words for j, b in enumerate(words) if a != b and abs(len(a) - len(b)) < 2 and (len(a) < 99 or len(a) != len(b)) and is_near(a, b)}
    assert len(got) == len(want) and set(got) == want


def test_forms_and_roots(spark):
    counts = {"colour": 40, "color": 20, "colur": 10, "colors": 3, "coler": 3, "abcde": 5, "abcdf": 9, "tinny": 4, "tinna": 8, "tinnb": 8,
              "rarely": 2, "four": 50}
    words = spark.createDataFrame([(w, "z") for w, n in counts.items() for _ in range(n)] + [(None, "z")], "word string, n string")
    got = {r.word: tuple(r)[1:] for r in group_variants(words).collect()}
    assert got == {"colour": (None, "colour", 40, 2, None), "color": ("colour", "colour", 20, 4, 40), "colur": ("colour", "colour", 10, 3, 40),
                   "colors": ("color", "colour", 3, 1, 20), "coler": ("color", "colour", 3, 2, 20), "abcde": (None, "abcde", 5, 1, None),
                   "abcdf": (None, "abcdf", 9, 1, None), "tinny": ("tinna", "tinna", 4, 2, 8), "tinna": (None, "tinna", 8, 2, None),
                   "tinnb": (None, "tinnb", 8, 2, None)}
    assert group_variants(words.limit(0)).count() == 0


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Été-ÉTÉ x1Yz don't", "a"), (2, None, "b"), (3, "", "c")], "doc_id bigint, text string, word string")
    assert [r.word for r in text_words(docs).collect()] == ["Été", "ÉtÉ", "x", "yz", "don", "t"]
    assert [r.word for r in text_words(docs, 3).select(F.col("word")).collect()] == ["Été", "ÉtÉ", "don"]
