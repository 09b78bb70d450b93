"""Byte-level BPE against the tokenizers library. All texts are made up."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ebbflow.llm.bpe_codec import Bpe, decode_bytes, encode_bytes
from ebbflow.llm.token_ids import tokenizer_file

FILE = tokenizer_file(None, "byte_bpe_50k.json")
TEXTS = [None, "", " \n ", "A  b\n\nc.", "It's, o'clock <|endoftext|> x <|ENDOFTEXT|>", "  <|endoftext|><|endoftext|>a", "İstanbul ΣΑΣ ½ 12,5",
         "naïve é à la 日本語, 中。", "K\x1ck q\xa0r 　 s  t", "a\x85b   c\x1f d  ", "word " * 30_000, "x" * 3001, "aaaa " * 7, "\U0001F600‍ é", "trail   \n\n  x"]


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer
    return Tokenizer.from_file(FILE)


def test_ids_and_texts_equal_the_librarys(spark, library):
    rows = spark.createDataFrame([(i, t, "z", 1) for i, t in enumerate(TEXTS)], "doc_id bigint, text string, ids string, n int")
    coded = encode_bytes(rows.union(rows.filter("doc_id = 3")))
    ids = [library.encode(t or "", add_special_tokens=False).ids for t in TEXTS]
    got = coded.orderBy("doc_id").collect()
    assert len(got) == len(TEXTS) + 1 and {r.doc_id: r.ids for r in got} == dict(enumerate(ids))
    texts = {r.doc_id: (r.text, r.n) for r in decode_bytes(coded.withColumn("n", F.size("ids"))).collect()}
    assert texts == {i: (t or "", len(ids[i])) for i, t in enumerate(TEXTS)}
    assert encode_bytes(rows.limit(0)).count() == 0


def test_every_character_is_split_as_the_library_does(library):
    own = Bpe(FILE)
    texts = [f"a{chr(c)}1 {chr(c)} b" for c in range(1, 0x3200)]
    for _ in range(2):  # learned, then remembered
        ids, at = own.encode(pa.array(texts))
        assert [ids[a:b].tolist() for a, b in zip(at, at[1:])] == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


def test_broken_characters_are_replaced(spark, library):
    cut = library.encode("日").ids[:1]
    rows = spark.createDataFrame([(1, cut), (2, None), (3, [50256])], "doc_id bigint, ids array<int>")
    assert [r.text for r in decode_bytes(rows).orderBy("doc_id").collect()] == [library.decode(cut), "", "<|endoftext|>"]
