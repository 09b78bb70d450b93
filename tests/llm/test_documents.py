"""Operators on (doc_id, text) tables: exact results on small rows, and odd input. All texts are made up."""

import hashlib
import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from ebbflow.llm.common import written
from ebbflow.llm.exact_dedup import exact_duplicates
from ebbflow.llm.language_id import predict_languages
from ebbflow.llm.ngram_join import least_matches, likely_links, ngram_join, shared_counts, text_features
from ebbflow.llm.packing import pack_documents, sum_of_squares
from ebbflow.llm.sentencepiece_codec import PieceCoder, decode_ids, encode_texts, piece_table
from ebbflow.llm.token_ids import ChunkEncoder, tokenizer_file
from ebbflow.llm.token_store import CodedIds, encode_ids, stored_documents, write_token_store
from ebbflow.llm.toxicity import score_toxicity

ODD = [None, "", " \n ", "A  b\n\nc.", "It's, o'clock <|endoftext|> x <|ENDOFTEXT|>", "İstanbul ΣΑΣ ß ﬁ ½ 12,5 a,b c.,",
       "naïve, ÉCOLE. École, 日本語, 中。", "K\x1ck q\xa0r", "1234 !!", "word " * 30_000, "x" * 300]


def docs(spark, texts, first=0):
    """Documents with extra columns whose names the operators use themselves."""
    rows = [(first + i, t, "en", 1, "x", 2) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, start int, digest string, row int")


def test_exact_duplicates_fold_ascii_case_only(spark):
    rows = docs(spark, ["Ab É", "aB É", "ab é", None, "", "ab É", "K", "K"])
    got = {r.doc_id: r for r in exact_duplicates(rows.union(rows.filter("doc_id = 2"))).collect()}
    assert [got[i].keep_id for i in range(8)] == [5, 5, 2, 4, 4, 5, 6, 7]
    assert got[0].group_size == 3 and got[2].group_size == 2 and got[5].kept and not got[0].kept
    assert got[0].text_sha256 == hashlib.sha256("ab É".encode()).hexdigest()


def test_chunked_encoding_equals_the_tokenizers_own():
    encoder = ChunkEncoder(tokenizer_file())
    for _ in range(2):  # learned, then remembered
        ids, at = encoder.encode(pa.array(ODD), 1)
        for i, text in enumerate(ODD):
            own = encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
            assert ids[at[i]:at[i + 1]].tolist() == own + [1]


def test_coded_ids_give_any_token():
    ids = np.random.default_rng(1).choice([0, 1, 255, 256, 65535, 65536, 2**32 - 1], 5000).astype(np.uint32)
    for part in (ids, ids[:1], ids[:0]):
        codes = CodedIds(encode_ids(part))
        assert np.array_equal(codes.all(), part) and [codes[i] for i in range(len(codes))] == part.tolist()
    with pytest.raises(IndexError):
        codes[0]


def test_token_store_returns_every_document_in_order(spark, tmp_path):
    write_token_store(docs(spark, ODD).repartition(3), str(tmp_path / "ids"))
    got = stored_documents(spark, str(tmp_path / "ids")).orderBy("doc_id").collect()
    tokenizer, start = ChunkEncoder(tokenizer_file()).tokenizer, 0
    for row, text in zip(got, ODD, strict=True):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_packing_fills_sequences_without_gaps(spark):
    rows = pack_documents(docs(spark, ODD * 5), 64, block=100).toPandas()
    assert set(rows.doc_id) == set(range(len(ODD) * 5)) and rows.length.between(1, 64).all()
    for _, s in rows.sort_values("offset").groupby("sequence_id"):
        assert s.offset.tolist() == [0, *s.length.cumsum()[:-1]] and s.length.sum() <= 64
    for _, d in rows.sort_values("piece").groupby("doc_id"):
        assert d.piece.tolist() == list(range(len(d))) and (d.length[:-1] == 64).all()


def test_sum_of_squares_wastes_little():
    lengths = np.random.default_rng(2).integers(1, 61, 20_000)
    sequence, offset = sum_of_squares(lengths, 100)
    assert (offset + lengths).max() <= 100 and sequence.max() + 1 <= 1.01 * lengths.sum() / 100


def test_ngram_join_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    base = [" ".join(rng.choice([f"w{i}" for i in range(400)], 150)) for _ in range(12)]
    texts = []
    for text in base:
        for edits in (0, 0, 1, 2, 3, 4, 8):
            words = text.split()
            for at in rng.integers(0, len(words), edits):
                words[at] = "changed"
            texts.append(" ".join(words))
    texts += ["too short", "Too  short", "", None, " "]
    got = {r.doc_id: r for r in ngram_join(docs(spark, texts), block=4).collect()}  # small blocks split the groups
    grams = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in ((t or "").lower().split() for t in texts)]
    linked = [[j for j, b in enumerate(grams) if j != i and a and b and len(a & b) >= 0.8 * len(a | b)] for i, a in enumerate(grams)]
    assert [got[i].n_links for i in range(len(texts))] == [len(x) for x in linked]
    label = list(range(len(texts)))
    for _ in texts:
        label = [min([label[i], *(label[j] for j in linked[i])]) for i in range(len(texts))]
    assert [got[i].class_id for i in range(len(texts))] == label


def test_bayesian_bound_keeps_similar_and_drops_different_pairs():
    needed = dict(least_matches(0.8, 1e-6))
    assert needed[32] < 16 and needed[160] > 80
    size, shared = shared_counts(np.array([1, 2, 2, 3, 2, 3, 9], np.uint64), np.array([0, 4, 7]), columns=1)
    assert size.tolist() == [3, 3] and shared[0, 1] == 2


def test_language_and_toxicity_on_held_out_texts(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    held = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = predict_languages(rows.filter(held), rows.filter(~held)).join(rows.select("doc_id", "lang"), "doc_id")
    right, accepted = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.avg(F.col("accepted").cast("int"))).first()
    assert right > 0.99 and accepted > 0.99
    scored = score_toxicity(rows.filter(held), rows.filter(~held), labels).join(labels, "doc_id")
    count = {(r.toxic, r.predicted): r["count"] for r in scored.groupBy("toxic", "predicted").count().collect()}
    assert count[1, 1] > 0.85 * (count[1, 1] + count.get((1, 0), 0))
    assert count.get((0, 1), 0) < 0.01 * count[0, 0]


def test_unlearned_languages_and_shuffled_letters_are_rejected(spark, tmp_path):
    rows = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "documents.parquet")).filter("length(text) > 100")
    learn, held = rows.filter("doc_id % 4 != 2 and lang != 'de'"), rows.filter("doc_id % 4 = 2")
    # gibberish made for the test from the letters of real texts
    shuffled = held.withColumn("text", F.array_join(F.shuffle(F.split(F.substring("text", 1, 1000), ""), 3), "")).withColumn("lang", F.lit("none"))
    mixed = held.filter("lang = 'en'").limit(200).crossJoin(held.filter("lang = 'fr'").limit(1).select(F.col("text").alias("other")))
    mixed = mixed.withColumn("text", F.concat(F.substring("text", 1, 500), F.lit(" "), F.substring("other", 1, 500))).withColumn("lang", F.lit("mixed"))
    texts = written(held.unionByName(shuffled).unionByName(mixed.drop("other")).withColumn("doc_id", F.monotonically_increasing_id()), str(tmp_path), "texts")
    found = predict_languages(texts, learn).join(texts.select("doc_id", "lang"), "doc_id")
    share = {r[0]: r[1] for r in found.groupBy("lang").agg(F.avg(F.col("accepted").cast("int"))).collect()}
    assert share["de"] < 0.2 and share["none"] < 0.02, share
    assert min(share[k] for k in ("en", "fr", "es", "mixed")) > 0.98, share


def test_labels_of_other_documents_play_no_part(spark):
    learn = docs(spark, ["you awful fool" if i % 3 == 0 else f"a calm day {i}" for i in range(200)])
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(200)], "doc_id bigint, toxic int")
    held = spark.createDataFrame([(i, i % 2) for i in range(200, 900)], "doc_id bigint, toxic int")
    texts = docs(spark, ["a fool", "awful", "a calm day", None], 300)
    scores = [sorted(map(tuple, score_toxicity(texts, learn, known).collect()))
              for known in (labels, labels.union(held), labels.union(held.selectExpr("doc_id", "1 as toxic")))]
    assert scores[0] == scores[1] == scores[2] and scores[0][0][2] == 1 and scores[0][2][2] == 0


def test_classifiers_on_odd_texts(spark):
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id bigint, toxic int")
    learn = docs(spark, ["you awful fool" if i % 2 else "a calm day" for i in range(40)])
    got = predict_languages(docs(spark, ODD), learn).orderBy("doc_id").collect()
    assert [r.lang_pred for r in got] == ["und"] * 3 + ["en"] * 5 + ["und"] + ["en"] * 2
    assert all(0 <= r.score <= 1 and not (r.accepted and r.lang_pred == "und") for r in got)
    got = score_toxicity(docs(spark, ODD), learn, labels).collect()
    assert len(got) == len(ODD) and all(0 <= r.score <= 1 for r in got)


def test_sentencepiece_without_spaces_and_with_repeats():
    """Long words, runs of one character and overlapping pieces, made up for the test, equal the library's ids."""
    from sentencepiece import SentencePieceProcessor
    library = SentencePieceProcessor(model_file=tokenizer_file(None, "piece_bpe_32k.model"))
    rng = np.random.default_rng(3)
    alphabets = ["ab", "abc ", "etaoins ", "=- ", "abcdefghijklmnopqrstuvwxyz", "日本語のは。"]
    texts = ["".join(rng.choice(list(alphabets[i % 6]), rng.integers(0, 60))) for i in range(3000)]
    texts += ["a" * 5001, "▁ ▁a b▁ c", "".join(rng.choice(list(alphabets[4]), 100_000)), None, ""]
    rows = [Row(piece=library.id_to_piece(i), id=i, score=None if library.is_byte(i) else library.get_score(i))
            for i in range(library.get_piece_size()) if not library.is_control(i) and not library.is_unknown(i)]
    assert PieceCoder(rows).encode(pa.array(texts)).to_pylist() == [library.encode(t or "") for t in texts]


def test_sentencepiece_equals_the_library(spark):
    from sentencepiece import SentencePieceProcessor
    library = SentencePieceProcessor(model_file=tokenizer_file(None, "piece_bpe_32k.model"))
    texts = [t for t in ODD if t is None or len(t) < 200] + [" a  b\n", "   ", "x   ", "The internationalization of things", "☃ ① aaaaaaa"]
    pieces = piece_table(spark)
    coded = encode_texts(docs(spark, texts), pieces)
    got = {r.doc_id: r.ids for r in coded.collect()}
    assert [got[i] for i in range(len(texts))] == [library.encode(t or "") for t in texts]
    back = {r.doc_id: r.text for r in decode_ids(coded, pieces).collect()}
    assert [back[i] for i in range(len(texts))] == [t or "" for t in texts]


def test_texts_that_share_many_bands_are_compared_once(spark, tmp_path):
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(words), " ".join(words[:-1]), " ".join(words[::-1]), " ".join(words[::-1][:-1]), "one more text", None]
    features = written(text_features(docs(spark, texts), 5), str(tmp_path), "features")
    links = likely_links(features, 0.8, 1e-6, 512, str(tmp_path)).collect()
    assert sorted(sorted(link) for link in links) == [[0, 1], [2, 3]]


@pytest.mark.parametrize("operator", [exact_duplicates, ngram_join, pack_documents, lambda d: predict_languages(d, d),
                                      lambda d: score_toxicity(d, d, d.selectExpr("doc_id", "0 as toxic")),
                                      lambda d: encode_texts(d, piece_table(d.sparkSession))])
def test_empty_tables_and_null_ids(spark, operator):
    assert operator(docs(spark, ["x"]).limit(0)).count() == 0
    assert operator(docs(spark, ["x", None]).withColumn("doc_id", F.lit(None).cast("bigint"))).count() == 2
