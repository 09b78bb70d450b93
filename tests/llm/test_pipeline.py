"""The corpus pipeline and each of its stages. All planted texts are made up."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ebbflow.llm.common import written


@pytest.fixture(scope="module")
def folder(spark, sf001, tmp_path_factory):
    """Documents of the test tables and some planted ones, with their labels."""
    path = str(tmp_path_factory.mktemp("corpus"))
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    clean = (docs.join(labels.filter("toxic = 0"), "doc_id", "left_semi").filter("lang = 'en' and length(text) between 2000 and 4000")
             .orderBy("doc_id").select("text").first()[0]) + " planted for the test"
    words = clean.split(" ")
    near = " ".join([*words[:100], "changed", *words[101:]])
    gibberish = "xqz wvkk jjqx zzxv qkwj vxzq " * 60
    toxic = " ".join(w if i % 20 else ["pathetic", "idiot", "moron", "scum"][i // 20 % 4] for i, w in enumerate(words))
    planted = [(900_000 + i, t, None if t == gibberish else "en", "test", len(t)) for i, t in enumerate([clean, clean.upper(), near, gibberish, toxic, ""])]
    planted.append((None, clean + " without an id", "en", "test", 0))
    written(docs.unionByName(spark.createDataFrame(planted, docs.schema)), path, "documents.parquet")
    written(labels, path, "labels.parquet")
    return path


def test_every_stage_keeps_columns_and_drops_what_it_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stages, dropped = dict(corpus_pipeline.STAGES), {}
    for name in ("language", "toxicity", "exact duplicates", "near duplicates"):
        kept = written(stages[name](spark, docs, folder), folder, name.replace(" ", "-"))
        assert kept.schema == docs.schema and kept.exceptAll(docs).isEmpty()
        gone = docs.exceptAll(kept)
        dropped[name] = {r.doc_id for r in gone.filter("doc_id >= 900000 or doc_id is null").collect()}
        docs = kept
    # the text that the planted ones are made from has a smaller id, so it stays in the place of its near copies
    assert dropped == {"language": {900_003, 900_005, None}, "toxicity": {900_004}, "exact duplicates": {900_000}, "near duplicates": {900_001, 900_002}}
    packed = stages["packing"](spark, docs, folder)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {r.doc_id for r in docs.select("doc_id").collect()}
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).filter("n > 4096").isEmpty()


def test_stages_take_empty_tables(spark, folder):
    none = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    assert all(stage(spark, none, folder).isEmpty() for _, stage in corpus_pipeline.STAGES)
