"""Stages of the corpus pipeline on small tables made here, with null and repeated ids."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from tidewater.sources.tables import read_table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, text_hash int"
ITEM = "A train leaves for Paris with 120 people and 40 bags. In Paris 35 people leave it, how many people are left?"


def documents(spark, *rows):
    return spark.createDataFrame([(i, t, None, None, None, "x", 1) for i, t in rows], SCHEMA)


def kept(df):
    assert df.columns == [f.split()[0] for f in SCHEMA.split(", ")]
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)


def words(start):
    """An invented text of 100 different words."""
    return " ".join(f"w{i}" for i in range(start, start + 100))


def test_languages_decide_only_where_some_are_known(spark):
    rows = [(1, words(0)), (2, "12 !"), (3, None), (4, "")]
    unlabelled = documents(spark, *rows)
    assert kept(corpus_pipeline.keep_known_languages(spark, unlabelled, "")) == rows
    labelled = unlabelled.withColumn("lang", F.when(F.col("doc_id") == 1, "en"))
    assert kept(corpus_pipeline.keep_known_languages(spark, labelled, "")) == rows[:1]


def test_token_ids_of_odd_texts(spark):
    encoded = corpus_pipeline.encode(spark, documents(spark, (1, None), (2, ""), (None, "some words")), "")
    found = {r.doc_id: len(r.token_ids or []) for r in encoded.collect()}
    assert found[1] == found[2] == 0 and found[None] > 0


def test_one_document_of_each_group_stays(spark):
    rows = [(3, words(0)), (5, words(0) + " end"), (5, words(200)), (None, words(400)), (None, words(600)),
            (7, words(600)), (None, words(0)), (8, words(800)), (8, words(800)), (9, None), (10, ""), (None, None)]
    found = kept(corpus_pipeline.keep_one_of_similar(spark, documents(spark, *rows), ""))
    assert found == sorted([(None, words(0)), (5, words(200)), (None, words(400)), (None, words(600)), (8, words(800)),
                            (9, None), (10, ""), (None, None)], key=str)
    assert kept(corpus_pipeline.keep_one_of_similar(spark, documents(spark, *rows).limit(0), "")) == []


def test_only_leaking_texts_go(spark, scratch_dir):
    base = os.path.join(scratch_dir, "leaks")
    spark.createDataFrame([(1, ITEM), (None, None)], "item_id long, text string").write.parquet(
        os.path.join(base, "benchmark.parquet"))
    rows = [(1, "Before. " + ITEM), (1, words(0)), (None, ITEM), (None, words(200)), (2, None), (3, "")]
    found = kept(corpus_pipeline.drop_leaks(spark, documents(spark, *rows), base))
    assert found == sorted([(1, words(0)), (None, words(200)), (2, None), (3, "")], key=str)


def test_whole_pipeline(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    encoded = corpus_pipeline.run(spark, base)
    ids = [r.doc_id for r in encoded.select("doc_id").collect()]
    assert 0 < len(ids) == len(set(ids)) < read_table(spark, base, "documents").count()
    assert encoded.filter("size(token_ids) <> n_tokens OR n_tokens = 0").isEmpty()
