"""Prepare the documents table for training: language, near copies, benchmark leaks, token ids.

Every stage takes the documents that its predecessor kept and returns those it
keeps, in the same columns; the last one returns their encodings.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import bpe_codec, decontaminate, jaccard_join, language_id
from tidewater.llm.grouping import small_side, stored
from tidewater.sources.tables import read_table

# Share of a text's character sequences that some known language must explain.
LEAST_LANGUAGE_SCORE = 0.2


def document_key(docs: DataFrame) -> Column:
    """What tells documents apart: the id, and the text as well, since ids may be null or repeated."""
    return F.struct(docs["doc_id"], F.xxhash64(docs["text"]).alias("text_hash"))


def keyed_texts(docs: DataFrame) -> DataFrame:
    """The texts alone, with the key in place of the id."""
    return docs.select(document_key(docs).alias("doc_id"), "text")


def without(docs: DataFrame, keys: DataFrame, name: str) -> DataFrame:
    """The documents whose key is not among the ``doc_id`` of ``keys``."""
    gone = small_side(keys.select("doc_id").distinct(), name)
    return docs.join(gone, document_key(docs) == gone["doc_id"], "left_anti")


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents without letters (null texts among them), and those that no language of the corpus explains.

    A corpus in which no document names its language is kept whole.
    """
    learned = language_id.learn(docs)
    if not learned["names"]:
        return docs
    judged = language_id.add_language(docs.select(F.struct("*").alias("row"), F.col("text")), learned)
    keep = (F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE)
    return judged.filter(keep).select("row.*")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of every class of near copies, and repeated rows once.

    A null doc_id comes before all others.  Of rows that share a doc_id but not
    the text each is judged by its own text.
    """
    classes = stored(jaccard_join.similar_texts(keyed_texts(docs)), "document-classes")
    kept = without(docs, classes.filter("doc_id <> class_id"), "similar-documents")
    repeated = classes.groupBy("doc_id").count().filter("count > 1")
    return kept if repeated.isEmpty() else kept.dropDuplicates(["doc_id", "text"])


def drop_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, changed names and numbers included."""
    leaks = decontaminate.find_leaks(keyed_texts(docs), read_table(spark, base_dir, "benchmark"))
    return without(docs, leaks, "leaking-documents")


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of what is left; a null text has none."""
    return bpe_codec.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("near copies", keep_one_of_similar),
    ("benchmark leaks", drop_leaks),
    ("token ids", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each on the stored result of the one before."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, base_dir), "corpus-" + name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, base_dir)
