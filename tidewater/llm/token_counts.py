"""Token counts of whole texts under a byte-level BPE vocabulary.

Most pieces that the split pattern cuts from a text are tokens of the
vocabulary.  Which of them the merges really turn into one token is proven
once, on the driver, for every vocabulary string; in the texts such a piece
then counts as one without any merging, and only the rest is merged.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import bpe
from tidewater.llm.grouping import text_batches
from tidewater.sources.tables import read_table

# Counts of merged pieces that a Python worker remembers before it starts afresh.
REMEMBERED_PIECES = 300_000


def whole_tokens(vocabulary: dict) -> dict[str, int]:
    """Every string that the split pattern leaves whole and the merges turn into one token, each with its count 1."""
    letters = bpe.byte_letters()
    values = {letter: b for b, letter in enumerate(letters)}
    pattern, proven = regex.compile(vocabulary["pattern"]), {}
    for token in vocabulary["ids"]:
        try:
            piece = bytes(values[c] for c in token).decode()
        except (KeyError, UnicodeDecodeError):
            continue
        if pattern.findall(piece) == [piece] and len(bpe.merge(list(token), vocabulary["ranks"])) == 1:
            proven[piece] = 1
    return proven


def count_text(text: str, tables: dict, pattern, specials) -> int:
    """Tokens of one text: known pieces are looked up, others merged and remembered."""
    known, total = tables["known"], 0
    parts = specials.split(text)
    for part in parts:
        pieces = pattern.findall(part)
        counts = list(map(known.get, pieces))
        if None in counts:
            if len(known) > len(tables["proven"]) + REMEMBERED_PIECES:
                known.clear()
                known.update(tables["proven"])
            for i, piece in enumerate(pieces):
                if counts[i] is None:
                    if piece not in known:
                        known[piece] = len(bpe.merge([tables["letters"][b] for b in piece.encode()], tables["ranks"]))
                    counts[i] = known[piece]
        total += sum(counts)
    return total + len(parts) - 1


def count_tokens(docs: DataFrame, vocabulary_path: str, limit: int = 1024,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: id, UTF-8 bytes, tokens, and whether the tokens exceed ``limit``.

    A special string inside a text is one token.  A null text counts as empty
    (0 bytes, 0 tokens).  Repeated rows and null ids each give their own row;
    other columns are left out, so their names don't matter.
    """
    vocabulary = bpe.load_vocabulary(vocabulary_path)
    proven = whole_tokens(vocabulary)
    # Bounded by the vocabulary; a worker keeps the object, and with it the counts it has merged.
    shared = docs.sparkSession.sparkContext.broadcast({
        "proven": proven, "known": dict(proven), "ranks": vocabulary["ranks"], "letters": bpe.byte_letters(),
        "specials": vocabulary["specials"], "pattern": vocabulary["pattern"],
    })

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tables = shared.value
        pattern, specials = regex.compile(tables["pattern"]), bpe.specials_pattern(tables["specials"])
        for texts in batches:
            yield pd.Series([count_text(t or "", tables, pattern, specials) for t in texts], dtype="int64")

    counted = text_batches(docs).select(
        F.col(id_col), F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
        tokens(F.col(text_col)).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every document for the 50k byte-level vocabulary, and which exceed a 1,024-token context."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(read_table(spark, base_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"))
