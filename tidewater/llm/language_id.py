"""Language identification with a bit-sliced Bloom filter of character sequences.

One table serves all languages: a slot holds one bit per language, in as many
words as that takes, and the
slots of a sequence, combined with AND, give all languages that contain it.
The languages' shares of a text's sequences, corrected for what each filter
would report by chance, decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.grouping import stored, text_batches
from tidewater.llm.words import BASE, letter_table, mixed, pieces
from tidewater.sources.tables import read_table

LENGTH = 4         # characters in a sequence
HASHES = 2         # slots per sequence
WORD_BITS = 64     # languages in one word of a slot; more languages take more words
# A language keeps a sequence that is at most so many times rarer in it than where it is most common.
RARER = 8
UNDETERMINED = "und"


def sequences(text: str, is_letter: np.ndarray) -> np.ndarray:
    """Hashes of all character sequences of a lower-cased text, what is between words being one space."""
    codes = np.frombuffer(f" {text.lower()}  ".encode("utf-32-le", "surrogatepass"), "<u4")
    letters = is_letter[codes]
    kept = letters.copy()
    kept[1:] |= letters[:-1]
    kept[0] = True
    codes = np.where(letters, codes, 32)[kept].astype("u8")
    if not letters.any():
        return codes[:0]
    codes = np.concatenate([codes, np.full(2, 32, "u8")])
    joined = np.zeros(len(codes) - LENGTH + 1, "u8")
    for k in range(LENGTH):
        joined = joined * np.uint64(BASE) + codes[k:len(codes) - LENGTH + 1 + k]
    return mixed(joined)


def learn(docs: DataFrame, per_language: int = 1000, id_col: str = "doc_id", text_col: str = "text",
          lang_col: str = "lang") -> dict:
    """Fit the filter on labelled texts: at most ``per_language`` of each language, chosen by a hash of the id.

    Rows without a text or language teach nothing.  Without any labelled text
    the model knows no language.
    """
    labelled = docs.filter(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.xxhash64(F.col(id_col)).alias("pick"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    first = Window.partitionBy("lang").orderBy("pick")
    picked = labelled.select("lang", "pick").withColumn("place", F.row_number().over(first)).filter(
        F.col("place") <= per_language).select("lang", "pick").distinct()

    def profile(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        is_letter = letter_table()
        for frame in frames:
            for lang, texts in frame.groupby("lang")["text"]:
                found, counts = np.unique(np.concatenate([sequences(t, is_letter) for t in texts]), return_counts=True)
                yield pd.DataFrame({"lang": lang, "gram": found.view("i8"), "n": counts})

    # At most per_language ids for each language: small enough to send to every task.
    sample = labelled.join(F.broadcast(picked), ["lang", "pick"], "left_semi").select("lang", "text")
    grams = stored(sample.mapInPandas(profile, "lang string, gram long, n long").groupBy("lang", "gram").agg(
        F.sum("n").alias("n")).filter("n > 1"), "language-sequences")
    totals = grams.groupBy("lang").agg(F.sum("n").alias("total"))
    share = grams.join(F.broadcast(totals), "lang").withColumn("share", F.col("n") / F.col("total"))
    kept = share.withColumn("most", F.max("share").over(Window.partitionBy("gram"))).filter(
        F.col("share") * RARER >= F.col("most"))

    def packed(frame: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"lang": frame["lang"].iloc[:1], "grams": [frame["gram"].to_numpy("i8").tobytes()]})

    # Eight bytes per sequence come to the driver, however many languages there are.
    own = {r["lang"]: np.frombuffer(r["grams"], "u8") for r in kept.select("lang", "gram").groupBy("lang").applyInPandas(
        packed, "lang string, grams binary").collect()}
    names = sorted(own)
    largest = max(map(len, own.values()), default=1)
    kind = next((f"u{b}" for b in (1, 2, 4) if 8 * b >= len(names)), "u8")
    slots = np.zeros((max(1, -(-len(names) // WORD_BITS)), 1 << (16 * largest - 1).bit_length()), kind)
    for i, name in enumerate(names):
        word, bit = slots[i // WORD_BITS], slots.dtype.type(1 << i % WORD_BITS)
        for at in places(own[name], len(word)):
            word[np.unique(at)] |= bit
    filled = [np.count_nonzero(slots[i // WORD_BITS] & slots.dtype.type(1 << i % WORD_BITS)) / slots.shape[1]
              for i in range(len(names))]
    return {"names": names, "slots": slots, "chance": [f ** HASHES for f in filled]}


def places(grams: np.ndarray, size: int) -> list[np.ndarray]:
    """The slots of every sequence."""
    return [((grams >> np.uint64(32 * k)) & np.uint64(size - 1)).astype("i8") for k in range(HASHES)]


def identify(text: str, model: dict, is_letter: np.ndarray) -> tuple[str, float]:
    """The language whose filter holds most of the text, and the share it holds beyond chance."""
    counts, total = np.zeros(len(model["names"])), 0
    for piece in pieces(text):
        grams = sequences(piece, is_letter)
        at = places(grams, model["slots"].shape[1])
        total += len(grams)
        for k, word in enumerate(model["slots"]):
            held = np.bitwise_and.reduce([word[a] for a in at])
            for i in range(k * WORD_BITS, min(len(counts), (k + 1) * WORD_BITS)):
                counts[i] += np.count_nonzero(held & held.dtype.type(1 << i % WORD_BITS))
    if not total or not len(counts):
        return UNDETERMINED, 0.0
    chance = np.array(model["chance"])
    shares = np.clip((counts / total - chance) / np.maximum(1 - chance, 1e-9), 0, 1)
    best = int(np.argmax(shares))
    return model["names"][best], float(shares[best])


def add_language(docs: DataFrame, model: dict, text_col: str = "text") -> DataFrame:
    """The rows with ``lang_pred`` and ``score`` (0 to 1); columns of these names are replaced.

    A null text, or one without letters, is ``und`` with score 0.  On a tie the
    language that comes first in the alphabet wins.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the number of fitted texts

    @F.pandas_udf("lang string, score double")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        is_letter = letter_table()
        for texts in batches:
            yield pd.DataFrame([identify(t or "", shared.value, is_letter) for t in texts], columns=["lang", "score"])

    found = text_batches(docs).withColumn("lang_pred", predicted(F.col(text_col)))
    return found.withColumn("score", F.col("lang_pred.score")).withColumn("lang_pred", F.col("lang_pred.lang"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predict every document's language from what two thirds of the labelled documents teach."""
    docs = read_table(spark, base_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = learn(docs.filter(~F.coalesce(held_out, F.lit(False))))
    return add_language(docs.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")
