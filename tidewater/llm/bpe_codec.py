"""Exact BPE encoding by dynamic programming over prefixes, and decoding.

The encoding of a word's prefix ends in exactly one token.  That token is
found among the vocabulary strings that end at this place (an automaton lists
them) by a compatibility test with the last token of what precedes it: two
neighbours can stand together only if encoding their joined text gives the
same two tokens.  Following the stored last tokens back from the end of the
word emits its ids.
"""

from __future__ import annotations

import hashlib
import os
import struct
import unicodedata
from collections import deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import bpe
from tidewater.llm.grouping import text_batches
from tidewater.sources.tables import read_table

# Words and token pairs that a Python worker remembers before it starts afresh.
REMEMBERED = 250_000
# Added to a letter's code point where it ends a word.
WORD_END = 0x1000


def build_tables(vocabulary: dict) -> dict:
    """The automaton over all reachable tokens, merge ranks and ids, in one letter per symbol.

    A letter that carries the word-end mark becomes a letter of its own, so a
    word is a plain string and word-final tokens match only at its end.
    """
    end = vocabulary["word_end"]

    def plain(token: str) -> str:
        if end and token.endswith(end):
            token = token[:-len(end)]
            return token[:-1] + chr(ord(token[-1]) + WORD_END)
        return token

    ranks = {(plain(a), plain(b)): r for (a, b), r in vocabulary["ranks"].items()}
    ids = {plain(t): i for t, i in vocabulary["ids"].items()}
    steps, lengths = [{}], [0]
    for token in ids:
        if len(bpe.merge(list(token), ranks)) > 1:
            continue  # the merges never make it
        state = 0
        for letter in token:
            state = steps[state].setdefault(letter, len(steps))
            if state == len(steps):
                steps.append({})
                lengths.append(0)
        lengths[state] = len(token)
    # ends[s]: lengths of all tokens that end where state s has been reached, longest first.
    fallback, ends, queue = [0] * len(steps), [()] * len(steps), deque([0])
    while queue:
        state = queue.popleft()
        for letter, child in steps[state].items():
            back = fallback[state]
            while back and letter not in steps[back]:
                back = fallback[back]
            fallback[child] = steps[back].get(letter, 0) if state else 0
            own = (lengths[child],) if lengths[child] else ()
            ends[child] = own + ends[fallback[child]]
            queue.append(child)
    return {
        "steps": steps, "fallback": fallback, "ends": ends, "ranks": ranks, "ids": ids,
        "names": {i: t for t, i in (vocabulary["ids"] | vocabulary["specials"]).items()},
        "specials": vocabulary["specials"], "pattern": vocabulary["pattern"], "marks_end": bool(end),
        "letters": bpe.byte_letters(), "fits": {}, "words": {},
    }


def encode_word(word: str, tables: dict) -> list[int]:
    """Ids of one word, given as a string of vocabulary letters."""
    steps, fallback, ends, fits = (tables[k] for k in ("steps", "fallback", "ends", "fits"))
    last, state, fitting = [""], 0, fits.get
    for i, letter in enumerate(word, 1):
        while state and letter not in steps[state]:
            state = fallback[state]
        state = steps[state].get(letter, 0)
        for length in ends[state]:
            token, before = word[i - length:i], last[i - length]
            if not before:
                break
            fit = fitting((before, token))
            if fit is None:
                fit = fits[before, token] = bpe.merge([*before, *token], tables["ranks"]) == [before, token]
            if fit:
                break
        else:
            raise ValueError(f"the vocabulary has no token for {letter!r}")
        last.append(token)
    out, i = [], len(word)
    while i:
        out.append(tables["ids"][last[i]])
        i -= len(last[i])
    return out[::-1]


def lower(text: str) -> str:
    """Lower case letter by letter: a final capital sigma becomes the ordinary small one."""
    return text.replace("Σ", "σ").lower()


def encode(text: str, tables: dict) -> np.ndarray:
    """The ids of a whole text as little-endian unsigned 32-bit integers."""
    words, letters = tables["words"], tables["letters"]
    for remembered in (words, tables["fits"]):
        if len(remembered) > REMEMBERED:
            remembered.clear()
    special, pattern = bpe.specials_pattern(tables["specials"]), regex.compile(tables["pattern"])
    found, out = special.findall(text), []
    for i, part in enumerate(special.split(text)):
        if i:
            out.append(np.array([tables["specials"][found[i - 1]]], dtype="<u4").tobytes())
        pieces = pattern.findall(lower(unicodedata.normalize("NFC", part)))
        ids = list(map(words.get, pieces))
        if None in ids:
            for k, piece in enumerate(pieces):
                if ids[k] is None:
                    if piece not in words:
                        word = "".join([letters[b] for b in piece.encode()])
                        if tables["marks_end"]:
                            word = word[:-1] + chr(ord(word[-1]) + WORD_END)
                        found_ids = encode_word(word, tables)
                        words[piece] = struct.pack(f"<{len(found_ids)}I", *found_ids)
                    ids[k] = words[piece]
        out += ids
    return np.frombuffer(b"".join(out), dtype="<u4")


def decode(ids: np.ndarray, tables: dict) -> str:
    """The text that ids stand for, as a vocabulary without a decoder gives it: token strings with spaces between."""
    return " ".join(map(tables["names"].__getitem__, ids.tolist()))


def encode_documents(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text",
                     keep_ids: bool = True) -> DataFrame:
    """Per row: id, ``n_tokens``, SHA-256 of the ids and of the decoded text, and (with ``keep_ids``) the ids.

    A null text counts as empty: no ids, and the digests of nothing.  Repeated
    rows and null ids each give their own row; other columns are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(build_tables(bpe.load_vocabulary(vocabulary_path)))
    kind = "n_tokens long, ids_sha256 string, decoded_sha256 string" + ", token_ids array<int>" * keep_ids

    @F.pandas_udf(kind)
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tables = shared.value
        for texts in batches:
            rows = []
            for text in texts:
                ids = encode(text or "", tables)
                rows.append((len(ids), hashlib.sha256(ids).hexdigest(),
                             hashlib.sha256(decode(ids, tables).encode()).hexdigest(), ids.astype("i4"))[:3 + keep_ids])
            names = ["n_tokens", "ids_sha256", "decoded_sha256", "token_ids"][:3 + keep_ids]
            yield pd.DataFrame(rows, columns=names)

    return text_batches(docs).select(F.col(id_col), encoded(F.col(text_col)).alias("e")).select(id_col, "e.*")


def document_encodings(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document with the 49k word vocabulary; digests of ids and decoded text."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return encode_documents(read_table(spark, base_dir, "documents"), os.path.join(folder, "word_bpe_49k.json"),
                            keep_ids=False)
