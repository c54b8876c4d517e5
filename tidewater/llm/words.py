"""Sets of hashed word sequences (shingles), computed for many texts at a time."""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

import numpy as np

# Characters per pass: bounds the working memory for texts of any length.
PIECE = 1_000_000
BASE = 0x9E3779B97F4A7C15
MIX = np.uint64(0xD6E8FEB86659FD93)

# How the names of characters begin whose scripts put no spaces between words.
UNSPACED = ("CJK", "IDEOGRAPHIC", "HIRAGANA", "KATAKANA", "HALFWIDTH KATAKANA", "HENTAIGANA", "BOPOMOFO", "THAI", "LAO",
            "KHMER", "MYANMAR", "TAI ", "NEW TAI", "BALINESE", "JAVANESE", "YI ", "TANGUT", "NUSHU", "KHITAN")


@lru_cache(1)
def letter_table() -> np.ndarray:
    """Whether a code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool)


@lru_cache(1)
def word_table() -> np.ndarray:
    """For every code point: 0 between words, 1 part of a word, 2 a word of its own, in scripts without spaces."""

    def kind(char: str) -> int:
        category = unicodedata.category(char)
        if category[0] not in "LMN" or category == "Me":
            return 0
        name = unicodedata.name(char, "")
        return 0 if name.startswith("VARIATION SELECTOR") else 2 if name.startswith(UNSPACED) else 1

    return np.fromiter((kind(chr(c)) for c in range(sys.maxunicode + 1)), "u1")


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    h = (h ^ (h >> np.uint64(32))) * MIX
    return (h ^ (h >> np.uint64(29))) * MIX


def pieces(text: str):
    """The text in parts of at most PIECE characters, cut after a space where there is one."""
    start = 0
    while len(text) - start > PIECE:
        cut = text.rfind(" ", start, start + PIECE) + 1 or start + PIECE
        yield text[start:cut]
        start = cut
    yield text[start:] if start else text


def _hash_words(text: str, kinds: np.ndarray, powers: np.ndarray, inverse: np.ndarray) -> tuple:
    """Start and hash of every word: a polynomial of its characters."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    kind = np.concatenate([[0], kinds[codes], [0]])
    part, alone = kind == 1, kind[1:-1] == 2
    starts = np.flatnonzero(alone | part[1:-1] & ~part[:-2])
    ends = np.flatnonzero(alone | part[1:-1] & ~part[2:]) + 1
    sums = np.concatenate([np.zeros(1, "u8"), np.cumsum((codes + np.uint64(1)) * powers[:len(codes)])])
    return starts, mixed((sums[ends] - sums[starts]) * inverse[starts])


def hashed_words(texts: list[str]) -> list[np.ndarray]:
    """For every text, the hashes of its lower-cased words in order; scripts without spaces count by characters."""
    kinds = word_table()
    size = min(PIECE, max(map(len, texts), default=0) * 2 + 100_000) + 1
    powers = np.cumprod(np.full(size, BASE, "u8"))
    inverse = np.cumprod(np.full(size, pow(BASE, -1, 1 << 64), "u8"))
    out: list = [None] * len(texts)
    waiting, length = [], 0

    def flush():
        starts, hashes = _hash_words(" ".join(t for _, t in waiting), kinds, powers, inverse)
        bounds = np.cumsum([len(t) + 1 for _, t in waiting])[:-1]
        for (i, _), part in zip(waiting, np.split(hashes, np.searchsorted(starts, bounds))):
            out[i] = part
        waiting.clear()

    for i, text in enumerate(texts):
        text = text.lower()
        if len(text) > size // 2:
            parts = [_hash_words(p, kinds, powers, inverse)[1] for p in pieces(text)]
            out[i] = np.concatenate(parts)
            continue
        if length + len(text) + 1 >= size:
            flush()
            length = 0
        waiting.append((i, text))
        length += len(text) + 1
    if waiting:
        flush()
    return out


def shingle_sets(texts: list[str], words: int = 5) -> list[np.ndarray]:
    """For every text, its distinct sequences of ``words`` words as sorted 64-bit hashes.

    A text of fewer words has one sequence, of all its words; one without
    words has none.
    """
    sets = []
    for hashes in hashed_words(texts):
        width = min(words, len(hashes))
        if not width:
            sets.append(hashes)
            continue
        joined = np.zeros(len(hashes) - width + 1, "u8")
        for k in range(width):
            joined = joined * np.uint64(BASE) + hashes[k:len(hashes) - width + 1 + k]
        sets.append(np.unique(mixed(joined)))
    return sets
