"""Byte-pair vocabularies read from a tokenizer's JSON file, and the merge procedure."""

from __future__ import annotations

import heapq
import json

import regex

# How byte-level vocabularies split text before merging.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_letters() -> list[str]:
    """The letter that byte-level vocabularies write for each of the 256 byte values.

    Visible Latin-1 characters stand for themselves, all others for the
    characters from U+0100 on, in order.
    """
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return [chr(b) if b in visible else chr(256 + hidden.index(b)) for b in range(256)]


def load_vocabulary(path: str) -> dict:
    """Token ids, merge ranks, the word-end mark, special strings and the split pattern of a tokenizer file."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    model = spec["model"]
    if model["type"] != "BPE" or model.get("dropout") or model.get("ignore_merges") or model.get("byte_fallback"):
        raise ValueError(f"{path}: only plain byte-level BPE vocabularies are supported")
    if any(t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"] for t in spec["added_tokens"]):
        raise ValueError(f"{path}: special tokens that take in their surroundings are not supported")
    pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
    splits = [p for p in (spec["pre_tokenizer"] or {}).get("pretokenizers", []) if p["type"] == "Split"]
    return {
        "ids": model["vocab"],
        "ranks": {pair: rank for rank, pair in enumerate(pairs)},
        "word_end": model.get("end_of_word_suffix") or "",
        "specials": {t["content"]: t["id"] for t in spec["added_tokens"]},
        "pattern": splits[0]["pattern"]["Regex"] if splits else BYTE_LEVEL_PATTERN,
    }


def specials_pattern(specials: dict):
    """Matches any special string, the longest first; never matches when there is none."""
    return regex.compile("|".join(regex.escape(s) for s in sorted(specials, key=len, reverse=True)) or r"(?!)")


def merge(symbols: list[str], ranks: dict) -> list[str]:
    """Merge neighbours, lowest rank and leftmost first, until no pair has a rank."""
    if len(symbols) > 1000:
        return _merge_long(symbols, ranks)
    never, parts = len(ranks), list(symbols)
    order = [ranks.get(pair, never) for pair in zip(parts, parts[1:])]
    while order and (low := min(order)) < never:
        i = order.index(low)
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
        del order[i]
        if i:
            order[i - 1] = ranks.get((parts[i - 1], parts[i]), never)
        if i < len(order):
            order[i] = ranks.get((parts[i], parts[i + 1]), never)
    return parts


def _merge_long(symbols: list[str], ranks: dict) -> list[str]:
    """The same merges from a queue of pairs: n log n steps, for runs without a break."""
    parts: list = list(symbols)
    after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
    queue = [(r, i, p) for i, p in enumerate(zip(parts, parts[1:])) if (r := ranks.get(p)) is not None]
    heapq.heapify(queue)
    while queue:
        _, i, pair = heapq.heappop(queue)
        j = after[i]
        if j >= len(parts) or (parts[i], parts[j]) != pair:
            continue
        parts[i], parts[j], after[i] = pair[0] + pair[1], None, after[j]
        if after[i] < len(parts):
            before[after[i]] = i
        for k in (before[i], i):
            if k >= 0 and after[k] < len(parts):
                pair = (parts[k], parts[after[k]])
                if (r := ranks.get(pair)) is not None:
                    heapq.heappush(queue, (r, k, pair))
    return [p for p in parts if p is not None]
