"""Exact copies against grouping the texts in plain Python."""

import hashlib
import random
import re

import pytest

from tidewater.llm import exact_dedup


def made_rows():
    """Invented texts: copies that differ in white space, shared beginnings, a long one, empty and null ones."""
    rng = random.Random(4)
    texts = [None, "", " \t\r\n\v\f", "a", "a b", "ab", " ", " x", "é 漢字", "é漢 字", "x" * 20_000, "x" * 19_999]
    base = ["same start " * rng.randrange(4) + "".join(rng.choices("ab c\n", k=rng.choice([3, 40, 900])))
            for _ in range(150)]
    texts += [t if rng.random() < 0.5 else re.sub(" ", "  ", t, count=rng.randrange(3)) for t in rng.choices(base, k=600)]
    texts += ["the copy of a third of all rows"] * 300
    rows = [(i, t) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    return rows + [(None, "a b"), (None, "only without an id"), (4, "a b")]


def expected_rows(rows):
    groups = {}
    for key, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), key is None, key))
    found = []
    for key, text in rows:
        same = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        best = min(groups[same])
        found.append((key, best[2], len(groups[same]), (-len(text or ""), key is None, key) == best,
                      hashlib.sha256(same.encode()).hexdigest()))
    return sorted(found, key=str)


@pytest.mark.parametrize("trie_bytes", [64_000_000, 25_000])
def test_copies_equal_plain_grouping(spark, trie_bytes):
    rows = made_rows()
    docs = spark.createDataFrame([(i, t, 0, "odd") for i, t in rows],
                                 "doc_id long, text string, copies int, text_sha256 string")
    found = exact_dedup.exact_copies(docs, trie_bytes=trie_bytes)
    assert sorted(map(tuple, found.collect()), key=str) == expected_rows(rows)


def test_empty_table_and_text_ids(spark):
    docs = spark.createDataFrame([("b", "x"), ("a", "x"), ("c", "y")], "doc_id string, text string")
    assert exact_dedup.exact_copies(docs.limit(0)).count() == 0
    assert {r.doc_id: r.keep_id for r in exact_dedup.exact_copies(docs).collect()} == {"a": "a", "b": "a", "c": "c"}


def test_trie_refuses_texts_below_a_spilled_prefix():
    trie, spilled = exact_dedup.TextTrie(12_000, final=True), []
    texts = [f"{i % 7}-common-{i:03}".encode() for i in range(60)] * 2
    for i, text in enumerate(texts):
        if not trie.insert(text, (0, False, i), 1):
            spilled.append((text, 1))
        elif trie.size > trie.limit:
            spilled += [(text, count) for text, _, count in trie.spill()]
    kept = {text: count for text, _, count in trie.terminals(trie.root)}
    assert spilled and kept and set(kept.values()) == {2}
    assert not kept.keys() & {text for text, _ in spilled}
    assert sum(kept.values()) + sum(count for _, count in spilled) == len(texts)
