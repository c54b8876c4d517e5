"""Similar texts and vectors against comparing all pairs."""

import random
import re

import numpy as np

from tidewater.llm import grouping, jaccard_join, vector_dedup


def classes(n, linked):
    """Smallest connected index for every index, by repeated search."""
    root = list(range(n))
    for i in range(n):
        todo = [i] if root[i] == i else []
        while todo:
            k = todo.pop()
            for j in linked[k]:
                if root[j] > i:
                    root[j] = i
                    todo.append(j)
    return root


def made_texts():
    """Invented word sequences: copies, near copies by changed words, short, empty and null ones."""
    rng = random.Random(3)
    texts = [None, "", "!?", "one", "One.", "a b c", "A, b; c", " ".join(f"w{i}" for i in range(30_000))]
    for _ in range(25):
        base = [f"w{rng.randrange(500)}" for _ in range(rng.choice([12, 60, 150]))]
        for _ in range(rng.choice([1, 2, 6, 40])):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 4])):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(99)}"
            texts.append(" ".join(copy))
    return texts


def test_similar_texts_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BUCKET", 16)  # so that groups are split and cut into tiles
    texts, sets = made_texts(), []
    for text in texts:
        words = re.findall(r"[^\W_]+", (text or "").lower())
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    near = lambda a, b: bool(a) and bool(b) and len(a & b) / len(a | b) >= 0.8
    linked = [[j for j, b in enumerate(sets) if j != i and near(a, b)] for i, a in enumerate(sets)]
    expected = {i: (c, len(links)) for i, (c, links) in enumerate(zip(classes(len(texts), linked), linked))}
    rows = spark.createDataFrame([(i, t, "odd") for i, t in enumerate(texts)],
                                 "doc_id long, text string, class_id string")
    found = {r.doc_id: (r.class_id, r.n_links) for r in jaccard_join.similar_texts(rows, recall=0.9999).collect()}
    assert found == expected
    assert jaccard_join.similar_texts(rows.limit(0)).count() == 0


def test_near_copies_in_scripts_without_spaces(spark):
    chinese = "".join(chr(0x4E00 + 37 * i) + ("，" if i % 9 == 8 else "") for i in range(90)) + "。"
    thai = "".join(chr(0x0E01 + i * i % 46) + chr(0x0E01 + i % 44) for i in range(90))
    texts = [chinese, chinese.replace(chinese[50], "新"), thai, thai[:90] + "ๆ" + thai[91:], chinese[::-1], "。，", "。"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in jaccard_join.similar_texts(rows, recall=0.9999).collect()}
    assert found == {0: 0, 1: 0, 2: 2, 3: 2, 4: 4, 5: 5, 6: 6}


def test_similar_vectors_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "BLOCK", 50)
    rng = np.random.default_rng(5)
    base = rng.normal(size=(40, 16))
    vectors = [(base[i % 40] + rng.normal(size=16) * rng.choice([0, 0.1, 0.2])).tolist() for i in range(300)]
    labels = [int(i) % 3 for i in range(300)]
    vectors += [[1e-30 * v for v in vectors[0]], None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, vectors[1]]
    labels += [0, 1, 1, 1, 1, 1, None]
    usable = [i for i in range(301)]
    unit = {i: np.array(vectors[i]) / np.linalg.norm(np.array(vectors[i]) / np.abs(vectors[i]).max())
            / np.abs(vectors[i]).max() for i in usable}
    linked = [[j for j in usable if i in unit and j != i and labels[i] == labels[j] and unit[i] @ unit[j] >= 0.98]
              for i in range(len(vectors))]
    roots = classes(len(vectors), linked)
    rows = spark.createDataFrame(list(zip(range(len(vectors)), vectors, labels)),
                                 "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_dedup.similar_vectors(rows).collect()}
    assert found == {i: (len(linked[i]), roots[i], roots[i] == i) for i in range(len(vectors))}


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 60)] + [(3, 3), (200, 90), (90, 200)]
    found = {r.node: r.root for r in grouping.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {i: 7 for i in range(7, 60)} | {90: 90, 200: 90}
