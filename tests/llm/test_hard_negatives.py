"""Hard negatives against scoring every pair."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.llm import hard_negatives


def made_vectors():
    """Invented vectors of small whole numbers, so that many scores tie, of several lengths, with odd rows."""
    rng = np.random.default_rng(6)
    rows = [(i, "ab"[i % 2] if i % 5 else "c", rng.integers(-3, 5, 20).astype(float).tolist()) for i in range(260)]
    rows += [(i, "a" if i % 3 else "b", [1.0] * (i % 4 + 1)) for i in range(260, 300)]
    rows += [(i, "b", [50.0] + [0.0] * 19) for i in range(300, 310)]
    odd = [None, [], [None] * 20, [float("nan")] * 20, [float("inf")] * 20]
    return rows + [(310 + i, "a", v) for i, v in enumerate(odd)] + [(320, None, rows[0][2]), (330, "a", [0.0] * 20),
                                                                    (None, "a", rows[0][2])]


def all_pairs(rows, anchors, least):
    rows = [r for r in rows if None not in r and r[2] and all(x is not None and np.isfinite(x) for x in r[2])]
    found = set()
    for anchor, label, vector in rows:
        if anchor % anchors:
            continue
        ranked = sorted((-float(np.dot(vector, v)), i, other) for i, other, v in rows
                        if i != anchor and len(v) == len(vector))
        for p, positive, _ in [r for r in ranked if r[2] == label][:5]:
            fits = [(i, -s) for s, i, other in ranked if other != label and least * -p <= -100 * s <= 100 * -p][:5]
            found |= {(anchor, positive, k, i, -p, s) for k, (i, s) in enumerate(fits, 1)}
    return found


@pytest.mark.parametrize("block, least", [(4096, 80), (40, 80), (40, 0)])
def test_negatives_equal_all_pairs(spark, monkeypatch, block, least):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    rows = made_vectors()
    table = spark.createDataFrame([(*r, 1.0) for r in rows],
                                  "vec_id long, label string, embedding array<double>, score double")
    result = hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0, least_percent=least)
    found = [tuple(r) for r in result.collect()]
    assert len(found) == len(set(found)) and set(found) == all_pairs(rows, 10, least)
    assert hard_negatives.hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_index_leaves_out_weak_dimensions_and_bounds_hold():
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(500, 64)) * np.linspace(3, 0.05, 64)
    queries = rng.normal(size=(9, 64))
    index = hard_negatives.NormIndex(vectors, 4.0)
    assert index.cut.max() < 8  # of 8 blocks
    assert (index.bounds(queries) >= queries @ vectors[index.rows].T).all()
