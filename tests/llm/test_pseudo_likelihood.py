"""Scores of texts: against a plain walk through the tree, in several scripts, and for odd rows."""

import math
import os
import random

import numpy as np
import pytest

from tidewater.llm import pseudo_likelihood
from tidewater.sources.tables import read_table

# Made-up Chinese sentences: who, when, does what.
PARTS = [["老师", "学生", "医生", "司机", "邻居"], ["今天早上", "昨天晚上", "每个星期", "去年夏天"],
         ["去图书馆看书", "在公园里散步", "给朋友写信", "到市场买水果", "学习新的语言"]]


def chinese(seed):
    pick = random.Random(seed)
    return "。".join("".join(pick.choice(part) for part in PARTS) for _ in range(12))


@pytest.fixture(scope="module")
def corpus(spark):
    docs = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "documents").select("doc_id", "text")
    return docs.union(spark.createDataFrame([(10**6 + i, chinese(i)) for i in range(60)], docs.schema)).persist()


@pytest.fixture(scope="module")
def model(corpus):
    return pseudo_likelihood.learn(corpus)


def scores(spark, model, texts):
    rows = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, log_prob int")
    return {r.doc_id: r for r in pseudo_likelihood.score_texts(rows, model).collect()}


def test_real_text_scores_better_than_shuffled(spark, corpus, model):
    english = corpus.filter("length(text) > 2000").orderBy("doc_id").first().text.split()
    fresh = chinese(999)
    mixed = random.Random(1)
    found = scores(spark, model, [" ".join(english), " ".join(mixed.sample(english, len(english))), fresh,
                                  "".join(mixed.sample(fresh, len(fresh))), "".join(map(chr, range(0x5000, 0x5080)))])
    assert found[0].mean_log_prob > found[1].mean_log_prob
    assert found[2].mean_log_prob > found[3].mean_log_prob + 0.5
    assert found[3].mean_log_prob > found[4].mean_log_prob  # characters that the corpus doesn't have
    assert found[2].n_tokens == len(fresh)


def test_equals_a_plain_walk_through_the_tree(spark, model):
    text = "The 学生 wrote zzyzx."
    tokens, tree, net, side = model["tokens"], model["tree"], model["net"].astype(float), pseudo_likelihood.SIDE
    codes = []
    for token in ["the", "学", "生", "wrote", "zzyzx", "."]:
        codes += [257 + tokens.index(token)] if token in tokens else [b + 1 for b in token.encode()]
    size = len(tree["steps"])

    def log_prob(hidden, token):
        total = 0.0
        for i in range(tree["first"][token], tree["first"][token] + tree["steps"][token]):
            row = net[size + tree["nodes"][i]]
            total -= math.log1p(math.exp(-tree["turns"][i] * (hidden @ row[:-1] + row[-1])))
        return total

    expected = 0.0
    for at, code in enumerate(codes):
        hidden, places = np.zeros(net.shape[1] - 1), iter(net[2 * size - 1:, :-1])
        for k in [*range(at - side, at), *range(at + 1, at + side + 1)]:
            hidden += net[codes[k] if 0 <= k < len(codes) else 0, :-1] * next(places)
        hidden = np.tanh(hidden)
        expected += log_prob(hidden, code)
    assert sum(math.exp(log_prob(hidden, token)) for token in range(size)) == pytest.approx(1, abs=1e-4)
    assert scores(spark, model, [text])[0].log_prob == pytest.approx(expected, rel=1e-4)


def test_odd_texts_and_an_empty_corpus(spark, corpus, model):
    long = "word " * 500_000
    found = scores(spark, model, [None, "", " \n", "a", "a", "🙂\0",
                                  long, "x" * 100_000])
    assert all(tuple(found[i])[1:] == (0, 0.0, None) for i in range(3))
    assert found[3][1:] == found[4][1:] and found[6].n_tokens == 500_000 and found[7].n_tokens == 2_500
    assert all(math.isfinite(found[i].log_prob) for i in range(3, 8))
    nothing = pseudo_likelihood.learn(corpus.limit(0))
    assert scores(spark, nothing, ["a b", None])[0].n_tokens == 2


def test_the_vocabulary_grows_with_the_corpus(corpus, model):
    part, _ = pseudo_likelihood.vocabulary(corpus.filter("doc_id < 100"))
    assert 0 < len(part) < len(model["tokens"]) <= pseudo_likelihood.SHARE
    assert "。" in model["tokens"] and "。" not in part


def test_a_training_step_climbs_the_slope_of_the_log_probability():
    seen = np.random.default_rng(5).integers(1, 10**6, 700).astype(float)
    tree = pseudo_likelihood.huffman(seen)
    start = pseudo_likelihood.new_network(tree)
    side, size = pseudo_likelihood.SIDE, len(seen)
    beyond = np.zeros(side, "i4")
    codes = np.concatenate([beyond, np.random.default_rng(6).integers(1, size, 300).astype("i4"), beyond])
    masked = np.arange(side, len(codes) - side)[::pseudo_likelihood.MASKED]

    def log_prob(net):
        total = 0.0
        for at in masked:
            around = [codes[k] for k in range(at - side, at + side + 1) if k != at]
            hidden = np.append(np.tanh((net[around, :-1] * net[2 * size - 1:, :-1]).sum(axis=0)), 1)
            way = slice(tree["first"][codes[at]], tree["first"][codes[at]] + tree["steps"][codes[at]])
            total -= np.log1p(np.exp(-tree["turns"][way] * (net[size + tree["nodes"][way]] @ hidden))).sum()
        return total

    net, past, used = start.copy(), np.ones_like(start), np.zeros(len(start))
    pseudo_likelihood.train(net, past, used, tree, codes)
    # A token's row, the nodes next to the root and farthest from it, and a place of the window.
    for row in (codes[10], 2 * size - 2, size + tree["nodes"][tree["first"][codes[masked[0]]]], 2 * size - 1):
        up, down = start.astype(float), start.astype(float)
        up[row, 3] += 1e-5
        down[row, 3] -= 1e-5
        slope = (log_prob(up) - log_prob(down)) / 2e-5
        assert net[row, 3] - start[row, 3] == pytest.approx(
            pseudo_likelihood.RATE * slope / math.sqrt(1 + slope ** 2), rel=1e-3, abs=1e-5)
        assert used[row] > 0
