"""Masked pseudo-likelihood of texts under a small network that looks at both sides of every token.

Tokens are words, marks, and single characters in scripts without spaces.  All
that make up a certain share of the corpus have a number of their own; rarer
ones are spelled in bytes, so that no two texts look alike to the network.  It
predicts each token from four on either side, as a series of left-or-right
choices in a Huffman tree: the probabilities of all tokens add up to one, and
a frequent token takes few steps.  Every task trains a copy of the network on
its part of the corpus, and the copies are averaged.
"""

from __future__ import annotations

import heapq
import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.grouping import stored, text_batches
from tidewater.llm.words import pieces
from tidewater.sources.tables import read_table

# Thai to Tibetan, Burmese, Khmer, and the scripts of East Asia but for Hangul: a character is a word there.
UNSPACED = "฀-࿿က-႟ក-៿々-ヿ㐀-鿿豈-﫿\U00020000-\U0003ffff"
WORD = re.compile(rf"[^\W{UNSPACED}]{{1,40}}|\S")
SHARE = 200_000     # a token has its own number if it is at least one in so many, so there are never more than that
BYTES = 257         # 0: beyond the text, 1 to 256: the bytes of rare tokens, then the others
SIDE = 4            # tokens that the network sees on either side
WIDTH = 12
ROUNDS = 4          # parts of the corpus, with the tasks' networks averaged after each
MASKED = 4          # training masks one token in so many; the others are what it is predicted from
BATCH = 8192
RATE = 0.15
TOP = 64            # nodes nearest to the root, computed for all tokens of a batch at once
HELD = 100_000      # distinct tokens that a task counts before it hands them on
BLOCK = 4096        # rows of the network that travel together


def count_tokens(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """How often every token occurs in the whole corpus."""

    def table(found: Counter) -> pd.DataFrame:
        words = [w.encode("utf-8", "replace").decode() for w in found]
        return pd.DataFrame({"token": words, "n": list(found.values())})

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter = Counter()
        for frame in frames:
            for text in frame["text"]:
                for piece in pieces((text or "").lower()):
                    found.update(WORD.findall(piece))
            if len(found) > HELD:
                yield table(found)
                found.clear()
        if found:
            yield table(found)

    return text_batches(docs).select(F.col(text_col).alias("text")).mapInPandas(count, "token string, n long").groupBy(
        "token").agg(F.sum("n").alias("n"))


def vocabulary(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """The tokens with numbers of their own, in order, and how often each number occurs, bytes included."""
    counts = stored(count_tokens(docs), "token-counts")
    total = counts.agg(F.sum("n")).first()[0] or 0
    least = max(2, -(-total // SHARE))

    def spell(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(256)
        for frame in frames:
            for token, n in zip(frame["token"], frame["n"]):
                np.add.at(seen, np.frombuffer(token.encode(), "u1"), n)
        yield pd.DataFrame({"byte": np.arange(256), "n": seen})

    # At most SHARE tokens reach ``least``, and there are 256 bytes.
    common = counts.filter(F.col("n") >= least).orderBy(F.desc("n"), "token").toPandas()
    spelled = counts.filter(F.col("n") < least).mapInPandas(spell, "byte int, n double").groupBy("byte").agg(
        F.sum("n").alias("n")).toPandas()
    seen = np.ones(BYTES + len(common))
    seen[spelled["byte"].to_numpy("i8") + 1] += spelled["n"].to_numpy("f8")
    seen[BYTES:] = common["n"]
    return list(common["token"]), seen


class Numbers(dict):
    """The numbers of a token, 32 bits each: its own one, or those of its bytes."""

    following = bytes([*range(1, 256), 0])  # UTF-8 has no byte 255

    def __missing__(self, token: str) -> bytes:
        return token.encode("utf-8", "replace").translate(self.following).decode("latin-1").encode("utf-32-le")


def encode_texts(docs: DataFrame, tokens: list[str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: id, ``n_tokens`` and ``codes``, the numbers of its tokens as little-endian 32-bit integers."""
    shared = docs.sparkSession.sparkContext.broadcast(tokens)

    @F.pandas_udf("n_tokens long, codes binary")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        number = Numbers((token, (BYTES + i).to_bytes(4, "little")) for i, token in enumerate(shared.value))
        for texts in batches:
            lengths, out = [], []
            for text in texts:
                found = [WORD.findall(piece) for piece in pieces((text or "").lower())]
                lengths.append(sum(map(len, found)))
                out.append(b"".join(map(number.__getitem__, chain.from_iterable(found))))
            yield pd.DataFrame({"n_tokens": lengths, "codes": out})

    return text_batches(docs).select(F.col(id_col), encoded(F.col(text_col)).alias("e")).select(id_col, "e.*")


def huffman(seen: np.ndarray) -> dict[str, np.ndarray]:
    """The way to every token: from ``first[token]`` on, ``steps[token]`` inner nodes and the turn (1 or -1) at each.

    ``lean`` is each inner node's log odds, by the counts alone, of turning to 1.
    """
    size = len(seen)
    heap = [(n, i) for i, n in enumerate(seen.tolist())]
    heapq.heapify(heap)
    parent, turn, lean = np.zeros(2 * size - 1, "i4"), np.zeros(2 * size - 1, "i1"), np.zeros(size - 1, "f4")
    for node in range(size - 1):
        (a, left), (b, right) = heapq.heappop(heap), heapq.heappop(heap)
        parent[[left, right]], turn[left], turn[right], lean[node] = size + node, 1, -1, np.log(a / b)
        heapq.heappush(heap, (a + b, size + node))
    at, owners, nodes, turns = np.arange(size), [], [], []
    token = np.arange(size)
    while len(at):
        owners.append(token)
        nodes.append(parent[at] - size)
        turns.append(turn[at])
        inner = parent[at] < 2 * size - 2
        at, token = parent[at][inner], token[inner]
    owner = np.concatenate(owners)
    order, steps = np.argsort(owner, kind="stable"), np.bincount(owner, minlength=size)
    return {"first": np.cumsum(steps) - steps, "steps": steps, "nodes": np.concatenate(nodes)[order],
            "turns": np.concatenate(turns)[order].astype("f4"), "lean": lean}


def new_network(tree: dict) -> np.ndarray:
    """One row per token seen, per inner node (its last column is a bias) and per place in the window.

    Before any training it gives each token its share of the corpus.
    """
    size = len(tree["steps"])
    net = np.zeros((2 * size - 1 + 2 * SIDE, WIDTH + 1), "f4")
    net[:size, :WIDTH] = np.random.default_rng(1).normal(0, 0.3, (size, WIDTH))
    net[size:2 * size - 1, WIDTH] = tree["lean"]
    net[2 * size - 1:, :WIDTH] = 0.5
    return net


def window_sums(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For every place but the outer SIDE ones: the values around it, weighted by their distance and side.

    Places are columns here, so that each row is one run of numbers.
    """
    n = values.shape[1] - 2 * SIDE
    total, part = np.zeros((len(values), n), "f4"), np.empty((len(values), n), "f4")
    for k, weight in zip([k for k in range(2 * SIDE + 1) if k != SIDE], weights):
        total += np.multiply(values[:, k:k + n], weight[:, None], out=part)
    return total


def look(net: np.ndarray, tree: dict, codes: np.ndarray, every: int = 1) -> dict[str, np.ndarray]:
    """What the network makes of masked tokens: all of ``codes``, or one in so many, but the outer SIDE ones.

    Most steps of all ways lead through the last TOP nodes, those nearest to
    the root.  Their odds come from one matrix product; only ``low`` steps,
    through other nodes, look their rows up one by one.
    """
    size = len(tree["steps"])
    top = 2 * size - 1 - TOP
    seen = np.ascontiguousarray(net.take(codes, 0).T)
    at = np.flatnonzero(codes[SIDE:-SIDE])[::every]
    hidden = np.tanh(window_sums(seen, net[2 * size - 1:]).take(at, 1)).T.copy()
    hidden[:, WIDTH] = 1  # meets the nodes' biases
    target = codes[SIDE:-SIDE][at]
    steps = tree["steps"].take(target)
    starts = np.cumsum(steps) - steps
    owner = np.repeat(np.arange(len(at)), steps)
    way = np.arange(len(owner)) + np.repeat(tree["first"].take(target) - starts, steps)
    node, turn = tree["nodes"].take(way) + size, tree["turns"].take(way)
    cell = owner * TOP + (node - top)
    odds = (hidden @ net[top:2 * size - 1].T).take(cell, mode="clip")
    low = np.flatnonzero(node < top)
    rows, inputs = net.take(node[low], 0), hidden.take(owner[low], 0)
    odds[low] = (rows * inputs) @ np.ones(WIDTH + 1, "f4")
    # The odds of the other turn; kept in bounds so that their product over a way of any length is a number.
    against = np.exp(np.clip(-turn * odds, -12, 12))
    return {"seen": seen, "at": at, "hidden": hidden, "starts": starts, "owner": owner, "node": node, "cell": cell,
            "low": low, "rows": rows, "inputs": inputs, "turn": turn, "against": against}


def log_probs(net: np.ndarray, tree: dict, codes: np.ndarray) -> np.ndarray:
    """The log probability of every token of ``codes`` given those around it; 0 for places beyond a text."""
    out = np.zeros(len(codes))
    beyond = np.zeros(SIDE, codes.dtype)
    padded = np.concatenate([beyond, codes, beyond])
    for k in range(0, len(codes), BATCH // 2):
        seen = look(net, tree, padded[k:k + BATCH // 2 + 2 * SIDE])
        if len(seen["at"]):
            out[k + seen["at"]] = -np.log(np.multiply.reduceat(1 + seen["against"], seen["starts"], dtype="f8"))
    return out


def summed_rows(index: np.ndarray, values: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct indexes (below ``size``), the sum of each one's columns of ``values``, and how many there were."""
    slot = np.zeros(size, "i4")
    slot[index] = 1
    rows = np.flatnonzero(slot)
    slot[rows] = np.arange(len(rows))
    place = slot.take(index).astype("i8")
    sums = np.stack([np.bincount(place, row, len(rows)) for row in values], axis=1, dtype="f4")
    return rows, sums, np.bincount(place)


def train(net: np.ndarray, past: np.ndarray, used: np.ndarray, tree: dict, codes: np.ndarray) -> None:
    """One step of Adagrad on a batch of tokens, in place; ``used`` counts how often each row took part."""
    size = len(tree["steps"])
    top = np.arange(2 * size - 1 - TOP, 2 * size - 1)
    now = look(net, tree, codes, MASKED)
    if not len(now["at"]):
        return
    low, hidden = now["low"], now["hidden"]
    slope = now["turn"] * (now["against"] / (1 + now["against"]))
    near = np.flatnonzero(now["node"] >= top[0])
    slopes = np.zeros((len(hidden), TOP), "f4")
    slopes.put(now["cell"][near], slope[near])
    back = slopes @ net[top]
    slope = slope[low][:, None]
    first = np.flatnonzero(np.diff(now["owner"][low], prepend=-1))
    back[now["owner"][low[first]]] += np.add.reduceat(now["rows"] * slope, first)
    inner = np.zeros((WIDTH + 1, len(codes) + 2 * SIDE), "f4")
    inner[:, 2 * SIDE + now["at"]] = (back * (1 - hidden ** 2)).T
    # Seen from a neighbour, the places of the window are in reverse order.
    around = window_sums(inner, net[:2 * size - 2:-1])
    here = inner[:, 2 * SIDE:len(codes)]
    weights = np.delete([np.correlate(*rows) for rows in zip(now["seen"], here)], SIDE, axis=1).T
    for rows, step, n in (summed_rows(now["node"][low], (now["inputs"] * slope).T, len(net)),
                          (top, slopes.T @ hidden, np.count_nonzero(slopes, axis=0)),
                          summed_rows(codes, around, size),
                          (np.arange(2 * size - 1, len(net)), weights, here.shape[1])):
        grown = past.take(rows, 0) + step ** 2
        past[rows] = grown
        net[rows] = net.take(rows, 0) + RATE * step / np.sqrt(grown)
        used[rows] += n


def joined(batches: Iterator[pd.Series]) -> Iterator[np.ndarray]:
    """Encoded texts one after the other, with SIDE places between them, in parts of BATCH tokens and their surroundings."""
    beyond, rest = np.zeros(SIDE, "<i4"), np.zeros(SIDE, "<i4")
    for texts in batches:
        rest = np.concatenate([rest, *(part for codes in texts for part in (np.frombuffer(codes, "<i4"), beyond))])
        while len(rest) >= BATCH + 2 * SIDE:
            yield rest[:BATCH + 2 * SIDE]
            rest = rest[BATCH:]
    if len(rest) > 2 * SIDE:
        yield rest


def fit(encoded: DataFrame, seen: np.ndarray) -> dict:
    """Train on every encoded text once.

    The driver holds one network, of at most 2 * SHARE rows and some.
    """
    tree = huffman(seen)
    net = new_network(tree)
    context = encoded.sparkSession.sparkContext
    for turn in range(ROUNDS):
        shared = context.broadcast((net, tree))

        def improve(frames: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            start, tree = shared.value
            own, past, used = start.copy(), np.ones_like(start), np.zeros(len(start))
            for codes in joined(frame["codes"] for frame in frames):
                train(own, past, used, tree, codes)
            for k in range(0, len(own), BLOCK):
                if used[k:k + BLOCK].any():
                    yield pd.DataFrame({"block": [k], "rows": [own[k:k + BLOCK].tobytes()],
                                        "used": [used[k:k + BLOCK].tobytes()]})

        def average(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            sums: dict = {}
            for frame in frames:
                for block, rows, used in frame.itertuples(index=False):
                    weight = np.frombuffer(used)[:, None]
                    values = np.frombuffer(rows, "f4").reshape(len(weight), -1) * weight
                    before = sums.get(block, (0, 0))
                    sums[block] = before[0] + values, before[1] + weight
            for block, (values, weight) in sums.items():
                yield pd.DataFrame({"block": [block], "rows": [(values / np.maximum(weight, 1)).astype("f4").tobytes()],
                                    "used": [weight.tobytes()]})

        schema = "block int, rows binary, used binary"
        part = encoded.filter(F.pmod(F.xxhash64("codes"), F.lit(ROUNDS)) == turn).select("codes")
        net = net.copy()
        for block, rows, used in part.mapInPandas(improve, schema).repartition("block").mapInPandas(
                average, schema).collect():
            taken = np.frombuffer(used) > 0
            net[block:block + BLOCK][taken] = np.frombuffer(rows, "f4").reshape(len(taken), -1)[taken]
        shared.unpersist()
    return {"net": net, "tree": tree}


def score_encoded(encoded: DataFrame, model: dict, id_col: str = "doc_id") -> DataFrame:
    """Per encoded text: id, ``n_tokens``, ``log_prob`` (the sum over its tokens) and ``mean_log_prob``."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        net, tree, beyond = shared.value["net"], shared.value["tree"], np.zeros(SIDE, "<i4")
        for texts in batches:
            parts = [np.frombuffer(codes, "<i4") for codes in texts]
            lengths = np.array([len(p) + SIDE for p in parts])
            logs = log_probs(net, tree, np.concatenate([x for p in parts for x in (p, beyond)]))
            yield pd.Series(np.add.reduceat(logs, np.cumsum(lengths) - lengths))

    return encoded.select(id_col, "n_tokens", scored("codes").alias("log_prob")).withColumn(
        "mean_log_prob", F.try_divide("log_prob", "n_tokens"))


def learn(docs: DataFrame) -> dict:
    """The vocabulary and the network of all texts of ``docs``."""
    tokens, seen = vocabulary(docs)
    return fit(stored(encode_texts(docs, tokens), "encoded-texts"), seen) | {"tokens": tokens}


def score_texts(docs: DataFrame, model: dict, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score any texts with a learned model; columns as in ``score_encoded``.

    A rare token counts once in ``n_tokens``, though its bytes are predicted one
    by one.  A null or empty text has no tokens, log_prob 0 and a null mean.
    Repeated rows each get their own; other columns are left out.
    """
    return score_encoded(encode_texts(docs, model["tokens"], id_col, text_col), model, id_col)


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document with a network trained on all of them."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    tokens, seen = vocabulary(docs)
    encoded = stored(encode_texts(docs, tokens), "encoded-texts")
    return score_encoded(encoded, fit(encoded, seen))
