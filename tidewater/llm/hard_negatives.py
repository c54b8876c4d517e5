"""Hard negatives: for an anchor and a positive, the vectors of other labels that score almost as high.

Anchors meet all vectors in tiles.  A tile keeps an inverted index of its
vectors: for every dimension, strongest first, the vectors whose remaining
dimensions could still decide a score.  The others are left out, and the norm
of what was left out bounds their part.  Scores accumulated over the index plus
that bound tell which vectors can reach a threshold; only these are scored in
full, and the threshold is lowered until every window of an anchor has filled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewater.llm.grouping import clustered, small_side, stored, whole_groups

BLOCK = 4096   # vectors, and anchors, of a tile
WIDTH = 8      # dimensions that are indexed at a time
STRIP = 256    # anchors whose scores accumulate at a time
# How far a threshold has come from the top of a window to its bottom, in each round.
ROUNDS = (0.25, 0.5, 1.0)


class NormIndex:
    """Vectors by dimension, each only as far as its remaining norm can bring a unit query to ``threshold``."""

    def __init__(self, vectors: np.ndarray, threshold: float):
        self.order = np.argsort(-(vectors * vectors).sum(axis=0), kind="stable")
        vectors = vectors[:, self.order]
        rest = self.rest_norms(vectors)
        cut = (rest >= max(threshold, 0)).sum(axis=1).clip(max=rest.shape[1] - 1)
        self.rows = np.argsort(-cut, kind="stable")
        self.vectors, self.cut = vectors[self.rows], cut[self.rows]
        self.rest = rest[self.rows, self.cut]
        self.length = rest[self.rows, 0]

    @staticmethod
    def rest_norms(vectors: np.ndarray) -> np.ndarray:
        """The norm of every vector from each block of dimensions on; the last column is 0."""
        squares = np.add.reduceat(vectors * vectors, np.arange(0, vectors.shape[1], WIDTH), axis=1)
        tails = np.cumsum(squares[:, ::-1], axis=1)[:, ::-1]
        return np.sqrt(np.concatenate([tails, np.zeros((len(vectors), 1))], axis=1))

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """For every query and indexed vector, a score that theirs can't exceed."""
        queries = queries[:, self.order]
        scores = np.zeros((len(queries), len(self.vectors)))
        for block in range(int(self.cut.max(initial=0))):
            held, part = np.searchsorted(-self.cut, -block), slice(block * WIDTH, (block + 1) * WIDTH)
            scores[:, :held] += queries[:, part] @ self.vectors[:held, part].T
        rest = self.rest_norms(queries)
        return scores + rest[:, self.cut] * self.rest + 1e-9 * rest[:, :1] * self.length


def best_in_windows(index: NormIndex, query: np.ndarray, bounds: np.ndarray, allowed: np.ndarray, ids: np.ndarray,
                    windows: np.ndarray, size: int) -> Iterator[tuple]:
    """For every (low, high) window, the ``size`` best allowed vectors in it: (high, id, score), ties by smaller id."""
    query, reach = query[index.order], np.sqrt(query @ query) * index.length.max(initial=0)
    low, high = windows.T.clip(-reach, reach)
    scores, waiting = np.full(len(ids), np.nan), allowed.copy()
    open_windows = np.flatnonzero(windows[:, 0] <= windows[:, 1])
    for share in ROUNDS:
        if not len(open_windows):
            return
        thresholds = high - (high - low) * share
        reached = np.flatnonzero(waiting & (bounds >= thresholds[open_windows].min() - 1e-9 * reach))
        scores[reached] = index.vectors[reached] @ query
        waiting[reached] = False
        still_open = []
        for w in open_windows:
            least = windows[w, 0] if share == 1 else max(windows[w, 0], thresholds[w])
            inside = np.flatnonzero((scores >= least) & (scores <= windows[w, 1]))
            if len(inside) < size and share < 1:
                still_open.append(w)
                continue
            for i in inside[np.lexsort([ids[inside], -scores[inside]])[:size]]:
                yield windows[w, 1], ids[i], scores[i]
        open_windows = np.array(still_open, int)


def searched(size: int, same_label: bool):
    """The search within tiles, as a function for mapInPandas."""

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, "tile"):
            for _, tile in frame.groupby("tile", sort=False):
                asking = tile["highs"].notna().to_numpy()
                matrix, ids = np.stack(tile["vector"].to_list()), tile["id"].to_numpy()
                labels = pd.factorize(tile["label"])[0]
                rows, anchors = np.flatnonzero(~asking), np.flatnonzero(asking)
                if not len(rows) or not len(anchors):
                    continue
                windows = [np.stack([lows, highs], axis=1).astype("f8")
                           for lows, highs in zip(tile["lows"][asking], tile["highs"][asking])]
                length = np.sqrt((matrix * matrix).sum(axis=1))
                reach = length[rows].max()
                first = [(w := one.clip(-reach * n, reach * n))[:, 1] - (w[:, 1] - w[:, 0]) * ROUNDS[0]
                         for one, n in zip(windows, length[anchors])]
                index = NormIndex(matrix[rows], min(f.min() / n if n else 0 for f, n in zip(first, length[anchors])))
                row_ids, row_labels, found = ids[rows][index.rows], labels[rows][index.rows], []
                for at in range(0, len(anchors), STRIP):
                    strip = anchors[at:at + STRIP]
                    for i, anchor, bounds in zip(range(at, len(anchors)), strip, index.bounds(matrix[strip])):
                        allowed = (row_ids != ids[anchor]) & ((row_labels == labels[anchor]) == same_label)
                        found += [(ids[anchor], *one) for one in best_in_windows(
                            index, matrix[anchor], bounds, allowed, row_ids, windows[i], size)]
                yield pd.DataFrame(found, columns=["anchor_id", "high", "id", "score"])

    return search


def best_rows(rows: DataFrame, anchors: DataFrame, group: list[str], size: int, same_label: bool) -> DataFrame:
    """For every window of every anchor, the ``size`` best rows of its group, ranked."""
    blocks = lambda df, name: df.groupBy(group).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))
    grid = small_side(blocks(rows, "row_blocks").join(blocks(anchors, "anchor_blocks"), group), "tile-grid")

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        block, across = F.pmod(F.xxhash64("id"), F.col(own)), F.explode(F.sequence(F.lit(0), F.col(other) - 1))
        placed = df.join(grid, group).withColumn(own, block).withColumn(other, across)
        return placed.withColumn("tile", F.concat_ws("/", *group, "row_blocks", "anchor_blocks")).select(
            "tile", "id", "label", "vector", "lows", "highs")

    nothing = F.lit(None).cast("array<double>")
    tiles = dealt(rows.withColumns({"lows": nothing, "highs": nothing}), "row_blocks", "anchor_blocks").union(
        dealt(anchors, "anchor_blocks", "row_blocks"))
    found = clustered(tiles, "tile").mapInPandas(
        searched(size, same_label), "anchor_id long, high double, id long, score double")
    order = Window.partitionBy("anchor_id", "high").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= size)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                   least_percent: int = 80, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label") -> DataFrame:
    """Per anchor, positive and rank a negative: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and scores.

    A score is the inner product with the anchor, in double precision, so it is
    exact for vectors of whole numbers below 2**53.  The positives of an anchor
    are the ``positives`` best other vectors of its label; the negatives of a
    positive are the ``negatives`` best vectors of other labels that score at
    most as high as it and at least ``least_percent`` of that.  Ties go to the
    smaller id.  Where there are fewer, all are returned.

    Rows with a null id or label, a null or empty vector, or a null or
    non-finite component take no part.  Only vectors of equal length are
    compared.  Rows that share an id never serve each other as positive or
    negative.  Other columns are ignored.
    """
    value = F.col(vector_col).cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = stored(vectors.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & (F.size(value) > 0) & finite)
                  .select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"),
                          value.alias("vector"), F.size(value).alias("dims"), is_anchor.alias("asks")), "vectors")
    anchors, rows = rows.filter("asks").drop("asks"), rows.drop("asks")
    bound = lambda x: F.array(F.lit(x))
    best = best_rows(rows, anchors.withColumns({"lows": bound(float("-inf")), "highs": bound(float("inf"))}),
                     ["dims", "label"], positives, True)
    best = stored(best.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")),
                  "positives")
    # The lower bound stays a little below the exact one, which is checked on whole products at the end.
    low = lambda x: x * least_percent / 100 - F.abs(x) * 1e-12
    windows = best.groupBy("anchor_id").agg(F.array_sort(F.collect_set("positive_score")).alias("highs")).withColumn(
        "lows", F.transform("highs", low))
    found = best_rows(rows, anchors.join(windows, anchors["id"] == windows["anchor_id"]).drop("anchor_id"),
                      ["dims"], negatives, False)
    return (
        best.join(found.withColumnRenamed("high", "positive_score"), ["anchor_id", "positive_score"])
        .filter(F.col("score") * 100 >= F.col("positive_score") * least_percent)
        .select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"),
                "positive_score", F.col("score").alias("negative_score"))
    )
