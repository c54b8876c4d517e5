"""Near-duplicate embeddings by exact cosine similarity, found through 8-bit products.

Within a label all vectors are compared in tiles.  A tile first multiplies
unit vectors rounded to 8-bit steps.  How far such a product can lie from the
true cosine is bounded by the rounding errors of the two vectors, so only
pairs whose bound reaches the threshold are computed again, in double
precision; no pair at or above the threshold can be missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.grouping import clustered, in_tiles, linked_classes, roots, stored, whole_groups
from tidewater.sources.tables import read_table

BLOCK = 2048       # vectors on one side of a tile
STRIP = 256        # rows of a tile that are multiplied at a time
RECHECKED = 50_000  # pairs that are computed again at a time


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit steps, the step size, and the length of the rounding error for every unit vector."""
    step = np.abs(unit).max(axis=1, keepdims=True) / 127
    steps = np.rint(unit / step).astype("i1")
    return steps, step[:, 0], np.linalg.norm(unit - steps * step, axis=1)


def similar_pairs(vectors: np.ndarray, side: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs i < j with cosine >= threshold; where sides differ from 0, only pairs of different sides."""
    length = np.sqrt((vectors * vectors).sum(axis=1))
    steps, step, error = quantise(vectors / length[:, None])
    # Sums of products stay whole numbers below 2**24, exact in single precision, up to 1,040 dimensions.
    steps = steps.astype("f4" if vectors.shape[1] <= 1040 else "f8")
    found = [np.empty((2, 0), "i8")]
    for at in range(0, len(vectors), STRIP):
        rows = slice(at, at + STRIP)
        product = (steps[rows] @ steps[at:].T) * (step[rows, None] * step[None, at:])
        slack = error[rows, None] + (1 + error[rows, None]) * error[None, at:] + 1e-6
        i, j = np.nonzero(product + slack >= threshold)
        keep = (j > i) & ((side[at + i] == 0) | (side[at + i] != side[at + j]))
        i, j = i[keep] + at, j[keep] + at
        for k in range(0, len(i), RECHECKED):
            a, b = i[k:k + RECHECKED], j[k:k + RECHECKED]
            cosine = (vectors[a] * vectors[b]).sum(axis=1) / (length[a] * length[b])
            found.append(np.stack([a, b])[:, cosine >= threshold])
    return tuple(np.concatenate(found, axis=1))


def similar_vectors(vectors: DataFrame, threshold: float = 0.98, id_col: str = "vec_id",
                    vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """One row per vector: id, ``n_links``, ``component_id`` and ``kept``.

    Vectors are linked when their labels are equal and not null and their
    cosine, in double precision, is at least ``threshold``.  A vector that is
    null, empty or zero, or has a null or non-finite component, links with
    nothing; neither do vectors of different lengths.  Equal vectors are
    compared once and counted as often as they occur.
    """
    value = F.col(vector_col).cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col(label_col).isNotNull() & finite & F.exists(value, lambda x: x != 0)
    rows = vectors.select(
        F.col(id_col).alias("id"), value.alias("vector"),
        F.when(usable, F.xxhash64(F.col(label_col), F.size(value))).alias("part"),
        F.when(usable, F.xxhash64(F.col(label_col), value)).alias("set_key"))
    held = rows.filter("set_key IS NOT NULL")
    copies = held.groupBy("set_key").agg(F.count("*").alias("copies"))
    distinct = held.select("part", "set_key", "vector").distinct().join(copies, "set_key")

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, "tile"):
            for _, tile in frame.groupby("tile", sort=False):
                matrix = np.stack(tile["vector"].to_list())
                # Scaled by a power of two, so that no square over- or underflows.
                matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
                a, b = similar_pairs(matrix, tile["side"].to_numpy(), threshold)
                if len(a):
                    keys, weight = tile["set_key"].to_numpy(), tile["copies"].to_numpy()
                    links = np.bincount(a, weight[b], len(tile)) + np.bincount(b, weight[a], len(tile))
                    linked = np.flatnonzero(links)
                    yield pd.DataFrame({"set_key": keys[linked], "links": links[linked].astype("i8"),
                                        "other": keys[roots(len(tile), a, b)[linked]]})

    tiles = in_tiles(distinct, "part", "set_key", BLOCK).select("tile", "side", "set_key", "copies", "vector")
    links = stored(clustered(tiles, "tile").mapInPandas(compare, "set_key long, links long, other long"),
                   "vector-links")
    return linked_classes(rows.select("id", "set_key"), links).select(
        F.col("id").alias(id_col), "n_links", F.col("class_id").alias("component_id"),
        F.col("id").eqNullSafe(F.col("class_id")).alias("kept"))


def similar_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding with its links to others of the same label at cosine 0.98 or more."""
    return similar_vectors(read_table(spark, base_dir, "embeddings"))
