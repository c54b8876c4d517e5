"""Similarity join of texts on the Jaccard similarity of their five-word sequences.

Chosen-path join: every set of sequences gets a fixed number of min-hash
tokens; in each of several runs the sets are split on tokens that the run
samples, and a bucket that is still large is split again on further tokens.
Sets in one small bucket are all compared by their tokens.  The number of runs
follows from the target recall.  Pairs that may be similar connect sets into
candidate groups, and inside these every pair is decided on the full sets, so
no pair of the result is an estimate and no link inside a group is missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.grouping import (
    beside_hot_keys, clustered, components, in_tiles, linked_classes, roots, stored, text_batches, whole_groups,
)
from tidewater.llm.words import mixed, shingle_sets
from tidewater.sources.tables import read_table

TOKENS = 64          # min-hash tokens per set
BUCKET = 256         # sets that are compared with each other in one go
DEPTH = 3            # splits of a bucket that stays large


def min_tokens(sets: list[np.ndarray]) -> np.ndarray:
    """One row of TOKENS min-hash tokens for every (non-empty) set; two sets share a token as often as they overlap."""
    values = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    keys = mixed(np.arange(1, TOKENS + 1, dtype="u8"))
    out = np.empty((len(sets), TOKENS), "<u4")
    for i, key in enumerate(keys):
        out[:, i] = np.minimum.reduceat((values ^ key) * (key | np.uint64(1)), starts) >> np.uint64(16)
    return out


def fingerprint_texts(docs: DataFrame, id_col: str, text_col: str, words: int) -> DataFrame:
    """Per row: id, ``set_key`` (equal for equal sets, null without words), min-hash tokens, and the set itself.

    The stored set holds 32 bits of every sequence's hash.
    """

    @F.pandas_udf("set_key long, tokens binary, members binary")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for at in range(0, len(texts), 500):
                sets = shingle_sets([t or "" for t in texts.iloc[at:at + 500]], words)
                full = [s for s in sets if len(s)]
                tokens = iter(min_tokens(full) if full else ())
                for s in sets:
                    if not len(s):
                        rows.append((None, None, None))
                        continue
                    key = mixed(np.array([s.sum() ^ np.bitwise_xor.reduce(mixed(s))], "u8")).view("i8")[0]
                    rows.append((int(key), next(tokens).tobytes(),
                                 np.unique((s >> np.uint64(32)).astype("<u4")).tobytes()))
            found = pd.DataFrame(rows, columns=["set_key", "tokens", "members"], dtype="object")
            yield found.astype({"set_key": "Int64"})

    return text_batches(docs).select(F.col(id_col).alias("id"), fingerprints(F.col(text_col)).alias("print")).select(
        "id", "print.*")


def split_paths(nodes: DataFrame, branches: float) -> DataFrame:
    """Extend every path by the tokens that its node samples: one, and a second for a share of the nodes.

    What a node samples depends on the path alone, so all sets on it agree.
    """

    def split(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if not len(frame):
                continue
            tokens = np.frombuffer(b"".join(frame["tokens"]), "<u4").reshape(len(frame), TOKENS)
            path, keys = frame["path"].to_numpy().view("u8"), frame["set_key"].to_numpy()
            for branch, share in ((1, 1.0), (2, branches - 1)):
                draw = mixed(path + np.uint64(branch))
                taken = np.flatnonzero((draw >> np.uint64(11)) < np.uint64(int(share * (1 << 53))) if branch > 1
                                       else np.ones(len(frame), bool))
                which = (draw[taken] % np.uint64(TOKENS)).astype("i8")
                step = tokens[taken, which].astype("u8") + (which.astype("u8") << np.uint64(32))
                yield pd.DataFrame({"path": mixed(draw[taken] ^ mixed(step)).view("i8"), "set_key": keys[taken]})

    return nodes.select("path", "set_key", "tokens").mapInPandas(split, "path long, set_key long")


def candidate_links(sets: DataFrame, threshold: float, recall: float) -> DataFrame:
    """Links (a, b) that connect all sets found to be possibly similar.

    A pair at the threshold stays together in one run with probability
    ``threshold ** DEPTH`` at least, which gives the number of runs.
    """
    runs = math.ceil(math.log(1 - recall) / math.log(1 - threshold ** DEPTH))
    # Five standard errors below the threshold: an estimate from the tokens hardly ever falls lower.
    least = int(TOKENS * threshold - 5 * math.sqrt(TOKENS * threshold * (1 - threshold)))
    nodes = sets.select("set_key", "tokens", F.explode(F.sequence(F.lit(1), F.lit(runs))).alias("run")).withColumn(
        "path", F.xxhash64("run"))
    leaves = None
    for depth in range(1, DEPTH + 1):
        paths = stored(split_paths(nodes, 1 / threshold), "join-paths")
        counts = paths.groupBy("path").agg(F.count("*").alias("n")).filter("n > 1")
        shared = stored(paths.join(beside_hot_keys(counts), "path"), "join-buckets")
        done = shared if depth == DEPTH else shared.filter(F.col("n") <= BUCKET)
        done = done.select("path", "set_key")
        leaves = done if leaves is None else leaves.union(done)
        large = shared.filter(F.col("n") > BUCKET).select("path", "set_key")
        if depth == DEPTH or large.isEmpty():
            break
        nodes = large.join(sets.select("set_key", "tokens"), "set_key")

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, "tile"):
            tile, side, keys = (frame[c].to_numpy() for c in ("tile", "side", "set_key"))
            tokens = np.frombuffer(b"".join(frame["tokens"]), "<u4").reshape(len(frame), TOKENS)
            a, b = [], []
            for gap in range(1, len(frame)):
                near = tile[:-gap] == tile[gap:]
                if not near.any():
                    break
                i = np.flatnonzero(near & ((side[:-gap] == 0) | (side[:-gap] != side[gap:])))
                i = i[(tokens[i] == tokens[i + gap]).sum(axis=1) >= least]
                a.append(i)
                b.append(i + gap)
            if a:
                root = roots(len(frame), np.concatenate(a), np.concatenate(b))
                linked = np.flatnonzero(root != np.arange(len(frame)))
                yield pd.DataFrame({"a": keys[linked], "b": keys[root[linked]]})

    tiles = in_tiles(leaves, "path", "set_key", BUCKET).select("tile", "side", "set_key")
    return clustered(tiles.join(sets.select("set_key", "tokens"), "set_key"), "tile").mapInPandas(
        compare, "a long, b long").distinct()


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """The number of common members for every pair of sets."""
    values, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    often = np.bincount(column) > 1  # a member of one set alone adds to no pair
    number = np.cumsum(often) - 1
    row, column = row[often[column]], number[column[often[column]]]
    order = np.argsort(column, kind="stable")
    row, column, total = row[order], column[order], np.zeros((len(sets), len(sets)), "f4")
    for low in range(0, int(often.sum()), 4096):
        i, j = np.searchsorted(column, [low, low + 4096])
        marks = np.zeros((len(sets), 4096), "f4")
        marks[row[i:j], column[i:j] - low] = 1
        total += marks @ marks.T
    return total


def decided_links(tiles: DataFrame, threshold: float) -> DataFrame:
    """Per set and tile: ``links`` (rows whose text has a similar other set) and a set it is connected with."""

    def decide(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, "tile"):
            for _, group in frame.groupby("tile", sort=False):
                sets = [np.frombuffer(m, "<u4") for m in group["members"]]
                side, copies, keys = (group[c].to_numpy() for c in ("side", "copies", "set_key"))
                sizes = np.array(list(map(len, sets)), "f8")
                common = overlaps(sets).astype("f8")
                similar = common / (sizes[:, None] + sizes[None, :] - common) >= threshold
                similar &= (side[:, None] != side[None, :]) | (side[0] == 0)
                np.fill_diagonal(similar, False)
                a, b = np.nonzero(similar)
                if len(a):
                    root, linked = roots(len(sets), a, b), np.unique(a)
                    yield pd.DataFrame({"set_key": keys[linked], "links": (similar @ copies)[linked].astype("i8"),
                                        "other": keys[root[linked]]})

    return clustered(tiles, "tile").mapInPandas(decide, "set_key long, links long, other long")


def similar_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8,
                  words: int = 5, recall: float = 0.99) -> DataFrame:
    """One row per row of ``docs``: id, ``class_id``, ``n_links`` and ``copy_of``.

    Two rows are linked when the sets of their ``words``-word sequences (lower
    case, punctuation ignored) have a Jaccard similarity of ``threshold`` or
    more.  ``n_links`` counts the other rows linked directly, ``class_id`` is
    the smallest id reachable by links, ``copy_of`` the smallest id with an equal
    set.  Equal sets are compared once and never expanded into pairs.  A text
    that is null or has no word links with nothing and is a class of its own.
    Repeated rows count as copies of each other.  Ids may be of any type that
    can be ordered, structs included.
    """
    prints = stored(fingerprint_texts(docs, id_col, text_col, words), "join-sets")
    rows = prints.select("id", "set_key")
    copies = rows.groupBy("set_key").agg(F.count("*").alias("copies"))
    distinct = stored(prints.filter("set_key IS NOT NULL").select("set_key", "tokens").distinct(), "join-distinct")
    groups = components(candidate_links(distinct, threshold, recall))
    tiles = in_tiles(groups.withColumnRenamed("node", "set_key"), "root", "set_key", BUCKET)
    wanted = groups.select(F.col("node").alias("set_key"))
    contents = prints.select("set_key", "members").join(wanted, "set_key", "left_semi").distinct()
    tiles = tiles.select("tile", "side", "set_key").join(copies, "set_key").join(
        contents, "set_key")
    links = stored(decided_links(tiles, threshold), "join-links")
    return linked_classes(rows, links).select(
        F.col("id").alias(id_col), "class_id", "n_links", "copy_of")


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its class of near copies and the number of documents linked to it."""
    return similar_texts(read_table(spark, base_dir, "documents"))
