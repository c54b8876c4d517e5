"""Comparisons inside groups of any size: tiles, complete groups from sorted batches, connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import checkpoint_root, shared_dir

# Text that a Python worker holds at a time.
BATCH_BYTES = 4_000_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back: lineage ends there, whichever executors are lost."""
    path = shared_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_batches(df: DataFrame) -> DataFrame:
    """The same rows; from now on Spark hands rows to Python in batches of some megabytes, however long texts are."""
    conf = df.sparkSession.conf
    conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return df


def gathered(frames: Iterator[pd.DataFrame], rows: int) -> Iterator[pd.DataFrame]:
    """The batches of a partition joined to frames of about ``rows`` rows, none of them empty."""
    waiting, length = [], 0
    for frame in frames:
        waiting.append(frame)
        length += len(frame)
        if length >= rows:
            yield pd.concat(waiting, ignore_index=True)
            waiting, length = [], 0
    if length:
        yield pd.concat(waiting, ignore_index=True)


def small_side(df: DataFrame, name: str, rows: int = 1_000_000) -> DataFrame:
    """The stored table, marked for broadcast only if it was counted to have at most ``rows`` (narrow) rows."""
    table = stored(df, name)
    return F.broadcast(table) if table.limit(rows + 1).count() <= rows else table


def beside_hot_keys(df: DataFrame) -> DataFrame:
    """The same grouped table, for a join with rows of which one key may have very many.

    Joined directly, the table would keep the partitions of its grouping, and
    adaptive execution can only divide a hot key if both sides are shuffled
    for the join.
    """
    return df.hint("rebalance")


def in_tiles(members: DataFrame, group: str, member: str, size: int) -> DataFrame:
    """Cut every group into blocks of about ``size`` members and send each member to all pairs with its block.

    Adds ``tile`` (a key shared by all rows to compare) and ``side``: in a tile
    of two blocks only members of different sides need comparing.  A group that
    fits one block has one tile, so a hot group spreads over many tasks while
    small ones move once.
    """
    counts = members.groupBy(F.col(group).alias("_group")).agg(F.count("*").alias("_n")).filter("_n > 1")
    blocks = F.ceil(F.col("_n") / size).cast("int")
    own = F.pmod(F.xxhash64(F.col(member), F.lit(17)), F.col("_blocks")).cast("int")
    return (
        members.join(counts, members[group].eqNullSafe(counts["_group"])).withColumn("_blocks", blocks)
        .withColumn("_own", own)
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
        .withColumn("tile", F.xxhash64(F.col(group), F.least("_own", "_other"), F.greatest("_own", "_other")))
        .withColumn("side", F.when(F.col("_own") == F.col("_other"), 0).when(F.col("_own") < F.col("_other"), 1)
                    .otherwise(2))
        .drop("_group", "_n", "_blocks", "_own", "_other")
    )


def clustered(df: DataFrame, key: str) -> DataFrame:
    """Rows of equal ``key`` side by side in one partition."""
    return df.repartition(F.col(key)).sortWithinPartitions(key)


def whole_groups(frames: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Cut the batches of a clustered partition so that no group is divided between two frames."""
    rest = None
    for frame in frames:
        if rest is not None:
            frame = pd.concat([rest, frame], ignore_index=True)
        keys = frame[key].to_numpy()
        if not len(keys):
            continue
        cut = int(np.argmax(keys == keys[-1]))
        if cut:
            yield frame.iloc[:cut]
        rest = frame.iloc[cut:]
    if rest is not None and len(rest):
        yield rest


def roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For ``n`` points and links between ``a[i]`` and ``b[i]``: the smallest point each is connected with."""
    root = np.arange(n)
    while len(a):
        low, before = np.minimum(root[a], root[b]), root.copy()
        np.minimum.at(root, before[a], low)
        np.minimum.at(root, before[b], low)
        while (root != (up := root[root])).any():
            root = up
        if (root == before).all():
            break
    return root


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the links ``a``-``b``: root is the smallest node connected with it.

    Alternates two star contractions, each a grouped minimum and a join, until
    the links no longer change; the number of passes grows with the logarithm
    of the longest path.  Every pass is checkpointed.
    """
    checkpoint_root(edges.sparkSession)

    def stars(links: DataFrame, both_ways: bool) -> DataFrame:
        # links: a > b.  The first kind relinks larger neighbours to the smallest one, the second smaller ones.
        around = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if both_ways else links
        lowest = around.groupBy("a").agg(F.min("b").alias("low"))
        moved = around.join(beside_hot_keys(lowest), "a").select("a", "b", F.least("low", "a").alias("low"))
        if both_ways:
            return moved.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        kept = moved.select("a", F.col("low").alias("b"))
        return kept.union(moved.filter("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))).distinct()

    links = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, seen = links.checkpoint(), None
    while True:
        mark = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_000_007)).first()
        if mark == seen or not mark[0]:
            break
        links, seen = stars(stars(links, True), False).checkpoint(), mark
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def linked_classes(rows: DataFrame, links: DataFrame) -> DataFrame:
    """What links between distinct values mean for the rows that hold them.

    rows: ``id`` and ``set_key``, equal for rows of equal value and null for
    those that link with nothing.  links: per ``set_key`` the rows linked with
    it (``links``, in parts to be added up) and another key connected with it
    (``other``).  Returns per row ``class_id`` (smallest id reachable),
    ``n_links`` (other rows linked directly, copies included) and ``copy_of``
    (smallest id of equal value).
    """
    values = rows.filter("set_key IS NOT NULL").groupBy("set_key").agg(
        F.min("id").alias("copy_of"), F.count("*").alias("copies"))
    classes = components(links.select(F.col("set_key").alias("a"), F.col("other").alias("b")))
    counted = (
        values.join(links.groupBy("set_key").agg(F.sum("links").alias("links")), "set_key", "left")
        .join(classes.withColumnRenamed("node", "set_key"), "set_key", "left")
        .withColumn("root", F.coalesce("root", "set_key"))
    )
    smallest = counted.groupBy("root").agg(F.min("copy_of").alias("class_id"))
    known = counted.join(beside_hot_keys(smallest), "root").select(
        "set_key", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "copy_of")
    return rows.join(known, "set_key", "left").select(
        "id", F.coalesce("class_id", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("copy_of", "id").alias("copy_of"))
