"""Prefix tree of conversations: what they share from their beginnings, and what caching it would save.

Equal conversations are combined first.  The rest lie in containers of
suffixes, each under a head of the tree; the first container is the root's.  A
container of too many conversations bursts: its head becomes a node, and its
suffixes move into one container for each next turn.  Those that stay small
are sorted and swept into nodes, each by one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.grouping import clustered, small_side, stored, whole_groups

CONTAINER = 20_000  # different conversations that one container may hold

NODE_FIELDS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved", "ends_key")
NODE_SCHEMA = ("head string, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
               "n_leaves long, saved long, ends_key string")
ROOT = "root"


def turn_sequences(conversations: DataFrame) -> DataFrame:
    """Per conversation its turns as keys and UTF-8 sizes, and ``ends_key``, equal for equal conversations."""
    text = lambda turn, name: F.coalesce(turn[name].cast("string"), F.lit(""))
    key = lambda t: F.md5(F.concat_ws(":", F.length(text(t, "role")), text(t, "role"), text(t, "text")))
    turns = F.coalesce("turns", F.array())
    return conversations.select(
        "conv_id", F.transform(turns, key).alias("path"),
        F.transform(turns, lambda t: F.octet_length(text(t, "text")).cast("long")).alias("sizes"),
    ).withColumn("ends_key", F.md5(F.concat_ws(",", "path")))


def burst(sequences: DataFrame, limit: int) -> tuple[DataFrame, DataFrame]:
    """Deal distinct sequences to containers of at most ``limit``; returns their rows and the heads that burst.

    Both have ``head`` (the key of the turns above), ``above`` (keys of all
    heads over it) and ``depth``.
    """
    waiting = sequences.select("*", F.lit(ROOT).alias("head"), F.array().cast("array<string>").alias("above"))
    settled, heads, depth = [], [], 0
    while True:
        counts = waiting.groupBy("head").agg(F.count("*").alias("held")).filter(F.col("held") > limit)
        full = small_side(counts.select("head"), "full-containers")
        if full.isEmpty():
            settled.append(waiting.withColumn("depth", F.lit(depth)))
            break
        settled.append(waiting.join(full, "head", "left_anti").withColumn("depth", F.lit(depth)))
        divided = waiting.join(full, "head", "left_semi")
        heads.append(divided.groupBy("head").agg(
            F.first("above").alias("above"), F.lit(depth).alias("depth"), F.min("conv_id").alias("conv_id"),
            F.sum("copies").alias("n_convs"), F.max(F.get("sizes", F.lit(depth - 1))).alias("size"),
            F.max(F.when(F.size("path") == depth, F.col("ends_key"))).alias("ends_key")))
        waiting = stored(divided.filter(F.size("path") > depth).withColumns({
            "above": F.concat("above", F.array("head")),
            "head": F.md5(F.concat("head", F.get("path", F.lit(depth))))}), "burst-containers")
        depth += 1
    return reduce(DataFrame.union, settled), (reduce(DataFrame.union, heads) if heads else None)


def sweep(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Nodes of one container from its sorted sequences (path, sizes, conv_id, copies, ends_key, depth of its head)."""
    nodes, open_nodes, before = [], [], None
    for path, sizes, conv, copies, ends_key, top in rows:
        same = top
        if before is not None:
            while same < min(len(path), len(before)) and path[same] == before[same]:
                same += 1
            del open_nodes[same - top + 1:]
        for depth in range(top + len(open_nodes), len(path) + 1):
            nodes.append([conv, depth, open_nodes[-1] if open_nodes else -1, 0, 0, 0, 0, None,
                          sizes[depth - 1] if depth else 0])
            open_nodes.append(len(nodes) - 1)
        for at in open_nodes:
            nodes[at][0] = min(nodes[at][0], conv)
            nodes[at][3] += copies
        nodes[open_nodes[-1]][7] = ends_key
        before = path
    for node in reversed(nodes):  # every node comes after its parent
        node[5] = node[5] or 1
        node[6] += (node[3] - 1) * node[8]
        if node[2] >= 0:
            parent = nodes[node[2]]
            parent[4] += 1
            parent[5] += node[5]
            parent[6] += node[6]
    for node in nodes:
        yield *node[:2], nodes[node[2]][0] if node[2] >= 0 else None, *node[3:8]


def swept(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in whole_groups(frames, "head"):
        found = []
        for head, container in frame.groupby("head", sort=False):
            rows = zip(*(container[c] for c in ("path", "sizes", "conv_id", "copies", "ends_key", "depth")))
            in_order = sorted(rows, key=lambda row: tuple(row[0]))
            found += [(head, *node) for node in sweep((list(path), *rest) for path, *rest in in_order)]
        yield pd.DataFrame(found, columns=["head", *NODE_FIELDS]).astype({"parent_conv_id": "Int64"})


def head_nodes(heads: DataFrame, tops: DataFrame) -> DataFrame:
    """Nodes for the heads that burst, from the top nodes of the containers below them."""
    own = (F.col("n_convs") - 1) * F.coalesce("size", F.lit(0))
    parts = tops.select("above", F.col("n_leaves").alias("leaves"), F.col("saved").alias("bytes")).union(
        heads.select("above", F.lit(0), own))
    parent = F.element_at("above", -1)
    children = (tops.select("above").union(heads.select("above")).filter(F.size("above") > 0)
                .groupBy(parent.alias("head")).agg(F.count("*").alias("n_children")))
    below = parts.select(F.explode("above").alias("head"), "leaves", "bytes").groupBy("head").agg(
        F.sum("leaves").alias("n_leaves"), F.sum("bytes").alias("bytes"))
    return heads.join(children, "head").join(below, "head").select(
        "head", "above", "conv_id", F.col("depth").cast("long").alias("depth"), "n_convs", "n_children", "n_leaves",
        (F.col("bytes") + own).alias("saved"), "ends_key")


def prefix_tree(conversations: DataFrame, container: int = CONTAINER) -> tuple[DataFrame, DataFrame]:
    """Nodes of the prefix tree of conversations, and where every conversation ends in it.

    conversations: ``conv_id`` (long, not null) and ``turns``, an array of
    structs with ``role`` and ``text``.  A node is a sequence of first turns,
    the root that of none.  Null roles and texts count as empty, null turns as
    none; conversations may repeat.  Other columns are ignored.

    The first table has per node ``conv_id`` (the smallest conversation that
    begins with it, so that ``conv_id`` and ``depth`` name the node and tell
    its text), ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``,
    ``n_leaves`` below it, ``saved`` (bytes of text below and at the node that
    need no second reading if shared turns are cached) and ``ends_key``, null
    where no conversation ends.  The second has ``conv_id`` and ``ends_key``.
    Without conversations there are no nodes.
    """
    ends = stored(turn_sequences(conversations.filter("conv_id IS NOT NULL")), "turn-sequences")
    distinct = ends.groupBy("ends_key").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"), F.first("path").alias("path"),
        F.first("sizes").alias("sizes"))
    settled, heads = burst(stored(distinct, "distinct-sequences"), container)
    settled = stored(settled, "containers")
    nodes = clustered(settled.drop("above"), "head").mapInPandas(swept, NODE_SCHEMA)
    ends = ends.select("conv_id", "ends_key")
    if heads is None:
        return nodes.drop("head"), ends
    nodes, heads = stored(nodes, "container-nodes"), stored(heads, "burst-heads")
    places = settled.select("head", "above", "depth").distinct()
    tops = nodes.join(places, ["head", "depth"])
    upper = head_nodes(heads, tops)
    above = tops.select(upper.columns).union(upper)
    parents = heads.select(F.col("head").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    linked = above.withColumn("parent", F.try_element_at("above", F.lit(-1))).join(parents, "parent", "left")
    inner = nodes.filter("parent_conv_id IS NOT NULL")
    return inner.select(*NODE_FIELDS).union(linked.select(*NODE_FIELDS)), ends
