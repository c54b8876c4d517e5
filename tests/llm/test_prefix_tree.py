"""The prefix tree of conversations against a plain loop over all their beginnings."""

import random

import pytest

from tidewater.llm import prefix_tree


def made_conversations():
    """Invented chat turns: shared openings, repeated conversations, ends inside others, empty and null parts."""
    rng = random.Random(8)
    turns = [("user", "hello"), ("assistant", "hi"), ("user", "héllo"), (None, "hi"), ("user", None), ("", ""), None]
    rows = [(i, [rng.choice(turns) for _ in range(rng.randrange(5))]) for i in range(400)]
    opening = [("system", "be brief")] * 9
    rows += [(i, opening + [("user", f"question {i % 40}")] * rng.randrange(3)) for i in range(400, 700)]
    rng.shuffle(rows)
    return rows + [(-3, None), (700, []), (701, opening), (701, opening), (None, opening)]


def expected_nodes(rows):
    members, children, ends = {}, {}, {}
    for conv, turns in rows:
        path = tuple(("", "") if t is None else (t[0] or "", t[1] or "") for t in turns or [])
        if conv is not None:
            ends.setdefault(path, []).append(conv)
            for depth in range(len(path) + 1):
                members.setdefault(path[:depth], []).append(conv)
    for path in members:
        if path:
            children.setdefault(path[:-1], []).append(path)

    def below(path):
        leaves, saved = 0, (len(members[path]) - 1) * len(path[-1][1].encode()) if path else 0
        for child in children.get(path, []):
            more = below(child)
            leaves, saved = leaves + more[0], saved + more[1]
        return leaves or 1, saved

    return sorted((min(m), len(p), min(members[p[:-1]]) if p else None, len(m), len(children.get(p, [])), *below(p),
                   tuple(sorted(ends.get(p, [])))) for p, m in members.items())


@pytest.mark.parametrize("container", [20_000, 25, 1])
def test_nodes_equal_plain_loop(spark, container):
    rows = made_conversations()
    table = spark.createDataFrame([(i, t, "odd") for i, t in rows],
                                  "conv_id long, turns array<struct<role:string,text:string>>, head string")
    nodes, ends = prefix_tree.prefix_tree(table, container)
    members = {}
    for r in ends.collect():
        members.setdefault(r.ends_key, []).append(r.conv_id)
    found = [(*tuple(r)[:-1], tuple(sorted(members.get(r.ends_key, [])))) for r in nodes.collect()]
    assert sorted(found) == expected_nodes(rows)


def test_no_conversations(spark):
    table = spark.createDataFrame([], "conv_id long, turns array<struct<role:string,text:string>>")
    nodes, ends = prefix_tree.prefix_tree(table)
    assert nodes.count() == ends.count() == 0
