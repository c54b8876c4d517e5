"""The top-2 changelog equals a row-by-row simulation, and folding it gives the top 2."""

import os
from collections import Counter

from tests.conftest import data_root
from tidewater.operators.ranking import top2_changelog
from tidewater.operators.readings import valid_readings
from tidewater.sources.tables import read_table


def _simulate(rows):
    """Row-by-row model: process readings one by one, keeping a sorted top two per id."""
    top, log = {}, []
    for seq, key, count, time in sorted(rows):
        cur = top.get(key, [])
        new = sorted(cur + [(count, -seq, time)], reverse=True)[:2]
        for r in (1, 2):
            old_h = cur[r - 1] if len(cur) >= r else None
            new_h = new[r - 1] if len(new) >= r else None
            if old_h != new_h:
                if old_h is not None:
                    log.append((seq, False, r, key, -old_h[1], old_h[0], old_h[2]))
                log.append((seq, True, r, key, -new_h[1], new_h[0], new_h[2]))
        top[key] = new
    return log, top


def test_top2_changelog_matches_simulation(spark):
    spark.conf.set("tidewater.scan.rowsPerBucket", "50")
    try:
        base = os.path.join(data_root(), "sf0.001")
        v = valid_readings(read_table(spark, base, "readings")).select("seq", "id", "count", "time")
        rows = {(r["seq"], r["id"], r["count"], r["time"]) for r in v.collect()}
        expected, final = _simulate(rows)
        got = [tuple(r) for r in top2_changelog(v).collect()]
    finally:
        spark.conf.unset("tidewater.scan.rowsPerBucket")
    assert Counter(got) == Counter(expected)
    folded = Counter()
    for seq, is_add, r, key, s, c, t in got:
        folded[(r, key, s)] += 1 if is_add else -1
    live = {k for k, v in folded.items() if v}
    assert all(v in (0, 1) for v in folded.values())
    assert live == {(i + 1, key, -h[1]) for key, hs in final.items() for i, h in enumerate(hs)}
