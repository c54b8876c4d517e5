"""Stream-formed sessions and silence alerts equal reading-by-reading simulations of a stream processor."""

import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tidewater.operators.readings import valid_readings
from tidewater.operators.stream_sessions import stream_session_stats
from tidewater.sources.tables import read_table
from tidewater.streaming.sessions import sessions_to_end


def _simulate(rows, gap):
    """Row-by-row model of a stream processor: readings in arrival order; W = largest earlier event time
    of any key; sessions as [start, last, cnt, total]."""
    w, open_, out = None, defaultdict(list), []
    for seq, key, count, t in sorted(rows):
        if w is not None and t + gap <= w:
            w = max(w, t)
            continue
        keep = []
        for s in open_[key]:
            if w is not None and s[1] + gap <= w:
                out.append((key, s[0], s[1] + gap, s[2], s[3]))
            else:
                keep.append(s)
        merged, rest = [t, t, 1, count], []
        for s in keep:
            if s[0] <= t + gap and t <= s[1] + gap:
                merged = [min(merged[0], s[0]), max(merged[1], s[1]), merged[2] + s[2], merged[3] + s[3]]
            else:
                rest.append(s)
        open_[key] = rest + [merged]
        w = t if w is None else max(w, t)
    for key, ss in open_.items():
        out.extend((key, s[0], s[1] + gap, s[2], s[3]) for s in ss)
    return sorted(out)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("rpb", [None, "53"])
def test_stream_sessions_match_simulation(spark, folder, rpb):
    base = os.path.join(data_root(), folder)
    if not os.path.isdir(base):
        base = os.path.join(os.path.dirname(data_root().rstrip("/")), folder)
    if rpb:
        spark.conf.set("tidewater.scan.rowsPerBucket", rpb)
    try:
        v = valid_readings(read_table(spark, base, "readings"))
        got = sorted((r["id"], int(r["session_start"].timestamp()), int(r["session_end"].timestamp()),
                      r["cnt"], r["total"]) for r in stream_session_stats(v, 10).collect())
    finally:
        spark.conf.unset("tidewater.scan.rowsPerBucket")
    rows = {(r["seq"], r["id"], r["count"], int(r["rt"].timestamp())) for r in v.collect()}
    assert got == _simulate(rows, 10)


def _readings(n=360):
    """Made-up readings of a few ids, most in time order, some far behind and one centuries ahead near the end."""
    draw, clock, rows = random.Random(5), 1_000, []
    for seq in range(n):
        clock += draw.choice([0, 0, 1, 1, 2, 9])
        rows.append((seq, draw.choice("aaab") if seq % 7 else "c", seq, clock - draw.choice([0, 0, 0, 3, 11, 40])))
    rows[n - 20] = (n - 20, "b", 1, 250_000_000_000)
    return rows


def _in_three_runs(spark, tmp_path, rows, run):
    """Add a third of the rows to a folder, run the stream to its end, and again; what the last run returns."""
    source, out, third = str(tmp_path / "in"), str(tmp_path / "out"), len(rows) // 3
    for part in range(3):
        new = spark.createDataFrame(rows[part * third:(part + 1) * third], "seq long, id string, count long, t long")
        new = new.select("seq", "id", "count", F.timestamp_seconds("t").alias("rt"))
        # The last row of every part comes twice.
        new.union(new.where(F.col("seq") == (part + 1) * third - 1)).coalesce(1).write.mode("append").parquet(source)
        found = run(spark.readStream.schema(new.schema).parquet(source), out)
    return found


@pytest.mark.parametrize("rpb", ["1000", "17"])
def test_restarted_sessions_match_simulation(spark, tmp_path, rpb):
    rows = _readings()
    spark.conf.set("tidewater.scan.rowsPerBucket", rpb)
    try:
        found = _in_three_runs(spark, tmp_path, rows, lambda stream, out: sessions_to_end(stream, 10, out))
        got = sorted(map(tuple, found.select(
            "id", F.unix_seconds("session_start"), F.unix_seconds("session_end"), "cnt", "total").collect()))
    finally:
        spark.conf.unset("tidewater.scan.rowsPerBucket")
    assert got == _simulate([(seq, key, count, t) for seq, key, count, t in rows], 10)


def _simulate_alerts(rows, wait):
    top, timers, watermark, out = {}, {}, None, []
    for seq, key, _, t in sorted(rows):
        if key not in top or t > top[key]:
            top[key] = t
            timers[key] = (seq, t)
        watermark = t if watermark is None else max(watermark, t)
        for k in [k for k, (_, since) in timers.items() if since + wait <= watermark]:
            out.append((timers[k][0], k, timers.pop(k)[1], seq))
    return sorted(out)
