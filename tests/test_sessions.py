"""Sessions that go on from one stretch of time to the next, and how their rows are shared out."""

import random

from pyspark.sql import functions as F

from tidewater.operators import scan
from tidewater.operators.windows import session_stats


def expected(rows, gap):
    found = []
    for key in {r[1] for r in rows}:
        times = sorted({(t, seq, n) for seq, k, n, t in rows if k == key})
        for t, _, n in times:
            if not found or found[-1][0] != key or t - found[-1][2] > gap:
                found.append([key, t, t, 0, 0])
            found[-1][2:] = [t, found[-1][3] + 1, found[-1][4] + n]
    return sorted((k, a, b + gap, n, total) for k, a, b, n, total in found)


def test_sessions_across_pieces_of_any_size(spark):
    pick = random.Random(5)
    rows = [(i, pick.choice("aab"), pick.randrange(-9, 99), pick.randrange(900)) for i in range(400)]
    df = spark.createDataFrame(rows + rows[::3], "seq long, id string, count long, t long").withColumn(
        "rt", F.timestamp_seconds("t"))
    for size in (1, 7, 100, 10_000):
        for tasks in (None, 5):
            got = session_stats(df, ["id"], "rt", 3, rows_per_bucket=size, tasks=tasks)
            found = got.select("id", F.unix_seconds("session_start"), F.unix_seconds("session_end"), "cnt", "total")
            assert sorted(map(tuple, found.collect())) == expected(rows, 3)


def test_tasks_grow_with_the_rows_of_a_table(spark, monkeypatch):
    monkeypatch.setattr(scan, "ROWS_PER_TASK", 100)
    tasks = scan.even_tasks(spark.range(5000))
    assert tasks == 50
    df = spark.range(5000).select(F.col("id").alias("seq"), F.col("id").cast("string"), F.lit(1).alias("count"),
                                  F.timestamp_seconds(F.col("id")).alias("rt"))
    assert session_stats(df, ["id"], "rt", 3, tasks=tasks).rdd.getNumPartitions() == 50
