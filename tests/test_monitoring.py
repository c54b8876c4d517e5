"""Outages over restarts, panes, expiring entries, history and merged feeds on small made-up tables."""

import datetime as dt
import random
import uuid

from pyspark.sql import functions as F
from pyspark.sql.functions import udtf

from tidewater.operators import expiry, panes, windows
from tidewater.operators.outliers import marked_outliers
from tidewater.operators.table_functions import call_per_window
from tidewater.plans.table_jobs import keep_latest, units_per_hour
from tidewater.streaming.jobs import run_to_end

START = dt.datetime(2025, 6, 2, tzinfo=dt.timezone.utc)


def at(seconds):
    return START + dt.timedelta(seconds=seconds)


def appended(spark, folder, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
    return spark.readStream.schema(schema).parquet(folder)


def test_stretches_hold_all_sliding_windows(spark):
    rng = random.Random(5)
    rows = [(rng.choice("aab"), at(rng.randrange(400)), rng.randrange(-9, 9)) for _ in range(150)]
    table = spark.createDataFrame(rows, "id string, rt timestamp, count long")
    one = panes.window_stretches(table, "id", "rt", 10, 5, "count").withColumn(
        "k", F.explode(F.sequence("first", "last")))
    found = one.select("id", *panes.bounds(F.col("k"), 10, 5), F.col("n").alias("cnt"), "total").collect()
    expected = windows.sliding_stats(table, ["id"], "rt", 10, 5).drop("avg_count").collect()
    assert sorted(map(tuple, found)) == sorted(map(tuple, expected))


def test_busy_keys_meet_their_quartiles_in_many_tasks(spark):
    rows = spark.range(400).selectExpr("id AS seq", "'a' AS id", "IF(id = 7, 1000, id % 10) AS count")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = marked_outliers(rows).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(found) == 400 and [r.seq for r in found if r.is_outlier] == [7]
    assert len({r.task for r in found}) > 2


def test_live_entries_of_a_busy_key(spark):
    rng, now, rows = random.Random(7), 0.0, []
    for seq in range(300):
        now += rng.choice([0, 0, 0.5, 1, 2.5, 5])
        rows.append((seq, rng.choice("aaab"), rng.randrange(4), at(now)))
    table = spark.createDataFrame(rows + rows[::7], "seq long, id string, count long, arrived_at timestamp")
    expected = set()
    for seq, key, _, moment in rows:
        live = [r[2] for r in rows[:seq + 1] if r[1] == key and moment - r[3] < dt.timedelta(seconds=5)]
        expected.add((seq, key, len(live), len(set(live))))
    spark.conf.set("tidewater.scan.rowsPerBucket", "13")
    try:
        found = list(map(tuple, expiry.live_entries(table, 5).collect()))
    finally:
        spark.conf.unset("tidewater.scan.rowsPerBucket")
    assert len(found) == 300 and set(found) == expected


def test_latest_readings_over_batches(spark, scratch_dir):
    folder, schema = f"{scratch_dir}/latest-{uuid.uuid4().hex}", "id string, seq long, count long, time string"
    rows = [(f"{i % 3}", i, i * 10, "t") for i in range(40)]
    for batch in (rows[:25], rows[20:], [("0", 36, 360, "t"), ("new", 1, 1, "t"), ("1", 2, 20, "late")]):
        found = keep_latest(appended(spark, f"{folder}/in", batch, schema), f"{folder}/table", 4)
    latest = {r.id: [e.seq for e in r.entries] for r in found.collect()}
    assert latest == {"0": [30, 33, 36, 39], "1": [28, 31, 34, 37], "2": [29, 32, 35, 38], "new": [1]}


def test_slower_feed_decides_which_hours_are_complete(spark, scratch_dir):
    folder, schema = f"{scratch_dir}/feeds-{uuid.uuid4().hex}", "event_id long, amount int, order_time timestamp"
    hour = 3600
    parts = [
        ([(1, 5, at(10)), (2, 7, at(hour + 5)), (3, None, at(9 * hour))], [(1, 2, at(20))]),
        ([(2, 7, at(hour + 5))], [(5, 3, at(2 * hour)), (6, 4, at(30))]),
        ([(9, 1, at(40))], [(7, 1, at(3 * hour))]),   # a late order of the faster feed
    ]
    found = []
    for a, b in parts:
        feeds = {"a": appended(spark, f"{folder}/a", a, schema), "b": appended(spark, f"{folder}/b", b, schema)}
        hours = units_per_hour(feeds, f"{folder}/out").withColumn("window_start", F.hour("window_start"))
        found.append(sorted(map(tuple, hours.collect())))
    assert found == [[], [(0, 5, 6)], [(0, 6, 6), (1, 7, 0)]]


@udtf(returnType="id string, window_start timestamp, spread bigint")
class Spread:
    """A user's own function: the range of counts in a window."""

    def __init__(self):
        self.rows = []

    def eval(self, row):
        self.rows.append(row)

    def terminate(self):
        counts = [r["count"] for r in self.rows]
        yield self.rows[0]["id"], self.rows[0]["window_start"], max(counts) - min(counts)


def test_own_table_function_per_window(spark):
    rows = [("a", at(0), at(1), 1, 5), ("a", at(0), at(2), 2, 9), ("a", at(10), at(11), 3, 4), ("b", at(0), at(1), 4, 1)]
    table = spark.createDataFrame(rows, "id string, window_start timestamp, rt timestamp, seq long, count long")
    found = call_per_window(table, Spread).select("id", F.second("window_start"), "spread").collect()
    assert sorted(map(tuple, found)) == [("a", 0, 4), ("a", 10, 0), ("b", 0, 0)]
