"""The table updated by key, and aggregates that follow a log of added and withdrawn rows."""

import glob
import os
import random
import uuid

from pyspark.sql import functions as F

from tidewater.plans.table_jobs import follow_top2, keep_brokers
from tidewater.sinks.keyed_table import KeyedTable
from tidewater.sources.tables import BROKER_EVENTS_SCHEMA
from tidewater.streaming.retractions import GroupsOfSlots

SCHEMA = "id string, at long, value string"


def files(table):
    return {f: os.path.getmtime(f) for f in glob.glob(f"{table.path}/rows/**/*.parquet", recursive=True)}


def test_merge_rewrites_only_touched_buckets(spark, scratch_dir):
    schema = spark.createDataFrame([], SCHEMA).schema
    table = KeyedTable(spark, f"{scratch_dir}/keyed-{uuid.uuid4().hex}", schema, ["id"], buckets=5)
    rows = lambda data: spark.createDataFrame(data, schema)
    content = lambda: {r.id: (r.at, r.value) for r in table.read().collect()}
    assert table.latest_version() == -1 and content() == {}
    table.merge(rows([(f"k{i}", 1, "a") for i in range(60)] + [("k0", 2, "b"), ("k0", 2, "b"), (None, 1, "n")]),
                F.col("at"), 0)
    first = table.index(0)
    assert content() == {f"k{i}": (1, "a") for i in range(1, 60)} | {"k0": (2, "b"), None: (1, "n")}
    before = files(table)
    table.merge(rows([("k1", 5, "c"), ("k0", 1, "late"), ("k2", 1, "a")]), F.col("at"), 1)
    changed = {b for b, v in table.index(1).items() if v == 1}
    assert len(changed) == 1 and {b: v for b, v in table.index(1).items() if b not in changed} == {
        b: v for b, v in first.items() if b not in changed}
    assert before.items() <= files(table).items()
    after = content()
    assert after["k1"] == (5, "c") and after["k0"] == (2, "b") and len(after) == 61
    table.merge(rows([("k1", 5, "c"), ("k0", 1, "late")]), F.col("at"), 1)   # the same batch again
    assert content() == after
    table.merge(rows([("k1", 5, "c")]), F.col("at"), 2)                      # an old record again
    assert content() == after and 2 not in table.index(2).values()
    table.put(rows([]), 3, gone=rows([(k, 0, "") for k in after]))
    assert content() == {} and table.read(2).count() == 61


def test_brokers_over_batches_in_any_order(spark, scratch_dir):
    rng = random.Random(1)
    folder = f"{scratch_dir}/brokers-{uuid.uuid4().hex}"
    times = ["2025-06-02 10:00:00", "2025-06-03 10:00:00", "2025-6-4 10:00:00", None]
    rows = [{"event_id": i, "id": f"b{rng.randrange(9)}", "update_time": rng.choice(times), "city_name": f"c{i}"}
            for i in range(60)]
    best = {}
    for r in rows:
        order = (len(r["update_time"] or "") == 19 and r["update_time"] or "", r["event_id"])
        best[r["id"]] = max(best.get(r["id"], (order, r["city_name"])), (order, r["city_name"]))
    rng.shuffle(rows)
    for part in (rows[:25], rows[25:], rows[:10]):  # the last file repeats old records
        spark.createDataFrame(part, BROKER_EVENTS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/in")
        changes = spark.readStream.schema(BROKER_EVENTS_SCHEMA).parquet(f"{folder}/in")
        found = keep_brokers(changes, f"{folder}/table")  # a new run each time, which goes on from the last
    assert {r.id: r.city_name for r in found.collect()} == {k: city for k, (_, city) in best.items()}


def test_maximum_falls_back_when_its_row_is_withdrawn(spark, scratch_dir):
    schema = spark.createDataFrame([], "step int, is_add boolean, slot string, place string, value int").schema
    follower = GroupsOfSlots(spark, f"{scratch_dir}/groups-{uuid.uuid4().hex}", schema, ["slot"],
                             F.struct("step", "is_add"), ["place"], {"n": F.count("*"), "most": F.max("value")}, buckets=2)
    batches = [
        [(1, True, "a", "x", 9), (2, True, "b", "x", 5), (3, True, "c", "y", 7), (3, True, "c", "y", 7)],
        [(4, False, "a", "x", 9), (4, True, "a", "y", 3)],
        [(4, True, "a", "y", 3), (5, False, "b", "x", 5)],
    ]
    expected = [{"x": (2, 9), "y": (1, 7)}, {"x": (1, 5), "y": (2, 7)}, {"y": (2, 7)}]
    for version, (batch, result) in enumerate(zip(batches, expected)):
        for _ in range(2 if version else 1):  # a batch that is repeated after a failure changes nothing
            follower(spark.createDataFrame(batch, schema), version)
            assert {r.place: (r.n, r.most) for r in follower.totals.read().collect()} == result


def test_top2_log_in_several_batches(spark, scratch_dir):
    folder = f"{scratch_dir}/log-{uuid.uuid4().hex}"
    schema = "change_seq long, is_add boolean, row_num int, id string, seq long, count long, time string"
    early, late = "2025-06-02 01:10:00", "2025-06-02 02:20:00"
    log = [[(1, True, 1, "a", 1, 5, early), (2, True, 2, "a", 2, 4, late)],
           [(3, False, 1, "a", 1, 5, early), (3, True, 1, "a", 3, 9, late), (3, False, 2, "a", 2, 4, late),
            (3, True, 2, "a", 1, 5, early)]]
    found = []
    for part in log:
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(f"{folder}/in")
        stream = spark.readStream.schema(schema).parquet(f"{folder}/in")
        hours = follow_top2(stream, f"{folder}/out").withColumn("hour", F.hour("hour"))
        found.append({r.hour: tuple(r)[1:] for r in hours.collect()})
    assert found == [{1: (1, 1, 5), 2: (1, 1, 4)}, {1: (1, 1, 5), 2: (1, 1, 9)}]
