"""Streams read the table in arrival order, several micro-batches, and equal the batch jobs."""

import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tidewater.operators.ranking import top2_changelog
from tidewater.operators.readings import valid_readings
from tidewater.plans import ingest_jobs, running_jobs
from tidewater.sources.tables import READING_LINES_SCHEMA, READINGS_SCHEMA, read_table
from tidewater.streaming import jobs as SJ


def _base():
    return os.path.join(data_root(), "sf0.001")


def _stage(df, folder, order, parts):
    """Write ``df`` as ``parts`` files in arrival order, oldest first."""
    lo, hi = df.agg(F.min(order), F.max(order)).first()
    cuts = [lo + (hi - lo) * k // parts for k in range(parts)] + [hi + 1]
    for k in range(parts):
        df.where((F.col(order) >= cuts[k]) & (F.col(order) < cuts[k + 1])).coalesce(1) \
          .write.parquet(os.path.join(folder, f"part{k:03d}"))
        time.sleep(0.3)


def _source(spark, folder, schema):
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(folder))


@pytest.fixture(scope="module")
def staged(spark):
    root = tempfile.mkdtemp(prefix="tidewater-stream-")
    _stage(read_table(spark, _base(), "readings"), os.path.join(root, "readings"), "seq", 3)
    _stage(read_table(spark, _base(), "reading_lines"), os.path.join(root, "lines"), "line_id", 3)
    return root


def _run(df, root, name, uses_clock=False):
    out, ck = os.path.join(root, "out", name), os.path.join(root, "ck", name)
    SJ.run_to_end(df, out, ck, uses_clock=uses_clock)
    return out


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_running_stream_equals_batch(spark, staged):
    src = SJ.once_per_delivery(_source(spark, os.path.join(staged, "readings"), READINGS_SCHEMA))
    out = _run(SJ.running_stream(SJ.valid_stream(src)), staged, "running")
    got = spark.read.parquet(out)
    exp = running_jobs.rolling_max_first_fields(spark, _base()).withColumnRenamed("time", "first_time")
    assert _rows(got, ["seq", "max_count", "first_time"]) == _rows(exp, ["seq", "max_count", "first_time"])
    exp2 = running_jobs.rolling_max_latest(spark, _base())
    assert _rows(got, ["seq", "latest_time"]) == _rows(exp2, ["seq", "latest_time"])


def test_top2_stream_equals_batch(spark, staged):
    src = SJ.once_per_delivery(_source(spark, os.path.join(staged, "readings"), READINGS_SCHEMA))
    out = _run(SJ.top2_changelog_stream(SJ.valid_stream(src)), staged, "top2")
    cols = ["change_seq", "is_add", "row_num", "id", "seq", "count", "time"]
    v = valid_readings(read_table(spark, _base(), "readings")).select("seq", "id", "count", "time")
    assert _rows(spark.read.parquet(out), cols) == _rows(top2_changelog(v), cols)


def test_ttl_stream_equals_batch(spark, staged):
    src = SJ.once_per_delivery(_source(spark, os.path.join(staged, "readings"), READINGS_SCHEMA))
    out = _run(SJ.ttl_count_stream(src.where("id IS NOT NULL")), staged, "ttl", uses_clock=True)
    exp = running_jobs.running_count_ttl(spark, _base())
    assert _rows(spark.read.parquet(out), ["seq", "running_count"]) == _rows(exp, ["seq", "running_count"])


def test_keyed_state_stream_equals_batch(spark, staged):
    lines = _source(spark, os.path.join(staged, "lines"), READING_LINES_SCHEMA).dropDuplicates(["line_id"])
    out = _run(SJ.keyed_state_stream(lines), staged, "keyed")
    got = spark.read.parquet(out)
    exp = ingest_jobs.keyed_state(spark, _base())
    assert _rows(got, ["line_id", "running_count"]) == _rows(exp, ["line_id", "running_count"])
    assert got.where("history_size != running_count").count() == 0


def test_timers_register_once_and_fire(spark, staged):
    lines = _source(spark, os.path.join(staged, "lines"), READING_LINES_SCHEMA).dropDuplicates(["line_id"])
    q = (SJ.processing_timer_stream(lines).writeStream.format("parquet")
         .option("path", os.path.join(staged, "out", "timers"))
         .option("checkpointLocation", os.path.join(staged, "ck", "timers"))
         .trigger(processingTime="1 second").start())
    exp = ingest_jobs.processing_timer(spark, _base())
    n = exp.count()
    try:
        SJ.wait_caught_up(q)
        deadline = time.time() + 60
        while time.time() < deadline:
            if spark.read.parquet(os.path.join(staged, "out", "timers")).where("fired").count() >= n:
                break
            time.sleep(2)
    finally:
        q.stop()
    got = spark.read.parquet(os.path.join(staged, "out", "timers"))
    reg = got.where("NOT fired")
    assert _rows(reg, ["id", "due_ms", "first_line_id"]) == _rows(exp, ["id", "due_ms", "first_line_id"])
    assert got.where("fired").select("id", "due_ms").distinct().count() == n


def test_restart_resumes_from_checkpoint(spark):
    root = tempfile.mkdtemp(prefix="tidewater-restart-")
    r = read_table(spark, _base(), "readings")
    inbox = os.path.join(root, "in")
    lo, hi = r.agg(F.min("seq"), F.max("seq")).first()
    mid = (lo + hi) // 2
    r.where(F.col("seq") <= mid).coalesce(1).write.parquet(os.path.join(inbox, "a"))
    src = SJ.once_per_delivery(_source(spark, inbox, READINGS_SCHEMA))
    job = SJ.running_stream(SJ.valid_stream(src))
    _run(job, root, "run")
    time.sleep(0.3)
    r.where(F.col("seq") > mid).coalesce(1).write.parquet(os.path.join(inbox, "b"))
    out = _run(job, root, "run")
    got = spark.read.parquet(out)
    exp = running_jobs.rolling_max_latest(spark, _base())
    assert _rows(got, ["seq", "max_count", "latest_time"]) == _rows(exp, ["seq", "max_count", "latest_time"])


def test_late_lines_tagged_exactly_on_a_stream(spark, staged):
    from tidewater.operators import ingest
    from tidewater.streaming import lateness as SL
    root = tempfile.mkdtemp(prefix="tidewater-late-")
    lines = _source(spark, os.path.join(staged, "lines"), READING_LINES_SCHEMA).dropDuplicates(["line_id"])
    ok = ingest.accepted(ingest.parse_reading_lines(lines)).select("line_id", "id", "count", "time", "rt")
    SL.tag_late_rows(ok, root + "/out", root + "/ck", order="line_id").awaitTermination()
    got = SL.window_sums(spark, root + "/out")
    exp = ingest_jobs.event_time_window(spark, _base())
    cols = ["id", "window_start", "total", "time"]
    assert _rows(got, cols) == _rows(exp, cols)
    late = spark.read.parquet(root + "/out/late")
    exp_late = ingest_jobs.event_time_late_lines(spark, _base())
    assert _rows(late, ["line_id"]) == _rows(exp_late, ["line_id"])


def test_topic_csv_to_json_stream_equals_batch(spark, staged):
    from tidewater.plans import ingest_jobs as IJ
    from tidewater.streaming.topics import csv_to_json_messages
    root = tempfile.mkdtemp(prefix="tidewater-topic-")
    msgs = _source(spark, os.path.join(staged, "lines"), READING_LINES_SCHEMA).dropDuplicates(["line_id"])
    out = _run(csv_to_json_messages(msgs), root, "json")
    got = spark.read.parquet(out)
    assert _rows(got, ["line_id", "value"]) == _rows(IJ.topic_csv_to_json(spark, _base()), ["line_id", "value"])


class _FolderHash:
    """Stand-in hash client for the test: one file per field, last write wins."""

    def __init__(self, root):
        self.root = root

    def hset(self, name, field, value):
        d = os.path.join(self.root, name)
        os.makedirs(d, exist_ok=True)
        with open(os.path.join(d, field.encode().hex()), "w") as f:
            f.write(value)


def test_count_windows_and_changelog_streams_equal_batch(spark, staged):
    from tidewater.plans import window_jobs
    src = SJ.once_per_delivery(_source(spark, os.path.join(staged, "readings"), READINGS_SCHEMA))
    out = _run(SJ.count_window_stream(SJ.valid_stream(src)), staged, "countwin")
    cols = ["id", "group_no", "first_seq", "last_seq", "total"]
    assert _rows(spark.read.parquet(out), cols) == _rows(window_jobs.count_window_sum(spark, _base()), cols)
    src2 = SJ.once_per_delivery(_source(spark, os.path.join(staged, "readings"), READINGS_SCHEMA))
    out2 = _run(SJ.count_sum_changelog_stream(src2.where("id IS NOT NULL AND count IS NOT NULL")), staged, "chlog")
    cols2 = ["change_seq", "is_add", "id", "n", "total"]
    exp = running_jobs.group_count_sum_changelog(spark, _base())
    assert _rows(spark.read.parquet(out2), cols2) == _rows(exp, cols2)


def test_routes_written_apart_on_a_stream(spark, staged):
    from tidewater.plans import ingest_jobs as IJ
    root = tempfile.mkdtemp(prefix="tidewater-routes-")
    lines = _source(spark, os.path.join(staged, "lines"), READING_LINES_SCHEMA).dropDuplicates(["line_id"])
    for q in IJ.write_routes(lines, root + "/out", root + "/ck"):
        q.awaitTermination()
    routes = spark.read.parquet(root + "/out/routes")
    exp = IJ.side_output_routing(spark, _base())
    cols = ["line_id", "id", "count", "time", "route"]
    assert _rows(routes, cols) == _rows(exp, cols)
    rejects = spark.read.parquet(root + "/out/rejects")
    n_lines = read_table(spark, _base(), "reading_lines").select("line_id").distinct().count()
    assert rejects.count() + routes.count() == n_lines
    assert set(os.listdir(root + "/out/routes")) >= {"route=main", "route=low"}


def test_ingestion_stream_and_batch_agree(spark, staged):
    from tidewater.plans import ingest_jobs as IJ
    root = tempfile.mkdtemp(prefix="tidewater-ingest-")
    lines = _source(spark, os.path.join(staged, "lines"), READING_LINES_SCHEMA).dropDuplicates(["line_id"])
    for q in IJ.write_ingested(lines, root + "/stream", root + "/ck"):
        q.awaitTermination()
    IJ.write_ingested(read_table(spark, _base(), "reading_lines").distinct(), root + "/batch")
    for name, cols in (("typed", ["line_id", "id", "count", "time", "rt"]), ("rejects", ["line_id", "value", "reason"])):
        a = spark.read.parquet(f"{root}/stream/{name}")
        b = spark.read.parquet(f"{root}/batch/{name}")
        assert _rows(a, cols) == _rows(b, cols)
    typed = spark.read.parquet(f"{root}/batch/typed")
    assert _rows(typed, ["line_id"]) == _rows(IJ.ingest_reading_lines(spark, _base()), ["line_id"])


def test_late_tagging_restart_neither_loses_nor_repeats(spark):
    from tidewater.operators import ingest
    from tidewater.streaming import lateness as SL
    root = tempfile.mkdtemp(prefix="tidewater-late-restart-")
    src_table = read_table(spark, _base(), "reading_lines")
    lo, hi = src_table.agg(F.min("line_id"), F.max("line_id")).first()
    mid = (lo + hi) // 2
    inbox = os.path.join(root, "in")
    src_table.where(F.col("line_id") <= mid).coalesce(1).write.parquet(os.path.join(inbox, "a"))

    def run():
        lines = _source(spark, inbox, READING_LINES_SCHEMA).dropDuplicates(["line_id"])
        ok = ingest.accepted(ingest.parse_reading_lines(lines)).select("line_id", "id", "count", "time", "rt")
        SL.tag_late_rows(ok, root + "/out", root + "/ck", order="line_id").awaitTermination()

    run()
    time.sleep(0.3)
    src_table.where(F.col("line_id") > mid).coalesce(1).write.parquet(os.path.join(inbox, "b"))
    run()
    cols = ["id", "window_start", "total", "time"]
    assert _rows(SL.window_sums(spark, root + "/out"), cols) == _rows(ingest_jobs.event_time_window(spark, _base()), cols)
