"""Hand-worked cases: nine readings of two sensors, one arriving out of order."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidewater.operators import ranking, running, windows
from tidewater.operators.readings import valid_readings

ROWS = [  # seq, id, count, second after 2021-01-13 11:11:00
    (1, "001", 1, 0), (2, "002", 1, 3), (3, "001", 2, 5), (4, "002", 2, 5), (5, "002", 3, 10),
    (6, "001", 3, 15), (7, "001", 3, 4), (8, "001", 3, 20), (9, "001", 3, 25),
]
T0 = dt.datetime(2021, 1, 13, 11, 11, 0)


def _time(sec):
    return (T0 + dt.timedelta(seconds=sec)).strftime("%Y-%m-%d %H:%M:%S")


@pytest.fixture(scope="module")
def readings(spark):
    data = [(s, i, c, _time(t)) for s, i, c, t in ROWS]
    return valid_readings(spark.createDataFrame(data, "seq long, id string, count long, time string"))


def _secs(ts):
    return int((ts - T0).total_seconds())


def test_tumbling_stats(readings):
    got = {(r.id, _secs(r.window_start)): (r.cnt, r.total, r.avg_count)
           for r in windows.tumbling_stats(readings, ["id"], "rt", 10).collect()}
    assert got == {("001", 0): (3, 6, 2), ("001", 10): (1, 3, 3), ("001", 20): (2, 6, 3),
                   ("002", 0): (2, 3, 1), ("002", 10): (1, 3, 3)}


def test_offset_and_sliding_windows(readings):
    off = windows.assign_tumbling(readings, "rt", 10, 5).groupBy("id", "window_start").agg(F.sum("count").alias("s"))
    got = {(r.id, _secs(r.window_start)): r.s for r in off.collect()}
    assert got == {("001", -5): 4, ("001", 5): 2, ("001", 15): 6, ("001", 25): 3, ("002", -5): 1, ("002", 5): 5}
    hop = windows.sliding_stats(readings, ["id"], "rt", 10, 5)
    assert hop.count() == 5 + 4 + 2


def test_sessions(readings):
    kept = readings.where("count >= 2")
    got = {(r.id, _secs(r.session_start), _secs(r.session_end)): (r.cnt, r.total)
           for r in windows.session_stats(kept, ["id"], "rt", 3).collect()}
    assert got == {("001", 4, 8): (2, 5), ("001", 15, 18): (1, 3), ("001", 20, 23): (1, 3),
                   ("001", 25, 28): (1, 3), ("002", 5, 8): (1, 2), ("002", 10, 13): (1, 3)}
    wide = {(r.id, _secs(r.session_start), _secs(r.session_end)): (r.cnt, r.total)
            for r in windows.session_stats(readings, ["id"], "rt", 10).collect()}
    assert wide == {("001", 0, 35): (6, 15), ("002", 3, 20): (3, 6)}


def test_session_gap_is_inclusive(spark):
    data = [(1, "a", 1, _time(0)), (2, "a", 1, _time(3)), (3, "a", 1, _time(7))]
    d = valid_readings(spark.createDataFrame(data, "seq long, id string, count long, time string"))
    got = sorted((_secs(r.session_start), _secs(r.session_end)) for r in windows.session_stats(d, ["id"], "rt", 3).collect())
    assert got == [(0, 6), (7, 10)]


def test_rolling_reductions(readings):
    one = readings.where("id = '001'")
    latest = [(r.max_count, r.latest_time[-2:]) for r in running.rolling_max_latest(one).orderBy("seq").collect()]
    assert latest == [(1, "00"), (2, "05"), (3, "15"), (3, "15"), (3, "20"), (3, "25")]
    first = [(r.max_count, r.first_time[-2:]) for r in running.rolling_max_first_fields(one).orderBy("seq").collect()]
    assert first == [(1, "00"), (2, "00"), (3, "00"), (3, "00"), (3, "00"), (3, "00")]
    by_row = [(r.max_count, r.max_time[-2:]) for r in running.rolling_max_by_row(one).orderBy("seq").collect()]
    assert by_row == [(1, "00"), (2, "05"), (3, "15"), (3, "15"), (3, "15"), (3, "15")]


def test_running_count_and_history(readings):
    counts = [r.running_count for r in running.running_row_count(readings).orderBy("seq").collect()]
    assert counts == [1, 1, 2, 2, 3, 3, 4, 5, 6]
    hist = running.key_history(readings, F.concat("id", F.col("count").cast("string"), "time"))
    h = {r.id: r.history for r in hist.collect()}
    assert h["001"][:2] == ["00112021-01-13 11:11:00", "00122021-01-13 11:11:05"]


def test_previous_lookups(readings):
    row7 = running.previous_lookups(readings).where("seq = 7").first()
    assert row7.prev_count == 3 and row7.prev_time_same_count.endswith("11:11:15")


def test_count_windows(readings):
    got = sorted((r.id, r.total) for r in windows.count_windows(readings, ["id"], 3).collect())
    assert got == [("001", 6), ("001", 9), ("002", 6)]


def test_top2(readings):
    got = sorted((r.id, r.row_num, r.seq) for r in ranking.top_n(readings, 2).collect())
    assert got == [("001", 1, 6), ("001", 2, 7), ("002", 1, 5), ("002", 2, 4)]


def test_negative_average_truncates_toward_zero(spark):
    data = [(1, "a", -3, _time(0)), (2, "a", -4, _time(1))]
    d = valid_readings(spark.createDataFrame(data, "seq long, id string, count long, time string"))
    assert windows.tumbling_stats(d, ["id"], "rt", 10).first().avg_count == -3


def test_sum_above_int_range(spark):
    data = [(1, "a", 2**31 + 5, _time(0)), (2, "a", 2**31 + 5, _time(1))]
    d = valid_readings(spark.createDataFrame(data, "seq long, id string, count long, time string"))
    assert windows.tumbling_stats(d, ["id"], "rt", 10).first().total == 2 * (2**31 + 5)


def test_strict_time_parsing(spark):
    texts = ["2021-01-13 11:11:00", "2021-1-3 1:1:1", "2021-01-13 11:11:61", "2021-01-13T11:11:00",
             " 2021-01-13 11:11:00", "2021-01-13", "13/01/2021 11:11:00", "", None, "2021-02-30 00:00:00"]
    d = spark.createDataFrame([(i, "a", 1, t) for i, t in enumerate(texts)], "seq long, id string, count long, time string")
    assert [r.seq for r in valid_readings(d).collect()] == [0]
