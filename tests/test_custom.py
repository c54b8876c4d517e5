"""User-supplied window functions, keyed processes and row sinks."""

import os
import tempfile

import pandas as pd

from tests.conftest import data_root
from tidewater.operators.custom import apply_per_window
from tidewater.operators.readings import one_per_delivery
from tidewater.operators.windows import assign_tumbling
from tidewater.sinks.custom import JsonLinesFolderWriter, deliver
from tidewater.sources.tables import READINGS_SCHEMA, read_table


def _base():
    return os.path.join(data_root(), "sf0.001")


def test_window_function_gets_rows_and_gives_any_number(spark):
    rows = spark.sql("SELECT id AS seq, CAST(id % 2 AS STRING) AS id, timestamp_seconds(id) AS rt FROM range(40)")

    def odd_seconds(window):
        return [(r.id, r.window_start, r.seq, None) for r in window if r.rt.second % 2 and len(window) == 5]

    got = apply_per_window(rows, ["id"], "rt", 10, odd_seconds, "id string, at timestamp, seq long, nothing long")
    assert sorted((r.id, r.at.second, r.seq, r.nothing) for r in got.collect()) == [
        ("1", n // 10 * 10, n, None) for n in range(1, 40, 2)]


def test_row_sink_delivers_every_reading_once(spark):
    folder = tempfile.mkdtemp(prefix="tidewater-rows-")
    r = one_per_delivery(read_table(spark, _base(), "readings"))
    deliver(r, JsonLinesFolderWriter(folder))
    deliver(r, JsonLinesFolderWriter(folder))
    back = spark.read.schema(READINGS_SCHEMA).json(folder)
    columns = ["seq", "count", "arrived_at"]
    assert sorted(map(str, back.select(columns).collect())) == sorted(map(str, r.select(columns).collect()))
