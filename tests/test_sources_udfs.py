"""Line sources and the Python fallbacks, each against its built-in counterpart."""

import os
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from tests.conftest import data_root
from tidewater.operators import aggregates, ingest
from tidewater.operators.readings import with_time_attributes
from tidewater.sources import lines
from tidewater.sources.tables import read_table


def _base():
    return os.path.join(data_root(), "sf0.001")


def test_text_file_lines_parse_like_the_table(spark):
    folder = tempfile.mkdtemp(prefix="tidewater-lines-")
    src = read_table(spark, _base(), "reading_lines").where(~F.col("value").contains("\n")) \
        .where(~F.col("value").contains("\r")).select("value").distinct()
    src.coalesce(1).write.text(folder + "/t")
    back = lines.read_lines(spark, folder + "/t")
    a = ingest.accepted(ingest.parse_reading_lines(back)).select("id", "count", "time")
    b = ingest.accepted(ingest.parse_reading_lines(src)).select("id", "count", "time")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_csv_messages_with_declared_schema(spark):
    msgs = lines.from_rows(spark, [("001,5,2025-06-02 00:00:04",), (" 001,x,",)], "value string")
    got = lines.csv_messages(msgs, "id string, count bigint, time string").collect()
    assert (got[0]["id"], got[0]["count"], got[0]["time"]) == ("001", 5, "2025-06-02 00:00:04")
    assert got[1]["id"] == " 001" and got[1]["count"] is None


def test_time_attributes(spark):
    d = with_time_attributes(read_table(spark, _base(), "readings"))
    assert {"rt", "pt"} <= set(d.columns) and d.where("pt IS NULL").count() == 0
