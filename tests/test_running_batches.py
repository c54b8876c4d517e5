"""Running values over several micro-batches, with a stop in between, equal those over the whole table."""

import os

from pyspark.sql import functions as F

from tidewater.operators.ranking import top2_changelog
from tidewater.operators.scan import Agg, running
from tidewater.streaming.ranking import top2_log_to_end
from tidewater.streaming.running import running_to_end

SCHEMA = "id string, seq long, v long"


def test_restarted_stream_equals_table(spark, tmp_path):
    rows = [(f"k{i % 3}" if i % 5 else "hot", i, (i * 37) % 101) for i in range(300)]
    aggs = [Agg("n", "count", F.lit(1)), Agg("top", "max", F.col("v")), Agg("least", "min", F.col("v"))]
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    for part in range(3):
        new = spark.createDataFrame(rows[part * 100:part * 100 + 100], SCHEMA)
        new.coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(SCHEMA).parquet(source)
        found = running_to_end(stream, "test", "id", "seq", aggs, out)
    expected = running(spark.createDataFrame(rows, SCHEMA), ["id"], ["seq"], aggs)
    columns = ["id", "seq", "v", "n", "top", "least"]
    assert sorted(found.select(*columns).collect()) == sorted(expected.select(*columns).collect())
    assert len(os.listdir(out + "/state")) == 3


def test_restarted_top2_log_equals_table(spark, tmp_path):
    schema = "seq long, id string, count long, time string"
    rows = [(i, f"k{i % 3}", (i * 37) % 101, f"t{i}") for i in range(120)]
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    for part in range(3):
        spark.createDataFrame(rows[part * 40:part * 40 + 40], schema).coalesce(1).write.mode("append").parquet(source)
        found = top2_log_to_end(spark.readStream.schema(schema).parquet(source), out)
    expected = top2_changelog(spark.createDataFrame(rows, schema))
    assert sorted(map(str, found.select(expected.columns).collect())) == sorted(map(str, expected.collect()))
