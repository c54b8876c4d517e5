"""Copies of readings that come again in a later micro-batch, on small made-up tables."""

from pyspark.sql import functions as F
from tidewater.streaming.deliveries import new_deliveries
from tidewater.streaming.lateness import LateRowTagger, latest_revisions, tagged_to_end
from tidewater.streaming.ranking import TopTwoBatches


def test_copies_of_earlier_batches_are_left_out(spark, tmp_path):
    def run(batch_id, *numbers):
        batch = spark.createDataFrame([(n, "a") for n in numbers], "seq long, id string")
        return sorted(r.seq for r in new_deliveries(batch, batch_id, str(tmp_path / "arrived")).collect())

    assert run(0, 1, 2, 5) == [1, 2, 5]
    assert run(1, 5, 3, 6, 2) == [3, 6]  # 3 comes late, but for the first time
    assert run(2, 3, 7) == [7]
    assert run(2, 3, 7) == [7]  # a repeated batch finds what it found before


def test_ranking_log_ignores_copies_of_outranked_rows(spark, tmp_path):
    write = TopTwoBatches(str(tmp_path))
    for batch_id, numbers in enumerate([(1, 2, 3), (1, 4)]):
        write(spark.createDataFrame([(n, "a", n, "t") for n in numbers], "seq long, id string, count long, time string"), batch_id)
    log = spark.read.parquet(f"{tmp_path}/log").where("batch_id = 1")
    assert {r.change_seq for r in log.collect()} == {4}


def test_streams_are_tagged_without_a_store_of_all_numbers(spark, tmp_path):
    rows = spark.range(6).select(F.col("id").alias("seq"), F.lit("a").alias("id"), F.lit(1).cast("long").alias("count"),
                                 F.lit("t").alias("time"), F.timestamp_seconds(F.col("id") * 4).alias("rt"))
    rows.union(rows).write.parquet(str(tmp_path / "in"))
    out = tagged_to_end(spark.readStream.schema(rows.schema).parquet(str(tmp_path / "in")), "tagged")
    kept = spark.read.parquet(f"{out}/on_time")
    assert sorted(r.seq for r in kept.collect()) == list(range(6))
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{out}/checkpoint")
    assert files.where("path LIKE '%/state/%'").isEmpty()


def test_revisions_add_up_over_batches_without_any_text(spark, tmp_path):
    tag = LateRowTagger(str(tmp_path), grace_s=5, text=None)

    def run(batch_id, *rows):
        tag(spark.createDataFrame([(seq, "a", 1, t) for seq, t in rows], "seq long, id string, count long, t long").select(
            "seq", "id", "count", F.timestamp_seconds("t").alias("rt")), batch_id)

    run(0, (1, 3), (2, 12), (2, 12), (3, 4))  # 3 comes within the allowed lateness
    for _ in range(2):  # the second time as a replay
        run(1, (3, 4), (4, 5), (5, 17), (6, 6))  # 3 again is a copy, and 6 is late
    found = latest_revisions(spark, str(tmp_path)).select(F.unix_seconds("window_start"), "total", "revisions")
    assert sorted(map(tuple, found.collect())) == [(0, 3, 2), (10, 2, 0)]
    assert [r.seq for r in spark.read.parquet(f"{tmp_path}/late").collect()] == [6]
