"""Session statistics over a stream, each session written once when it closes.

Every micro-batch goes through the batch operator together with the sessions
that earlier batches left open.  Of an open session only the first and last
reading in every stretch as long as the gap are carried on, with the stretch's
totals: they connect with the same later readings as all of them would.  A
replayed batch starts from the same open sessions and replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.stream_sessions import session_rows, session_totals
from tidewater.session import shared_dir
from tidewater.streaming.deliveries import new_deliveries

OPEN = "id string, session_no long, t long, cnt long, total long"
CLOSED = "id string, session_start timestamp, session_end timestamp, cnt long, total long, avg_count long"


class SessionBatches:
    """``foreachBatch`` function that writes the sessions a batch closes and those it leaves open."""

    def __init__(self, out_dir: str, gap_s: int = 10):
        self.out, self.gap_s = out_dir, gap_s

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, gap, opened, reached = batch.sparkSession, self.gap_s, None, None
        if batch_id:
            opened = spark.read.schema(OPEN).parquet(f"{self.out}/open/batch_id={batch_id - 1}")
            reached = spark.read.parquet(f"{self.out}/watermark/batch_id={batch_id - 1}").first()["reached"]
        batch = new_deliveries(batch.select("seq", "id", "count", "rt"), batch_id, f"{self.out}/arrived")
        newest = batch.agg(F.max(F.unix_seconds("rt"))).first()[0]
        rows = session_rows(batch, gap, opened=opened, reached=reached)
        stretches = rows.groupBy("id", "session_no", F.floor(F.col("t") / gap).alias("stretch")).agg(
            F.min("t").alias("first"), F.max("t").alias("last"), F.sum("cnt").alias("cnt"),
            F.sum("total").alias("total")).checkpoint()
        reached = max((t for t in (newest, reached) if t is not None), default=None)
        none = F.lit(0).cast("long")
        ends = F.array(F.struct(F.col("first").alias("t"), "cnt", "total"), F.when(
            F.col("last") > F.col("first"), F.struct(F.col("last").alias("t"), none.alias("cnt"), none.alias("total"))))
        points = stretches.select("id", "session_no", F.explode(ends).alias("p")).where("p IS NOT NULL").select(
            "id", "session_no", "p.*")
        still_open = stretches.groupBy("id", "session_no").agg(F.max("last").alias("last")).where(
            F.col("last") + gap > F.lit(reached)).select("id", "session_no")
        self._write(session_totals(points.join(still_open, ["id", "session_no"], "left_anti"), gap), "closed", batch_id)
        self._write(points.join(still_open, ["id", "session_no"], "left_semi"), "open", batch_id)
        self._write(spark.createDataFrame([(reached,)], "reached long"), "watermark", batch_id)

    def _write(self, df: DataFrame, name: str, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.out}/{name}/batch_id={batch_id}")


def sessions_to_end(readings: DataFrame, gap_s: int = 10, out: str | None = None) -> DataFrame:
    """Session statistics for all valid readings (seq, id, count, rt) that the stream has now.

    Readings must arrive in ``seq`` order across batches; copies are dropped.
    Sessions that are still open come last.  With ``out``, the folder of an
    earlier run, the stream goes on where that run stopped.
    """
    spark = readings.sparkSession
    out = out or shared_dir(spark, "sessions")
    readings.writeStream.foreachBatch(SessionBatches(out, gap_s)).option(
        "checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    last = spark.read.parquet(f"{out}/watermark").agg(F.max("batch_id")).first()[0]
    opened = spark.read.schema(OPEN).parquet(f"{out}/open/batch_id={last}")
    closed = spark.read.schema(CLOSED).parquet(f"{out}/closed").drop("batch_id")
    return closed.unionByName(session_totals(opened, gap_s))
