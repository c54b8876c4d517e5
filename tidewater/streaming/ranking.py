"""The top two rows per id over a stream, as a log of retractions and additions.

Each micro-batch is ranked with the batch operator, together with the two rows
per id that earlier batches left on top.  Rows that came before are dropped.  A
replayed batch starts from the same rows and replaces its own part of the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidewater.operators import ranking
from tidewater.session import shared_dir
from tidewater.streaming.deliveries import new_deliveries


class TopTwoBatches:
    """``foreachBatch`` function that appends the changes of every id's top two to ``log``."""

    def __init__(self, out_dir: str):
        self.out = out_dir

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows, held = new_deliveries(batch, batch_id, f"{self.out}/arrived"), None
        if batch_id:
            held = batch.sparkSession.read.parquet(f"{self.out}/top/batch_id={batch_id - 1}")
            rows = rows.unionByName(held)
        log = ranking.top2_changelog(rows)
        if held is not None:  # what these rows changed is in the log already
            log = log.join(held.selectExpr("seq AS change_seq"), "change_seq", "left_anti")
        log.write.mode("overwrite").parquet(f"{self.out}/log/batch_id={batch_id}")
        ranking.top_n(rows, 2).select(batch.columns).write.mode("overwrite").parquet(
            f"{self.out}/top/batch_id={batch_id}")


def top2_log_to_end(readings: DataFrame, out: str | None = None) -> DataFrame:
    """The change log for all valid readings (seq, id, count, time) that the stream has now.

    Rows must arrive in ``seq`` order across batches; copies are dropped.  With ``out``, the folder of
    an earlier run, the stream goes on where that run stopped.
    """
    spark = readings.sparkSession
    out = out or shared_dir(spark, "top2-log")
    readings.writeStream.foreachBatch(TopTwoBatches(out)).option(
        "checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    return spark.read.parquet(f"{out}/log").drop("batch_id")
