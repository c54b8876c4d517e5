"""Exact late-row capture on a stream.

Spark's own watermark moves only between micro-batches and silently drops
late rows.  Here every micro-batch is handed to ``foreachBatch``: the shared
watermark before each row is the larger of the maximum event time carried
from earlier batches and the running maximum inside the batch (computed
piecewise, see :mod:`tidewater.operators.scan`), so each row is tagged
exactly as the stored-log operators tag it.  Rows must arrive in order
across batches (a topic partition or a table read in arrival order).

Outputs per batch id, each overwritten on replay so a restart never
duplicates: ``late/`` (side output), ``on_time/`` and ``window_partials/``
(per id and window: partial sum, readings within the allowed lateness and first
row), and ``watermark/`` (the carried maximum, one row per batch).  ``arrived/``
holds the rows of every batch, by which later batches tell copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.parsing import add_seconds
from tidewater.operators.lateness import LATE, ON_TIME, REVISION, with_watermark
from tidewater.operators.windows import assign_tumbling
from tidewater.session import shared_dir
from tidewater.streaming.deliveries import new_deliveries


class LateRowTagger:
    """``foreachBatch`` function tagging rows on_time / revision / late; copies of a delivery are dropped.

    ``text`` is a column whose value in a window's first row is kept beside the
    window's sum, for :func:`window_sums`; None keeps none, which is faster.
    """

    def __init__(self, out_dir: str, size_s: float = 10.0, grace_s: float = 0.0, order: str = "seq",
                 time_col: str = "rt", value: str = "count", text: str | None = "time"):
        self.out = out_dir.rstrip("/")
        self.size_s, self.grace_s = size_s, grace_s
        self.order, self.time_col, self.value, self.text = order, time_col, value, text

    def _carried(self, spark, batch_id: int):
        if batch_id == 0:
            return None
        wm = spark.read.parquet(f"{self.out}/watermark")  # the first batch has written it
        row = wm.where(F.col("batch_id") < batch_id).agg(F.max("max_time")).first()
        return row[0] if row else None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        carried = self._carried(spark, batch_id)
        batch = new_deliveries(batch, batch_id, f"{self.out}/arrived", self.order)
        d = with_watermark(batch, self.time_col, self.order, before="_in_wm", after="_in_wm_after")
        prior = F.lit(carried).cast("timestamp")
        # Window and tag follow from a few numbers, so only these are kept while the outputs are written.
        marked = d.withColumn("wm", F.greatest(F.col("_in_wm"), prior)).drop("_in_wm", "_in_wm_after").persist()
        d = assign_tumbling(marked, self.time_col, self.size_s)
        end, w = F.col("window_end"), F.col("wm")
        d = d.withColumn("tag", F.when(w.isNull() | (w < end), F.lit(ON_TIME))
                                 .when(w < add_seconds("window_end", self.grace_s), F.lit(REVISION))
                                 .otherwise(F.lit(LATE)))
        try:
            self._write(d.where(F.col("tag") == LATE), "late", batch_id)
            kept = d.where(F.col("tag") != LATE)
            self._write(kept, "on_time", batch_id)
            first_text = [F.min_by(self.text, self.order).alias("first_text")] if self.text else []
            partial = kept.groupBy("id", "window_start", "window_end").agg(
                F.sum(F.col(self.value).cast("long")).alias("partial_total"),
                F.count(F.when(F.col("tag") == REVISION, F.lit(1))).alias("revisions"),
                F.min(self.order).alias("first_order"), *first_text)
            self._write(partial, "window_partials", batch_id)
            top = d.agg(F.max(self.time_col).alias("m")).first()["m"]
            newest = max([t for t in (top, carried) if t is not None], default=None)
            mark = spark.createDataFrame([(batch_id, newest)], "batch_id long, max_time timestamp")
            self._write(mark, "watermark", batch_id)
        finally:
            marked.unpersist()

    def _write(self, df: DataFrame, name: str, batch_id: int) -> None:
        (df.drop("batch_id").write.mode("overwrite")
           .parquet(f"{self.out}/{name}/batch_id={batch_id}"))


def tag_late_rows(stream: DataFrame, out_dir: str, checkpoint: str, size_s: float = 10.0,
                  grace_s: float = 0.0, order: str = "seq", trigger: dict | None = None, text: str | None = "time"):
    """Start the tagging stream; returns the streaming query."""
    tagger = LateRowTagger(out_dir, size_s, grace_s, order, text=text)
    return (stream.writeStream.foreachBatch(tagger).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def tagged_to_end(stream: DataFrame, name: str, size_s: float = 10.0, grace_s: float = 0.0, order: str = "seq",
                  text: str | None = "time") -> str:
    """Tag everything a stream of valid rows has now, and return the folder that holds the outputs.

    Copies of a delivery are dropped, also across batches.
    """
    out = shared_dir(stream.sparkSession, name)
    tag_late_rows(stream, out, f"{out}/checkpoint", size_s, grace_s, order, text=text).awaitTermination()
    return out


def window_sums(spark, out_dir: str) -> DataFrame:
    """On-time window sums per id: the per-batch partials added up, with the time
    text of the window's first on-time row."""
    p = spark.read.parquet(f"{out_dir.rstrip('/')}/window_partials")
    return p.groupBy("id", "window_start", "window_end").agg(
        F.sum("partial_total").alias("total"),
        F.min_by("first_text", "first_order").alias("time"), F.min("first_order").alias("first_order"))


def latest_revisions(spark, out_dir: str) -> DataFrame:
    """The table an upsert keyed by (id, window) holds after every revision: the
    non-late total and how many readings arrived within the allowed lateness.
    Every batch has left one row per id and window it touched."""
    partials = spark.read.parquet(f"{out_dir.rstrip('/')}/window_partials")
    return partials.groupBy("id", "window_start").agg(
        F.sum("partial_total").alias("total"), F.sum("revisions").alias("revisions"))


def window_stats(spark, out_dir: str) -> DataFrame:
    """Count, BIGINT sum and integer average per id and window over the on-time rows
    a tagging stream wrote (late rows excluded)."""
    kept = spark.read.parquet(f"{out_dir.rstrip('/')}/on_time").where(F.col("tag") == ON_TIME)
    g = kept.groupBy("id", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("cnt"), F.sum(F.col("count").cast("long")).alias("total"))
    return g.withColumn("avg_count", F.expr("total div cnt"))
