"""Session windows as a stream processor forms them under a shared watermark.

A stream drops a reading whose interval ``[rt, rt + gap)`` already lies
behind the watermark W (the largest event time of earlier arrivals, all
keys), merges a kept reading with every open session of its key that the
interval overlaps or touches, and closes a session for good once W reaches
its end.  The result differs from plain gap sessions only where a reading
arrives after the session it would have joined has closed.

Among a key's kept readings in (event time, arrival) order, a session
therefore starts at reading b, following a, exactly when

* ``rt_b - rt_a > gap``, or
* every kept reading after a with ``rt <= rt_a + gap`` arrived after the
  watermark first reached ``rt_a + gap`` (a's session had closed before
  anything on its right could join it).

"The watermark first reached X" comes from a table with one row per event-time
second (:func:`tidewater.operators.lateness.first_reaching`).  "Kept readings
after a within gap" is a bounded look-ahead window, computed per (key, piece of
the time axis) with copies of the rows just after a piece added to it, so a hot
key is spread over many tasks.  The remaining steps are piecewise running scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.lateness import EARLIER, first_reaching, with_watermark
from tidewater.operators.scan import Agg, order_buckets, running
from tidewater.session import checkpoint_root


def session_rows(valid: DataFrame, gap_s: int = 10, key: str = "id", time_col: str = "rt", order: str = "seq",
                 value: str = "count", seq_bucket=None, rows_per_bucket: int | None = None,
                 opened: DataFrame | None = None, reached: int | None = None) -> DataFrame:
    """The kept readings with the number of their session (``session_no``, per key).

    Returns the key, the event time in seconds (``t``), ``cnt`` and ``total``.
    When ``valid`` continues an earlier part of a stream, ``reached`` is the
    watermark that part left (in seconds) and ``opened`` the sessions it left
    open, as rows of the same columns no further apart than the gap.
    """
    # Sized once from the input, so no later step re-runs a derived plan just to size its pieces.
    piece = order_buckets(valid.select(F.unix_seconds(time_col).alias("t")), "t", rows_per_bucket)
    w = with_watermark(valid.select(order, key, value, time_col), time_col, order,
                       before="_w", after="_w_after", bucket=seq_bucket)
    # The tagged rows feed several branches below; a reliable checkpoint
    # computes them once and cuts the lineage, so a lost executor re-reads
    # them instead of recomputing the global running maximum.
    checkpoint_root(valid.sparkSession)
    w = w.select(
        key, order, F.unix_seconds(time_col).alias("t"), F.lit(1).cast("long").alias("cnt"),
        F.col(value).cast("long").alias("total"),
        F.greatest(F.unix_seconds("_w"), F.lit(reached).cast("long")).alias("_w")).checkpoint()

    kept = w.where(F.col("_w").isNull() | (F.col("t") + gap_s > F.col("_w"))).drop("_w")
    if opened is not None:
        kept = kept.unionByName(opened.select(key, "t", "cnt", "total", F.lit(EARLIER).alias(order)))
    kept = kept.withColumn("_x", F.col("t") + gap_s)
    closes = first_reaching(w.select("t", order), kept.select(F.col("_x").alias("t")), order, reached)
    kept = kept.join(closes.select(F.col("t").alias("_x"), F.col("first_order").alias("_closes")), "_x", "left")

    # Earliest arrival among the kept readings after each one within gap: same
    # second and later arrival, or a later second up to gap ahead.  A reading
    # is copied to every piece that holds times up to gap before it.
    kept = kept.withColumn("_own", piece).withColumns({"_t": F.col("t"), "t": F.col("t") - gap_s}).withColumn(
        "_from", piece).withColumn("t", F.col("_t")).drop("_t")
    both = kept.withColumn("_piece", F.explode(F.sequence("_from", "_own")))
    by_sec = Window.partitionBy(key, "_piece").orderBy("t").rangeBetween(1, gap_s)
    same_sec = Window.partitionBy(key, "_piece", "t").orderBy(order)
    both = both.withColumn("_next", F.least(F.min(order).over(by_sec), F.lead(order, 1).over(same_sec)))
    kept = both.where("_piece = _own").withColumn(
        "_closed_first", F.coalesce(F.col("_next") > F.col("_closes"), F.lit(False)))

    # A session starts after a predecessor that is too far back or had closed.
    before = F.struct(F.col("t"), F.col("_closed_first").alias("closed"))
    kept = running(kept, [key], ["t", order], [Agg("_before", "prev", before)], bucket="_piece")
    starts = F.col("_before").isNull() | (F.col("t") - F.col("_before.t") > gap_s) | F.col("_before.closed")
    kept = kept.withColumn("_starts", starts.cast("int"))
    kept = running(kept, [key], ["t", order], [Agg("session_no", "sum", F.col("_starts"))], bucket="_piece")
    return kept.select(key, "session_no", "t", "cnt", "total")


def session_totals(rows: DataFrame, gap_s: int, key: str = "id") -> DataFrame:
    """Bounds and statistics of every session of :func:`session_rows`."""
    g = rows.groupBy(key, "session_no").agg(
        F.min("t").alias("first"), F.max("t").alias("last"), F.sum("cnt").alias("cnt"), F.sum("total").alias("total"))
    return g.select(key, F.timestamp_seconds("first").alias("session_start"),
                    F.timestamp_seconds(F.col("last") + gap_s).alias("session_end"),
                    "cnt", "total", F.expr("total div cnt").alias("avg_count"))


def stream_session_stats(valid: DataFrame, gap_s: int = 10, key: str = "id", **kw) -> DataFrame:
    """Per key: sessions as a stream forms them (see the module text), with
    ``cnt``, ``total`` and ``avg_count``.  ``valid`` holds readings with a key,
    a value and a whole-second event time; copies (same ``order``) are removed."""
    return session_totals(session_rows(valid, gap_s, key, **kw), gap_s, key)
