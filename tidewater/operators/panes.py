"""Sliding windows that overlap many times, from totals per slide.

Rows are first summed per pane, a stretch of time as long as the slide.  As the
window moves on, its total changes only where a pane enters or leaves, so two
events per pane and a running sum describe all windows, however many of them
hold a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.scan import Agg, running


def window_stretches(df: DataFrame, key: str, time_col: str, size_s: int, slide_s: int, value: str) -> DataFrame:
    """Stretches of neighbouring windows that hold the same rows of a key.

    Per stretch: ``first`` and ``last`` window (as multiples of the slide since
    the epoch), ``n`` rows and their ``total``.  Windows without rows are left
    out.  ``size_s`` must be a multiple of ``slide_s``; the key must not be null.
    """
    if size_s % slide_s:
        raise ValueError("the size must be a multiple of the slide")
    pane = F.floor(F.unix_micros(time_col) / (slide_s * 1_000_000)).cast("long")
    panes = df.groupBy(key, pane.alias("_pane")).agg(
        F.count("*").alias("_n"), F.sum(F.col(value).cast("long")).alias("_total"))
    enters = F.struct((F.col("_pane") - (size_s // slide_s - 1)).alias("_at"), F.col("_n"), F.col("_total"))
    leaves = F.struct((F.col("_pane") + 1).alias("_at"), (-F.col("_n")).alias("_n"), (-F.col("_total")).alias("_total"))
    events = panes.select(key, F.explode(F.array(enters, leaves)).alias("_e")).groupBy(key, "_e._at").agg(
        F.sum("_e._n").alias("_n"), F.sum("_e._total").alias("_total"))
    moved = running(events, [key], ["_at"], [
        Agg("n", "sum", F.col("_n"), inclusive=False), Agg("total", "sum", F.col("_total"), inclusive=False),
        Agg("first", "prev", F.col("_at"))])
    return moved.filter("n > 0").select(key, "first", (F.col("_at") - 1).alias("last"), "n", "total")


def bounds(window: Column, size_s: int, slide_s: int) -> tuple[Column, Column]:
    """Start and end of a window given as a multiple of the slide."""
    start = window * (slide_s * 1_000_000)
    return F.timestamp_micros(start).alias("window_start"), F.timestamp_micros(
        start + size_s * 1_000_000).alias("window_end")


def best_window(df: DataFrame, key: str, time_col: str, size_s: int, slide_s: int, value: str) -> DataFrame:
    """Per key the window with the largest total of ``value``, the earliest on ties, with its ``n`` and ``total``."""
    stretches = window_stretches(df, key, time_col, size_s, slide_s, value)
    best = stretches.groupBy(key).agg(F.max(F.struct("total", (-F.col("first")).alias("back"), "n")).alias("b"))
    return best.select(key, *bounds(-F.col("b.back"), size_s, slide_s), "b.n", "b.total")
