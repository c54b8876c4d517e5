"""Group windows: tumbling, sliding, session and count windows.

Windows are ``[start, end)`` and fixed windows align to the epoch plus an
offset.  Every aggregate here is a built-in, so Spark runs it as a partial
aggregate before the shuffle and a final aggregate after it; a hot key costs
one pre-aggregated row per map task, not its raw rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.parsing import add_seconds, int_div, window_start
from tidewater.operators.scan import Agg, dealt, order_buckets, running


def assign_tumbling(df: DataFrame, time_col: str, size_s: float, offset_s: float = 0.0,
                    start: str = "window_start", end: str = "window_end") -> DataFrame:
    """Add the bounds of the one tumbling window holding ``time_col``."""
    return (df.withColumn(start, window_start(time_col, size_s, offset_s))
              .withColumn(end, add_seconds(start, size_s)))


def assign_sliding(df: DataFrame, time_col: str, size_s: float, slide_s: float, offset_s: float = 0.0,
                   start: str = "window_start", end: str = "window_end") -> DataFrame:
    """One row per sliding window ``[k*slide + offset, ... + size)`` holding ``time_col``."""
    n = math.ceil(size_s / slide_s)
    latest = window_start(time_col, slide_s, offset_s)
    slide_us = int(round(slide_s * 1_000_000))
    k = F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    d = df.withColumn("_k", k).withColumn(
        start, F.timestamp_micros(F.unix_micros(latest) - F.col("_k") * F.lit(slide_us)))
    d = d.withColumn(end, add_seconds(start, size_s))
    return d.where(F.col(time_col) < F.col(end)).drop("_k")


def stats_columns(value: str = "count") -> list[Column]:
    """Count, BIGINT sum and integer average (truncated toward zero) of ``value``."""
    return [F.count(F.lit(1)).alias("cnt"), F.sum(F.col(value).cast("long")).alias("total")]


def window_stats(df: DataFrame, keys: list[str], start: str = "window_start", end: str = "window_end",
                 value: str = "count", order: tuple[str, ...] = ("cnt", "total", "avg_count")) -> DataFrame:
    """Per key and window: ``cnt``, ``total`` and ``avg_count = total div cnt``."""
    g = df.groupBy(*keys, start, end).agg(*stats_columns(value))
    g = g.withColumn("avg_count", int_div("total", "cnt"))
    return g.select(*keys, start, end, *order)


def tumbling_stats(df: DataFrame, keys: list[str], time_col: str, size_s: float, offset_s: float = 0.0,
                   order: tuple[str, ...] = ("cnt", "total", "avg_count")) -> DataFrame:
    return window_stats(assign_tumbling(df, time_col, size_s, offset_s), keys, order=order)


def sliding_stats(df: DataFrame, keys: list[str], time_col: str, size_s: float, slide_s: float,
                  order: tuple[str, ...] = ("cnt", "total", "avg_count")) -> DataFrame:
    return window_stats(assign_sliding(df, time_col, size_s, slide_s), keys, order=order)


def time_buckets(df: DataFrame, time_col: str, rows_per_bucket: int | None = None) -> Column:
    """Event-time buckets for :func:`session_stats`, sized from ``df`` (read it raw, so
    the sizing pass does not recompute a derived plan).  Any bucketing that
    rises with time is correct; sizing only balances the pieces."""
    kw = {"rows_per_bucket": rows_per_bucket} if rows_per_bucket else {}
    if time_col not in df.columns:
        from tidewater.functions.parsing import parse_event_time
        df = df.select(parse_event_time("time").alias(time_col))
    return order_buckets(df, time_col, **kw)


def session_stats(df: DataFrame, keys: list[str], time_col: str, gap_s: float, value: str = "count",
                  dedup_on: str | None = "seq", order: tuple[str, ...] = ("cnt", "total", "avg_count"),
                  rows_per_bucket: int | None = None, bucket=None, tie: str = "seq", tasks: int | None = None) -> DataFrame:
    """Per key and session: bounds ``[first time, last time + gap)`` and the stats.

    A new session starts when ``time_col`` exceeds the key's previous event time by
    more than ``gap_s`` (exactly the gap stays).  ``bucket`` must be non-decreasing
    in ``time_col`` (see :func:`time_buckets`).  Sessions are formed within each
    key's buckets, so a key with a very long history is spread over many tasks.
    Only the first and last one of a bucket can go on in another, and only these
    come together per key.  The rows are dealt to ``tasks`` tasks (see
    :func:`~tidewater.operators.scan.even_tasks`), by default to as many as Spark chooses.
    """
    gap = F.lit(int(round(gap_s * 1_000_000)))
    if bucket is None:
        kw = {"rows_per_bucket": rows_per_bucket} if rows_per_bucket else {}
        bucket = order_buckets(df, time_col, **kw)
    in_order = Window.partitionBy(*keys, "_bucket").orderBy("_t", "_tie")
    # A copy has its original's time: it starts no session, and counts for nothing.
    delivery = "_tie" if dedup_on == tie else "_delivery"
    copy = F.lit(False) if dedup_on is None else F.coalesce(
        F.lag(delivery).over(in_order) == F.col(delivery), F.lit(False))
    rows = df.withColumn("_bucket", bucket).select(
        *keys, "_bucket", F.unix_micros(time_col).alias("_t"), F.col(tie).alias("_tie"),
        F.col(value).cast("long").alias("_value"), *([] if dedup_on in (None, tie) else [F.col(dedup_on).alias("_delivery")]))
    rows = dealt(rows, tasks, *keys, "_bucket").withColumns({
        "_new": F.coalesce(F.col("_t") - F.lag("_t").over(in_order) > gap, F.lit(True)).cast("int"),
        "_ends": F.lead("_t").over(in_order).isNull(), "_copy": copy})
    parts = rows.withColumn("_no", F.sum("_new").over(in_order)).groupBy(*keys, "_bucket", "_no").agg(
        F.min("_t").alias("_first"), F.max("_t").alias("_last"), F.max("_ends").alias("_ends"),
        F.count(F.when(~F.col("_copy"), 1)).alias("cnt"), F.sum(F.when(~F.col("_copy"), F.col("_value"))).alias("total"))
    parts = parts.withColumn("_within", F.when((F.col("_no") > 1) & ~F.col("_ends"), F.col("_bucket")))
    in_order = Window.partitionBy(*keys, "_within").orderBy("_first")
    parts = dealt(parts, tasks, *keys, "_within").withColumn("_new", F.coalesce(F.col("_first") - F.lag("_last").over(in_order) > gap, F.lit(True)).cast("int"))
    g = parts.withColumn("_no", F.sum("_new").over(in_order)).groupBy(*keys, "_within", "_no").agg(
        F.timestamp_micros(F.min("_first")).alias("session_start"),
        F.timestamp_micros(F.max("_last") + gap).alias("session_end"),
        F.sum("cnt").alias("cnt"), F.sum("total").alias("total"))
    return g.withColumn("avg_count", int_div("total", "cnt")).select(*keys, "session_start", "session_end", *order)


def count_windows(df: DataFrame, keys: list[str], n: int, order: str = "seq", value: str = "count",
                  dedup_on: str | None = "seq", rows_per_bucket: int | None = None, bucket=None) -> DataFrame:
    """Consecutive groups of ``n`` rows per key in ``order``; only full groups are emitted."""
    kw = {"rows_per_bucket": rows_per_bucket} if rows_per_bucket else {}
    if bucket is not None:
        kw["bucket"] = bucket
    d = running(df, keys, [order], [Agg("_rn", "count", F.lit(1))], dedup_on=dedup_on, **kw)
    d = d.withColumn("group_no", F.floor((F.col("_rn") - 1) / F.lit(n)).cast("long") + 1)
    g = d.groupBy(*keys, "group_no").agg(
        F.count(F.lit(1)).alias("_n"), F.min(order).alias("first_seq"), F.max(order).alias("last_seq"),
        F.sum(F.col(value).cast("long")).alias("total"))
    return g.where(F.col("_n") == n).select(*keys, "group_no", "first_seq", "last_seq", "total")
