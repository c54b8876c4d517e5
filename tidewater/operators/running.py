"""One output row per input row: running results per key in arrival order.

All of these are prefix aggregates over ``seq`` and run through
:func:`tidewater.operators.scan.running`, which spreads a key's history over
bounded pieces.  Redelivered copies (same ``seq``) are removed inside that
same partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.scan import Agg, order_buckets, running


def running_row_count(df: DataFrame, keys=("id",), order: str = "seq", out: str = "running_count",
                      **kw) -> DataFrame:
    """Number each key's rows 1, 2, 3, ... in ``order`` (rows, not values)."""
    return running(df, list(keys), [order], [Agg(out, "count", F.lit(1))], dedup_on=order, **kw)


def running_sum(df: DataFrame, value: str, keys=("id",), order: str = "seq", out: str = "running_total",
                **kw) -> DataFrame:
    """BIGINT running sum of ``value`` per key."""
    return running(df, list(keys), [order], [Agg(out, "sum", F.col(value).cast("long"))], dedup_on=order, **kw)


def rolling_max_latest(df: DataFrame, keys=("id",), order: str = "seq", **kw) -> DataFrame:
    """Per row: the key's largest ``count`` and greatest ``time`` so far.

    ``time`` is strict ``yyyy-MM-dd HH:mm:ss`` text, whose text order is its
    time order, so the greatest text is the latest time.
    """
    return running(df, list(keys), [order], [
        Agg("max_count", "max", F.col("count")),
        Agg("latest_time", "max", F.col("time")),
    ], dedup_on=order, **kw)


def rolling_max_first_fields(df: DataFrame, keys=("id",), order: str = "seq", **kw) -> DataFrame:
    """Per row: the running maximum ``count``; other fields from the key's first row."""
    return running(df, list(keys), [order], [
        Agg("max_count", "max", F.col("count")),
        Agg("first_time", "first", F.col("time")),
    ], dedup_on=order, **kw)


def rolling_max_by_row(df: DataFrame, keys=("id",), order: str = "seq", **kw) -> DataFrame:
    """Per row: the whole earlier-or-current row holding the largest ``count``;
    the earliest row wins ties (the negated order breaks them)."""
    best = F.struct(F.col("count").alias("c"), (-F.col(order)).alias("neg"), F.col("time").alias("t"))
    d = running(df, list(keys), [order], [Agg("_best", "max", best)], dedup_on=order, **kw)
    return (d.withColumn("max_seq", -F.col("_best.neg")).withColumn("max_count", F.col("_best.c"))
             .withColumn("max_time", F.col("_best.t")).drop("_best"))


def previous_lookups(df: DataFrame, key: str = "id", value: str = "count", stamp: str = "time",
                     order: str = "seq", **kw) -> DataFrame:
    """Per row: the key's previous ``value``, and the ``stamp`` of the key's latest
    earlier row with the same ``value``.  The two lookups are keyed apart, so a
    key text never collides with a value."""
    d = running(df, [key], [order], [Agg("prev_count", "prev", F.col(value))], dedup_on=order, **kw)
    return running(d, [key, value], [order], [Agg("prev_time_same_count", "prev", F.col(stamp))], **kw)


def running_count_ttl(df: DataFrame, ttl_s: float = 5.0, key: str = "id", order: str = "seq",
                      clock: str = "arrived_at", out: str = "running_count", bucket=None, **kw) -> DataFrame:
    """Running row count per key whose state expires ``ttl_s`` after its last write.

    The count restarts at 1 when the gap in ``clock`` to the key's previous
    row reaches the TTL; expired state is never returned.
    """
    d = df.withColumn("_ttl_b", bucket if bucket is not None else order_buckets(df, order, **kw))
    d = running(d, [key], [order], [Agg("_rn", "count", F.lit(1)), Agg("_prev_clock", "prev", F.col(clock))],
                bucket="_ttl_b", dedup_on=order)
    ttl_us = int(round(ttl_s * 1_000_000))
    restart = F.col("_prev_clock").isNull() | (
        F.unix_micros(clock) - F.unix_micros("_prev_clock") >= F.lit(ttl_us))
    d = d.withColumn("_restart_at", F.when(restart, F.col("_rn")))
    d = running(d, [key], [order], [Agg("_last_restart", "max", F.col("_restart_at"))], bucket="_ttl_b")
    return (d.withColumn(out, F.col("_rn") - F.col("_last_restart") + 1)
             .drop("_rn", "_prev_clock", "_restart_at", "_last_restart", "_ttl_b"))


def key_history(df: DataFrame, entry, key: str = "id", order: str = "seq",
                rows_per_bucket: int | None = None, bucket=None) -> DataFrame:
    """Per key: all entries in ``order`` as one array, with their number and the last order value.

    Entries are first gathered and sorted per (key, bucket of ``order``) in
    parallel, then the sorted pieces are concatenated in bucket order.
    Repeated deliveries sit next to each other once sorted and are dropped
    in one linear pass.
    """
    kw = {"rows_per_bucket": rows_per_bucket} if rows_per_bucket else {}
    b = bucket if bucket is not None else order_buckets(df, order, **kw)
    items = F.sort_array(F.collect_list(F.struct(F.col(order).alias("o"), entry.alias("e"))))
    pieces = (df.withColumn("_b", b)
                .groupBy(key, "_b")
                .agg(items.alias("_s"))
                .withColumn("_p", F.filter("_s", lambda x, i: (i == 0) | (x["o"] != F.col("_s")[i - 1]["o"])))
                .drop("_s"))
    g = pieces.groupBy(key).agg(F.array_sort(F.collect_list(F.struct(F.col("_b"), F.col("_p")))).alias("_ps"))
    flat = F.flatten(F.transform("_ps", lambda x: x["_p"]))
    return (g.withColumn("_all", flat)
             .select(key, F.transform("_all", lambda x: x["e"]).alias("history"),
                     F.size("_all").cast("long").alias("n"),
                     F.element_at("_all", -1)["o"].alias("last_seq")))
