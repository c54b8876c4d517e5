"""Running aggregates per key in an explicit order, split into bounded pieces.

A running aggregate ("for every row, the key's count / sum / maximum so
far") is a window function ``partitionBy(keys).orderBy(order)``.  Written
that way, every row of a key goes through one task, so a key holding a
third of the table would hold a third of the table in one task, and a
running value over *all* keys (the shared watermark) would put the whole
table in one task.

:func:`running` splits the order axis into contiguous buckets of bounded
size, computes the aggregate inside each ``(key, bucket)`` piece, and then
adds what all earlier buckets of the same key contribute.  Those per-bucket
totals form a small table (one row per non-empty ``(key, bucket)``) whose
own running value is cheap.  The result equals the single-window answer for
associative aggregates (count, sum, max, min, first, previous value).

Rows repeated with the same order value and identical content (redelivered
copies) can be removed inside the same partitioning, which saves the
separate shuffle a ``dropDuplicates`` would need.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Default number of rows per bucket along the order axis; it bounds the
# size of the largest window partition regardless of key skew.  A session
# can change it with the setting below.
DEFAULT_ROWS_PER_BUCKET = 2_000_000
ROWS_PER_BUCKET_CONF = "tidewater.scan.rowsPerBucket"

# Rows that a task sorts at a time, where a job deals them out by number.
ROWS_PER_TASK = 500_000

_BUCKET = "_scan_bucket"


@dataclass(frozen=True)
class Agg:
    """One running value.

    kind: ``count`` (non-null values), ``sum``, ``max``, ``min``,
    ``first`` (value at the key's first row) or ``prev`` (value at the
    key's immediately preceding row).  ``inclusive`` controls whether the
    current row takes part (``prev`` is always exclusive).
    """

    name: str
    kind: str
    expr: Column
    inclusive: bool = True


def _as_long(c: Column, dtype: str) -> Column:
    if dtype in ("timestamp", "timestamp_ntz"):
        return F.unix_micros(c.cast("timestamp"))
    return c.cast("long")


def order_buckets(df: DataFrame, order_col: str, rows_per_bucket: int | None = None) -> Column:
    """A bucket column that cuts ``order_col`` into contiguous ranges of about
    ``rows_per_bucket`` rows each.

    The ranges are sized from the row count and from quantiles that halve the
    rest towards both ends, down to one bucket's share.  A few values far off
    (a reading dated centuries ahead) thus widen only the outermost range.
    The bucket of a row depends on the row alone, so recomputing any part of
    a job after a lost executor gives the same buckets.
    """
    if rows_per_bucket is None:
        rows_per_bucket = int(df.sparkSession.conf.get(ROWS_PER_BUCKET_CONF, str(DEFAULT_ROWS_PER_BUCKET)))
    dtype = dict(df.dtypes)[order_col]
    v = _as_long(F.col(order_col), dtype)
    row = df.agg(F.min(v).alias("lo"), F.max(v).alias("hi"), F.count(v).alias("n")).first()
    lo, hi, n = row["lo"], row["hi"], row["n"]
    if not n:
        return F.lit(0).cast("long")
    buckets = max(1, math.ceil(n / max(1, rows_per_bucket)))
    if buckets == 1:
        return F.floor((v - F.lit(lo)) / F.lit(hi - lo + 1)).cast("long")
    halvings = range(1, min(16, math.ceil(math.log2(buckets)) + 1) + 1)
    shares = sorted({2.0 ** -k for k in halvings} | {1 - 2.0 ** -k for k in halvings})
    marks = df.agg(F.percentile_approx(v, shares, 100_000)).first()[0]
    bucket, first = F.lit(0).cast("long"), 0
    for low, high, share in zip([lo, *marks], [*marks, hi + 1], [b - a for a, b in zip([0, *shares], [*shares, 1])]):
        if high > low:
            width = max(1, math.ceil((high - low) / math.ceil(share * buckets)))
            place = F.floor((v - F.lit(low)) / F.lit(width)) if width > 1 else v - F.lit(low)
            bucket = F.when(v >= low, place.cast("long") + first).otherwise(bucket)
            first += (high - low - 1) // width + 1
    return bucket


def even_tasks(df: DataFrame) -> int:
    """Tasks for the rows of ``df``: as many that each has a bounded share, however large the table is."""
    return max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(df.count() / ROWS_PER_TASK))


def dealt(df: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    """The rows dealt to ``tasks`` tasks by ``keys``; without a number, Spark shuffles them when it needs to."""
    return df.repartition(tasks, *keys) if tasks else df


def running(df: DataFrame, keys: list[str], order: list[str], aggs: list[Agg],
            bucket: Column | str | None = None, dedup_on: str | None = None,
            rows_per_bucket: int | None = None) -> DataFrame:
    """Add running aggregates per ``keys`` in ``order`` (ascending).

    ``keys`` must not be null (filter them first); an empty list means one
    running value over the whole table.  ``bucket`` must be non-decreasing
    along ``order``; by default it is derived from the first order column.
    Passing the name of an existing bucket column keeps that column, and
    lets consecutive calls with the same keys and bucket share one shuffle.
    With ``dedup_on``, rows repeating that column's value (copies of one
    delivery) are reduced to one before anything is counted.
    """
    if isinstance(bucket, str):
        bname, d = bucket, df
    else:
        if bucket is None:
            bucket = order_buckets(df, order[0], rows_per_bucket)
        bname, d = _BUCKET, df.withColumn(_BUCKET, bucket)
    part = [*keys, bname]
    w_local = Window.partitionBy(*part).orderBy(*order)
    rows = d
    if dedup_on is not None:
        d = (d.withColumn("_scan_prev_id", F.lag(dedup_on, 1).over(w_local))
             .where(F.col("_scan_prev_id").isNull() | (F.col("_scan_prev_id") != F.col(dedup_on)))
             .drop("_scan_prev_id"))

    upto_cur = w_local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    upto_prev = w_local.rowsBetween(Window.unboundedPreceding, -1)
    order_key = F.struct(*[F.col(c) for c in order])

    # Without keys there is one total a piece, so few rows are joined.  Copies change no
    # largest or smallest value, so those totals come straight from the rows, unsorted.
    unsorted = not keys and all(a.kind in ("max", "min") for a in aggs)
    local_cols, total_cols = {}, {}
    for a in aggs:
        frame = upto_cur if a.inclusive else upto_prev
        ln, tn = f"_l_{a.name}", f"_t_{a.name}"
        if a.kind == "count":
            local_cols[ln] = F.count(a.expr).over(frame)
            total_cols[tn] = F.count(a.expr)
        elif a.kind == "sum":
            local_cols[ln] = F.sum(a.expr).over(frame)
            total_cols[tn] = F.sum(a.expr)
        elif a.kind == "max":
            local_cols[ln] = F.max(a.expr).over(frame)
            total_cols[tn] = F.max(a.expr)
        elif a.kind == "min":
            local_cols[ln] = F.min(a.expr).over(frame)
            total_cols[tn] = F.min(a.expr)
        elif a.kind == "first":
            local_cols[ln] = F.first(a.expr).over(upto_cur)
            total_cols[tn] = F.min_by(a.expr, order_key)
        elif a.kind == "prev":
            local_cols[ln] = F.lag(a.expr, 1).over(w_local)
            total_cols[tn] = F.max_by(a.expr, order_key)
        else:
            raise ValueError(f"unknown running aggregate {a.kind!r}")
    local_cols["_scan_rn"] = F.row_number().over(w_local)
    local = d.withColumns(local_cols)

    totals = (rows if unsorted else local).groupBy(*part).agg(*[c.alias(n) for n, c in total_cols.items()])
    w_b = Window.partitionBy(*keys).orderBy(bname) if keys else Window.orderBy(bname)
    before = w_b.rowsBetween(Window.unboundedPreceding, -1)
    off_cols = {"_o_has_prev": F.count(F.lit(1)).over(before) > 0}
    for a in aggs:
        tn, on = f"_t_{a.name}", f"_o_{a.name}"
        if a.kind in ("count", "sum"):
            off_cols[on] = F.sum(tn).over(before)
        elif a.kind == "max":
            off_cols[on] = F.max(tn).over(before)
        elif a.kind == "min":
            off_cols[on] = F.min(tn).over(before)
        elif a.kind == "first":
            off_cols[on] = F.first(tn).over(before)
        elif a.kind == "prev":
            off_cols[on] = F.lag(tn, 1).over(w_b)
    offsets = totals.withColumns(off_cols).select(*part, *off_cols.keys())

    joined = local.join(offsets if keys else F.broadcast(offsets), on=part, how="left")
    out = {}
    for a in aggs:
        ln, on = F.col(f"_l_{a.name}"), F.col(f"_o_{a.name}")
        if a.kind == "count":
            out[a.name] = ln + F.coalesce(on, F.lit(0))
        elif a.kind == "sum":
            out[a.name] = F.when(ln.isNull(), on).when(on.isNull(), ln).otherwise(ln + on)
        elif a.kind == "max":
            out[a.name] = F.greatest(ln, on)
        elif a.kind == "min":
            out[a.name] = F.least(ln, on)
        elif a.kind == "first":
            out[a.name] = F.when(F.col("_o_has_prev"), on).otherwise(ln)
        elif a.kind == "prev":
            out[a.name] = F.when(F.col("_scan_rn") == 1, on).otherwise(ln)
    drop = [c for c in joined.columns if c.startswith(("_l_", "_o_", "_scan_"))]
    return joined.withColumns(out).drop(*drop)
