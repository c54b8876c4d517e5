"""Ranking per key, top-N, and the top-N changelog with retractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.scan import Agg, running


def top_n(df: DataFrame, n: int, key: str = "id", value: str = "count", tie: str = "seq",
          out: str = "row_num") -> DataFrame:
    """The ``n`` rows with the largest ``value`` per key, earliest ``tie`` first.

    ``dense_rank`` gives copies of one row (equal ``tie``) the same rank, and
    its filter is planned as a window group limit: each map task keeps only
    its own top ``n`` ranks per key before the shuffle, so a hot key sends
    ``n`` ranks per task rather than all of its rows.  Copies (equal in
    every column) are dropped on the small result.
    """
    w = Window.partitionBy(key).orderBy(F.col(value).desc(), F.col(tie).asc())
    ranked = df.withColumn(out, F.dense_rank().over(w)).where(F.col(out) <= n)
    return ranked.distinct().withColumn(out, F.col(out).cast("long"))


def row_number_by_value(df: DataFrame, key: str = "id", value: str = "count", tie: str = "seq",
                        out: str = "row_num", bucket=None, **kw) -> DataFrame:
    """Number each key's rows by ``value`` descending, earliest ``tie`` first.

    The position is a running row count in (value descending, tie) order, so
    it is computed piecewise and a key with many rows is not sorted in one
    task.  The piece of a row is (its negated value, its ``tie`` range).
    """
    from tidewater.operators.scan import order_buckets
    tb = bucket if bucket is not None else order_buckets(df, tie, **kw)
    d = df.withColumn("_neg", -F.col(value)).withColumn("_rb", F.struct(F.col("_neg"), tb.alias("t")))
    d = running(d, [key], ["_neg", tie], [Agg(out, "count", F.lit(1))], bucket="_rb", dedup_on=tie)
    return d.drop("_neg", "_rb")


def top2_changelog(df: DataFrame, key: str = "id", value: str = "count", tie: str = "seq",
                   payload: str = "time", bucket=None, **kw) -> DataFrame:
    """Keep the two largest-``value`` rows per key over arrival order and emit every change.

    For each row, in ``tie`` order per key, every rank in {1, 2} whose holder
    changes emits a retraction of the old holder (``is_add`` false), if any,
    and then an addition of the new one.  Folding the log gives the final
    top two.

    The holders before each row come from running maxima:
    the rank-1 holder is the running maximum of (value, -tie); the rank-2
    holder is the larger of the champion that the current rank-1 holder
    displaced and the best row that arrived after it.
    """
    from tidewater.operators.scan import order_buckets
    rank_key = F.struct(F.col(value).alias("v"), (-F.col(tie)).alias("neg"), F.col(payload).alias("p"))
    b = bucket if bucket is not None else order_buckets(df, tie, **kw)
    d = df.withColumn("_k", rank_key).withColumn("_tb", b)
    kw = {"bucket": "_tb"}
    d = running(d, [key], [tie], [Agg("_a", "max", F.col("_k"), inclusive=False),
                                  Agg("_r1", "max", F.col("_k"))], dedup_on=tie, **kw)
    d = d.withColumn("_holder", -F.col("_r1.neg")).withColumn("_champ", F.col("_holder") == F.col(tie))
    d = running(d, [key, "_holder"], [tie], [
        Agg("_prev_champ", "first", F.col("_a")),
        Agg("_seg_best", "max", F.when(~F.col("_champ"), F.col("_k"))),
    ], **kw)
    d = d.withColumn("_r2", F.greatest("_prev_champ", "_seg_best"))
    d = running(d, [key], [tie], [Agg("_b", "prev", F.col("_r2"))], **kw)

    def rec(is_add, rank, who):
        return F.struct(F.lit(is_add).alias("is_add"), F.lit(rank).alias("row_num"),
                        (-who["neg"]).alias("seq"), who["v"].alias("count"), who["p"].alias("time"))

    k, a, b = F.col("_k"), F.col("_a"), F.col("_b")
    new_top = a.isNull() | (k > a)
    new_second = ~new_top & (b.isNull() | (k > b))
    events = F.when(a.isNull(), F.array(rec(True, 1, k))).when(
        new_top, F.filter(F.array(rec(False, 1, a), rec(True, 1, k),
                                  F.when(b.isNotNull(), rec(False, 2, b)), rec(True, 2, a)),
                          lambda x: x.isNotNull())
    ).when(new_second, F.filter(F.array(F.when(b.isNotNull(), rec(False, 2, b)), rec(True, 2, k)),
                                lambda x: x.isNotNull())
    ).otherwise(F.array())
    out = d.drop("_tb").select(F.col(tie).alias("change_seq"), F.col(key).alias("_key"), F.explode(events).alias("e"))
    return out.select("change_seq", "e.is_add", F.col("e.row_num").cast("int").alias("row_num"),
                      F.col("_key").alias(key), "e.seq", "e.count", "e.time")
