"""Values far outside the usual range of their key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.scan import Agg, running


def quartiles(df: DataFrame, key: str, value: str) -> DataFrame:
    """Per key ``q1`` and ``q3``: the smallest occurring values that a quarter and three quarters don't exceed.

    Exact: a running sum over the counts of the different values, in pieces, so
    neither a key's rows nor its values meet in one task.
    """
    held = df.groupBy(key, value).agg(F.count("*").alias("_n"))
    upto = running(held, [key], [value], [Agg("_upto", "sum", F.col("_n"))])
    rows = held.groupBy(key).agg(F.sum("_n").alias("_rows"))
    least = lambda quarters: F.min(F.when(F.col("_upto") * 4 >= F.col("_rows") * quarters, F.col(value)))
    return upto.join(rows, key).groupBy(key).agg(least(1).alias("q1"), least(3).alias("q3"))


def marked_outliers(df: DataFrame, key: str = "id", value: str = "count", reach: float = 1.5,
                    spread_by: str = "seq", pieces: int = 16) -> DataFrame:
    """The rows with ``q1``, ``q3`` and ``is_outlier``: more than ``reach`` times q3 - q1 outside of the two.

    The rows of a key meet its quartiles in ``pieces`` places, dealt by ``spread_by``,
    so that no task holds all rows of a busy key.
    """
    slack = (F.col("q3") - F.col("q1")) * reach
    outside = (F.col(value) < F.col("q1") - slack) | (F.col(value) > F.col("q3") + slack)
    piece = F.pmod(F.xxhash64(spread_by), F.lit(pieces)).cast("int")
    ranges = quartiles(df, key, value).withColumn("_piece", F.explode(F.sequence(F.lit(0), F.lit(pieces - 1))))
    return df.withColumn("_piece", piece).join(ranges, [key, "_piece"]).drop("_piece").withColumn("is_outlier", outside)
