"""Aggregates without windows, and word tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.parsing import split_fields


def tokens(lines: DataFrame, value: str = "value", sep: str = ",", key: str = "line_id") -> DataFrame:
    """One ``(key, pos, word, frequency=1)`` row per separated word of each line.

    Trailing separators are removed first; inner empty pieces stay words in
    their position; a line empty after that yields nothing.
    """
    import re
    trimmed = F.regexp_replace(F.col(value), re.escape(sep) + "+$", "")
    d = lines.select(key, trimmed.alias("_t")).where(F.col("_t") != "")
    return (d.select(key, F.posexplode(split_fields("_t", sep)).alias("pos", "word"))
             .select(key, (F.col("pos") + 1).cast("int").alias("pos"), "word",
                     F.lit(1).cast("long").alias("frequency")))


def word_count_sql(spark, token_rows: DataFrame, view: str = "word_tokens") -> DataFrame:
    """Register the tokens as a table and count each word's frequency with SQL."""
    token_rows.createOrReplaceTempView(view)
    return spark.sql(f"SELECT word, SUM(frequency) AS frequency FROM {view} GROUP BY word")


def count_and_sum(df: DataFrame, keys=("id",), value: str = "count") -> DataFrame:
    """Per key: number of rows and BIGINT sum of non-null ``value`` (null when none)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(value).cast("long")).alias("total"))


def sum_by_prefix(df: DataFrame, key: str, text: str, value: str, length: int) -> DataFrame:
    """Sum ``value`` per key and the first ``length`` characters of ``text``."""
    return (df.groupBy(F.col(key), F.substring(text, 1, length).alias("prefix"))
              .agg(F.sum(value).alias(f"{value}_sum")))
