"""From raw text lines to typed readings, with every bad line kept apart.

A line is split on a separator (trailing empty fields kept); field checks
are JVM-side Column expressions, so ingestion stays inside code
generation.  Each line ends up either in the typed output or in the
rejects with one reason, never both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.parsing import field, parse_event_time, parse_integer, split_fields

TOO_FEW_FIELDS, EMPTY_ID, BAD_COUNT, BAD_TIME = "too_few_fields", "empty_id", "bad_count", "bad_time"


def parse_reading_lines(lines: DataFrame, value: str = "value", sep: str = ",", count_type: str = "int",
                        check_time: bool = True, min_fields: int = 3) -> DataFrame:
    """Add ``id``, ``count``, ``time``, ``rt`` and ``reason`` (null for an accepted line).

    Accepted: at least ``min_fields`` fields (extra ones ignored), field 2 an
    optionally signed ASCII integer that fits ``count_type``, and, with
    ``check_time``, field 3 a strict ``yyyy-MM-dd HH:mm:ss`` UTC time.
    """
    f = split_fields(value, sep)
    d = (lines.withColumn("_f", f)
              .withColumn("id", field("_f", 0))
              .withColumn("count", parse_integer(field("_f", 1), count_type))
              .withColumn("time", field("_f", 2))
              .withColumn("rt", parse_event_time("time")))
    reason = F.when(F.size("_f") < min_fields, F.lit(TOO_FEW_FIELDS)).when(
        F.col("count").isNull(), F.lit(BAD_COUNT))
    if check_time:
        reason = reason.when(F.col("rt").isNull(), F.lit(BAD_TIME))
    return d.withColumn("reason", reason).drop("_f")


def accepted(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).drop("reason")


def rejected(parsed: DataFrame, key: str = "line_id", value: str = "value") -> DataFrame:
    """The rejects table: the line as received and why it failed."""
    cols = [key, value, "reason"] + (["arrived_at"] if "arrived_at" in parsed.columns else [])
    return parsed.where(F.col("reason").isNotNull()).select(*cols)


def parse_measure_lines(lines: DataFrame, value: str = "value", key: str = "line_id") -> tuple[DataFrame, DataFrame]:
    """``key,number,times`` lines as measures (the column ``key``, then key, wd and times), and the lines that are none.

    Empty fields at the end don't count; the number may have a fraction and an
    exponent, and white space around it.
    """
    f = split_fields(F.regexp_replace(value, r",+\z", ""))
    number = F.regexp_extract(field("_f", 1), r"^\s*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)\s*\z", 1)
    d = lines.withColumn("_f", f).withColumn("wd", F.when(F.size("_f") >= 3, number.try_cast("double")))
    good = d.where(F.col("wd").isNotNull()).select(
        key, field("_f", 0).alias("key"), "wd", field("_f", 2).alias("times"))
    return good, d.where(F.col("wd").isNull()).select(key, value)


def parse_spaced_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Space-separated ``id count [tag]`` lines: adds ``id``, ``count``, ``tag`` and ``reason``."""
    f = split_fields(value, " ")
    d = (lines.withColumn("_f", f)
              .withColumn("id", field("_f", 0))
              .withColumn("count", parse_integer(field("_f", 1), "int"))
              .withColumn("tag", field("_f", 2)))
    reason = (F.when(F.size("_f") < 2, F.lit(TOO_FEW_FIELDS))
               .when(F.col("id") == "", F.lit(EMPTY_ID))
               .when(F.col("count").isNull(), F.lit(BAD_COUNT)))
    return d.withColumn("reason", reason).drop("_f")
