"""Preparing readings: one row per delivery, event time, validity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.parsing import parse_event_time


def one_per_delivery(df: DataFrame) -> DataFrame:
    """Keep one row per delivery.

    Rows repeating a delivery number are copies equal in every column, so a
    ``distinct`` over the columns kept so far removes exactly the copies.
    Unlike ``dropDuplicates([key])``, whose ``first()`` buffers for text
    columns force a sort-based aggregate, a distinct is a hash aggregate
    with a map-side partial step.  The shuffle hashes the delivery number
    together with the other columns, so a hot sensor id does not skew it.
    Project the needed columns first so that only those are shuffled.
    """
    return df.distinct()


def with_event_time(df: DataFrame, time_col: str = "time", out: str = "rt") -> DataFrame:
    """Add the strictly parsed UTC event time (null where the text does not parse)."""
    return df.withColumn(out, parse_event_time(time_col))


def valid_readings(df: DataFrame) -> DataFrame:
    """Readings with an id, a count and a strictly parsed event time ``rt``.

    Copies are not removed here; operators that shuffle by id remove them
    inside their own partitioning, the rest call :func:`one_per_delivery`.
    """
    return (with_event_time(df)
            .where(F.col("id").isNotNull() & F.col("count").isNotNull() & F.col("rt").isNotNull()))


def with_time_attributes(df: DataFrame, time_col: str = "time", event: str = "rt",
                         processing: str = "pt") -> DataFrame:
    """Add the event time (strictly parsed) and the processing time (the clock when
    the row is processed; on a stream, the micro-batch time)."""
    return with_event_time(df, time_col, event).withColumn(processing, F.current_timestamp())
