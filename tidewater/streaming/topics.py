"""Message-to-message streams: CSV readings in, JSON readings out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators import ingest
from tidewater.sinks.topics import json_value


def csv_to_json_messages(messages: DataFrame, wanted_id: str = "001", key: str = "line_id") -> DataFrame:
    """Keep CSV messages of one id and re-encode each as a compact JSON object.

    Works on a stream or a table; malformed messages are left out here and
    can be taken from :func:`quarantine`.
    """
    p = ingest.parse_reading_lines(messages, count_type="bigint", check_time=False)
    kept = ingest.accepted(p).where(F.col("id") == wanted_id)
    return kept.select(key, json_value("id", "count", "time"))


def quarantine(messages: DataFrame, key: str = "line_id") -> DataFrame:
    """Messages that do not parse as readings, with the reason."""
    p = ingest.parse_reading_lines(messages, count_type="bigint", check_time=False)
    return ingest.rejected(p, key)
