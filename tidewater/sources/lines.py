"""Line sources: text files, sockets and message topics, as tables or streams.

Every reader returns one ``value`` text column (plus whatever ordering
column the transport offers); typing happens in
:mod:`tidewater.operators.ingest`, the same way for every source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """A text file or folder as one row per line (``value``)."""
    return spark.read.text(path)


def stream_lines(spark: SparkSession, fmt: str = "text", path: str | None = None, **options) -> DataFrame:
    """An unbounded stream of lines.

    ``fmt="text"`` watches a folder for new files (the scalable choice);
    ``fmt="kafka"`` subscribes to a topic (``kafka.bootstrap.servers`` and
    ``subscribe`` options) and returns its payload as text; ``fmt="socket"``
    (``host``, ``port``) exists for local experiments only.
    """
    reader = spark.readStream.format(fmt)
    for k, v in options.items():
        reader = reader.option(k, v)
    df = reader.load(path) if path else reader.load()
    if fmt == "kafka":
        return df.select(F.col("value").cast("string").alias("value"), "offset", "timestamp")
    return df


def from_rows(spark: SparkSession, rows, schema: T.StructType | str) -> DataFrame:
    """Literal rows with a declared schema (never inferred)."""
    return spark.createDataFrame(rows, schema)


def csv_messages(messages: DataFrame, schema: T.StructType | str, value: str = "value") -> DataFrame:
    """Parse CSV text messages (for example a topic's payload) with a declared schema."""
    s = schema if isinstance(schema, str) else schema.simpleString()[len("struct<"):-1].replace(":", " ")
    parsed = F.from_csv(F.col(value), s, {"mode": "PERMISSIVE", "ignoreLeadingWhiteSpace": "false",
                                          "ignoreTrailingWhiteSpace": "false"})
    return messages.withColumn("_m", parsed).select("*", "_m.*").drop("_m")
