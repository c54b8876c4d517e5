"""Message topics: CSV messages in, JSON messages out.

The Kafka data source is not bundled with Spark; where it is on the
classpath, :func:`read_topic` and :func:`write_topic` use it.  Any stream
with a ``value`` column (for example a folder of files) can stand in for a
topic, since the operators only look at ``value``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_topic(spark: SparkSession, servers: str, topic: str, starting: str = "earliest") -> DataFrame:
    """Subscribe to a topic; returns ``key``, ``value`` (as text), ``offset`` and ``timestamp``."""
    return (spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", servers).option("subscribe", topic)
            .option("startingOffsets", starting).load()
            .select(F.col("key").cast("string"), F.col("value").cast("string"), "offset", "timestamp"))


def json_value(*cols: str) -> Column:
    """Compact JSON object of the columns in order, nulls written as ``null``."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).alias("value")


def write_topic(df: DataFrame, servers: str, topic: str, checkpoint: str):
    """Publish the ``value`` column (and ``key`` if present) to a topic, resuming from ``checkpoint``."""
    return (df.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("topic", topic).option("checkpointLocation", checkpoint).start())
