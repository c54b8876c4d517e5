"""Stored Parquet tables and their fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Typed reading as a connector table delivers it (count is BIGINT there).
READINGS_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("count", T.LongType()),
    T.StructField("time", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
])

READING_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("value", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
])

WORD_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("value", T.StringType()),
])

ORDER_EVENTS_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("product", T.StringType()),
    T.StructField("amount", T.IntegerType()),
    T.StructField("order_time", T.TimestampType()),
])

MEASURES_SCHEMA = T.StructType([
    T.StructField("measure_id", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("wd", T.DoubleType()),
    T.StructField("times", T.StringType()),
])

_BROKER_TEXT = [
    "id", "broker_code", "broker_name", "broker_type", "broker_phone", "broker_sex",
    "broker_age", "broker_email", "score", "level", "create_time", "update_time",
    "del_status", "check_status", "register_source", "province_id", "province_name",
    "region_id", "region_name", "city_id", "city_name", "dw_day",
]
BROKER_EVENTS_SCHEMA = T.StructType(
    [T.StructField("event_id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in _BROKER_TEXT]
    + [T.StructField("count", T.IntegerType())]
)

SCHEMAS = {
    "readings": READINGS_SCHEMA,
    "reading_lines": READING_LINES_SCHEMA,
    "word_lines": WORD_LINES_SCHEMA,
    "order_events": ORDER_EVENTS_SCHEMA,
    "measures": MEASURES_SCHEMA,
    "broker_events": BROKER_EVENTS_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a stored table with its declared schema (never inferred)."""
    schema = SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(base_dir, name))


def stream_table(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a stored table as a stream of newly arriving Parquet files."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Written as a pattern, the path may be a folder of files or a single file.
    return reader.parquet(f"{base_dir.rstrip('/')}/{name}.parque[t]")
