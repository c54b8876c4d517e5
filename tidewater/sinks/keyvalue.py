"""Key-value hash sinks (for example a Redis-style ``HSET name field value``).

The client is supplied by the caller as a factory, so this module needs no
client library; each task opens one client and writes its rows.  Only the
last value per field is written from each batch, which makes a replayed
batch rewrite the same values.  Without such a store, a hash can be kept as
a table on shared storage (:func:`foreach_batch_table`).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def last_per_field(df: DataFrame, field: str, value: str, order: str) -> DataFrame:
    """The value of the latest ``order`` per field (what last-write-wins leaves behind)."""
    return df.groupBy(field).agg(F.max_by(value, order).alias(value))


def write_hash(df: DataFrame, name: str, client_factory: Callable, field: str = "field", value: str = "value") -> None:
    """``HSET name field value`` for every row, one client per partition."""
    def write_partition(rows):
        client = client_factory()
        try:
            for r in rows:
                client.hset(name, r[field], r[value])
        finally:
            close = getattr(client, "close", None)
            if close:
                close()

    df.select(field, value).foreachPartition(write_partition)


def foreach_batch_hash(name: str, client_factory: Callable, field: str = "field", value: str = "value"):
    """A ``foreachBatch`` function for a stream of (field, value) updates."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_hash(batch, name, client_factory, field, value)
    return write


def foreach_batch_table(folder: str, name: str):
    """A ``foreachBatch`` function that sets fields of the hash ``name`` kept under ``folder``; a
    replayed batch replaces what it wrote."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select("field", "value").write.mode("overwrite").parquet(f"{folder}/{name}/batch_id={batch_id}")
    return write


def hash_content(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """All fields of a hash kept by :func:`foreach_batch_table`, each with the value written last."""
    writes = spark.read.schema("field string, value string, batch_id long").parquet(f"{folder}/{name}")
    return last_per_field(writes, "field", "value", "batch_id")
