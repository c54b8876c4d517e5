"""Copies of a delivery that come again in a later micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def new_deliveries(batch: DataFrame, batch_id: int, folder: str, key: str = "seq") -> DataFrame:
    """The rows of a micro-batch whose ``key`` no earlier batch had.

    They are stored under ``folder`` and read from there, so the stream's source
    is read once, whatever follows.  Later batches look for copies among the
    stored rows in their own range of keys, which are few where rows arrive in
    order.  A replayed batch replaces its rows.  Copies within the batch stay.
    """
    spark, rows = batch.sparkSession, batch
    if batch_id:
        low, high = batch.agg(F.min(key), F.max(key)).first()
        earlier = spark.read.schema(f"{key} long, batch_id int").parquet(folder).where(
            (F.col("batch_id") < batch_id) & F.col(key).between(low, high))
        rows = batch.join(earlier.select(key), key, "left_anti").select(*batch.columns)
    rows.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")
    return spark.read.schema(batch.schema).parquet(f"{folder}/batch_id={batch_id}")
