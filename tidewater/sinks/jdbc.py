"""Relational database sinks through JDBC.

Rows are written per partition in batches of ``batchsize`` statements, one
connection per task.  Delivery is at least once; :func:`write_new_rows`
makes a replayed batch harmless by skipping keys the table already holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_rows(df: DataFrame, url: str, table: str, properties: dict | None = None, batchsize: int = 1000,
               column_types: str | None = None) -> None:
    """Append every row to ``table`` (created on first use with ``column_types``)."""
    w = df.write.mode("append").option("batchsize", str(batchsize))
    if column_types:
        w = w.option("createTableColumnTypes", column_types)
    w.jdbc(url, table, properties=properties or {})


def existing_keys(spark: SparkSession, url: str, table: str, key: str, properties: dict | None = None,
                  num_partitions: int = 1, lower: int | None = None, upper: int | None = None) -> DataFrame:
    """The key column already in ``table``; a numeric key can be read in parallel ranges."""
    r = spark.read.format("jdbc").option("url", url).option("dbtable", f"(SELECT {key} FROM {table}) held")
    for k, v in (properties or {}).items():
        r = r.option(k, v)
    if num_partitions > 1 and lower is not None and upper is not None:
        r = (r.option("partitionColumn", key).option("numPartitions", num_partitions)
              .option("lowerBound", lower).option("upperBound", upper))
    return r.load()


def write_new_rows(spark: SparkSession, df: DataFrame, url: str, table: str, key: str,
                   properties: dict | None = None, batchsize: int = 1000, column_types: str | None = None,
                   table_exists: bool = True) -> None:
    """Append only rows whose ``key`` the table does not hold yet, so a retried job
    or a replayed micro-batch never inserts a key twice."""
    new = df
    if table_exists:
        new = df.join(existing_keys(spark, url, table, key, properties), key, "left_anti")
    write_rows(new, url, table, properties, batchsize, column_types)


def foreach_batch_writer(url: str, table: str, key: str, properties: dict | None = None, batchsize: int = 1000):
    """A ``foreachBatch`` function that appends each micro-batch's new keys."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_new_rows(batch.sparkSession, batch, url, table, key, properties, batchsize)
    return write
