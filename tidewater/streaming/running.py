"""Running values per key over a stream, computed with the batch operators.

Every micro-batch goes through :func:`tidewater.operators.scan.running`, which
spreads a hot key over many tasks, and is joined with what earlier batches left
for its keys: one row per key, stored per batch.  A replayed batch starts from
the same stored values and replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.scan import Agg, running
from tidewater.session import shared_dir

# How a key's value so far combines with that of a later part.
COMBINE = {"count": lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)), "max": F.greatest, "min": F.least}


class RunningBatches:
    """``foreachBatch`` function that writes each row with the running values of its key."""

    def __init__(self, out_dir: str, key: str, order: str, aggs: list[Agg]):
        self.out, self.key, self.order, self.aggs = out_dir, key, order, aggs

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, names = batch.sparkSession, [a.name for a in self.aggs]
        rows = running(batch, [self.key], [self.order], self.aggs)
        if batch_id:
            held = spark.read.parquet(f"{self.out}/state/batch_id={batch_id - 1}")
            before = held.select(self.key, *(F.col(n).alias(f"_{n}") for n in names))
            rows = rows.join(before, self.key, "left").withColumns(
                {a.name: COMBINE[a.kind](F.col(f"_{a.name}"), F.col(a.name)) for a in self.aggs}).drop(
                *(f"_{n}" for n in names))
        rows.write.mode("overwrite").parquet(f"{self.out}/rows/batch_id={batch_id}")
        # A running value never falls back, so a key's last value is its largest (or smallest).
        last = spark.read.parquet(f"{self.out}/rows/batch_id={batch_id}").select(self.key, *names)
        if batch_id:
            last = last.unionByName(held)
        last.groupBy(self.key).agg(*((F.min if a.kind == "min" else F.max)(a.name).alias(a.name) for a in self.aggs)
                                   ).write.mode("overwrite").parquet(f"{self.out}/state/batch_id={batch_id}")


def running_to_end(stream: DataFrame, name: str, key: str, order: str, aggs: list[Agg],
                   out: str | None = None) -> DataFrame:
    """Add running counts, maxima or minima per ``key`` to everything the stream has now.

    Rows must arrive in ``order`` across batches.  With ``out``, the folder of an
    earlier run, the stream goes on where that run stopped.
    """
    spark = stream.sparkSession
    out = out or shared_dir(spark, name)
    stream.writeStream.foreachBatch(RunningBatches(out, key, order, aggs)).option(
        "checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    return spark.read.parquet(f"{out}/rows").drop("batch_id")
