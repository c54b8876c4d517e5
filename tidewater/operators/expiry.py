"""What is still alive of a key's recent rows, when every entry expires on its own.

Each row opens an entry and, ``ttl`` later, ends it.  Laid out as events in time
order, the live entries at any row are a running sum, which
:func:`tidewater.operators.scan.running` computes piece by piece, so a key with
a third of all rows is spread over many tasks and no task holds its entries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.scan import Agg, order_buckets, running


def live_entries(df: DataFrame, ttl_s: float, key: str = "id", value: str = "count", order: str = "seq",
                 clock: str = "arrived_at") -> DataFrame:
    """Per row: ``order``, ``key``, ``readings_n`` and ``counts_n``, its key's live rows and their different values.

    Live are the row itself and the rows before it whose ``clock`` lies less than
    ``ttl_s`` back.  A value that is written again lives on from then.  ``clock``
    must not fall as ``order`` rises; key and value must not be null.
    """
    ttl = int(round(ttl_s * 1_000_000))
    rows = df.select(key, value, order, F.unix_micros(clock).alias("_at"), (-F.col(order)).alias("_back"))
    # Read backwards, the row before is the next one with the same value.
    following = running(rows, [key, value], ["_back"], [Agg("_next", "prev", F.struct("_at", order))],
                        bucket=order_buckets(rows, "_back"), dedup_on="_back")
    renewed = F.coalesce(F.col("_next._at") < F.col("_at") + ttl, F.lit(False))

    def event(at, phase, place, step, entries, values):
        # In order: what expires at this moment, then each row, after the entry that it renews.
        return F.struct(at.alias("_at"), F.lit(phase).alias("_phase"), place.alias(order), F.lit(step).alias("_step"),
                        F.lit(entries).alias("_entries"), values.cast("int").alias("_values"))

    events = F.array_compact(F.array(
        event(F.col("_at"), 1, F.col(order), 1, 1, F.lit(1)),
        event(F.col("_at") + ttl, 0, F.col(order), 0, -1, F.when(renewed, 0).otherwise(-1)),
        F.when(renewed, event(F.col("_next._at"), 1, F.col(f"_next.{order}"), 0, 0, F.lit(-1)))))
    timeline = following.select(key, F.explode(events).alias("_e")).select(key, "_e.*")
    alive = running(timeline, [key], ["_at", "_phase", order, "_step"], [
        Agg("readings_n", "sum", F.col("_entries")), Agg("counts_n", "sum", F.col("_values"))],
        bucket=order_buckets(rows, "_at"))
    return alive.filter("_phase = 1 AND _step = 1").select(order, key, "readings_n", "counts_n")
