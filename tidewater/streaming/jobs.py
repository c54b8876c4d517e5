"""Checkpointed streaming jobs built from the keyed processors and built-in operators.

Every job writes through a sink with a checkpoint location, so a restarted
query resumes from its last committed micro-batch: file sinks and
``foreachBatch`` writers keyed by batch id make replays harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.parsing import parse_event_time
from tidewater.operators import ingest
from tidewater.session import STATE_STORE, shared_dir
from tidewater.sinks import keyvalue
from tidewater.streaming import keyed


def once_per_delivery(stream: DataFrame, key: str = "seq", horizon: str | None = None,
                      clock: str = "arrived_at") -> DataFrame:
    """Drop redelivered copies from a stream.

    Without ``horizon`` every delivery number seen is kept in the state store
    (exact for copies arriving at any distance).  With a ``horizon`` such as
    ``"2 hours"``, only copies arriving within it of the original are dropped
    and the state is bounded by that horizon.
    """
    if horizon:
        return stream.withWatermark(clock, horizon).dropDuplicatesWithinWatermark([key])
    return stream.dropDuplicates([key])


def valid_stream(stream: DataFrame) -> DataFrame:
    """Readings with an id, a count and a strictly parsed event time ``rt``."""
    d = stream.withColumn("rt", parse_event_time("time"))
    return d.where(F.col("id").isNotNull() & F.col("count").isNotNull() & F.col("rt").isNotNull())


def running_stream(readings: DataFrame) -> DataFrame:
    """Per-row running count, sum, maximum, latest and first time per id."""
    return (readings.select("id", "seq", "count", "time").groupBy("id")
            .transformWithStateInPandas(keyed.RunningProcessor(), keyed.RUNNING_OUTPUT, "append", "None"))


def top2_changelog_stream(readings: DataFrame) -> DataFrame:
    """Retract/add messages for every change of each id's top two by count."""
    return (readings.select("id", "seq", "count", "time").groupBy("id")
            .transformWithStateInPandas(keyed.Top2ChangelogProcessor(), keyed.TOP2_OUTPUT, "append", "None"))


def ttl_count_stream(readings: DataFrame, ttl_ms: int = 5000) -> DataFrame:
    """Running row count per id whose state expires after ``ttl_ms`` without a write."""
    return (readings.select("id", "seq", "arrived_at").groupBy("id")
            .transformWithStateInPandas(keyed.ArrivalTtlCountProcessor(ttl_ms), keyed.TTL_OUTPUT,
                                        "append", "ProcessingTime"))


def parsed_lines_stream(lines: DataFrame) -> DataFrame:
    """Typed rows from a stream of reading lines, with the rejection reason (null if accepted)."""
    return ingest.parse_reading_lines(lines)


def keyed_state_stream(lines: DataFrame) -> DataFrame:
    """Per id: arrival number, history size and the two previous-value lookups, from valid lines."""
    ok = ingest.accepted(parsed_lines_stream(lines)).select("id", "line_id", "count", "time")
    return ok.groupBy("id").transformWithStateInPandas(
        keyed.KeyedStateProcessor(), keyed.KEYED_STATE_OUTPUT, "append", "None")


def processing_timer_stream(lines: DataFrame) -> DataFrame:
    """Timers at each valid line's event time; each distinct (id, due) is registered and fires once."""
    ok = ingest.accepted(parsed_lines_stream(lines))
    d = ok.select("id", "line_id", F.unix_millis("rt").alias("due_ms"))
    return d.groupBy("id").transformWithStateInPandas(
        keyed.ProcessingTimerProcessor(), keyed.TIMER_OUTPUT, "append", "ProcessingTime")


def windowed_stats_stream(readings: DataFrame, size: str = "10 seconds", delay: str = "0 seconds") -> DataFrame:
    """Built-in streaming window statistics; each window is appended once when the
    watermark passes its end.  Spark advances the watermark between micro-batches,
    so rows behind it are dropped per batch rather than per row."""
    w = readings.withWatermark("rt", delay).groupBy("id", F.window("rt", size).alias("w")).agg(
        F.count(F.lit(1)).alias("cnt"), F.sum("count").alias("total"))
    return w.select("id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "cnt", "total", F.expr("total div cnt").alias("avg_count"))


def start(df: DataFrame, path: str, checkpoint: str, fmt: str = "parquet", trigger: dict | None = None,
          output_mode: str = "append", query_name: str | None = None):
    """Start a checkpointed stream into a folder sink (``availableNow`` by default).

    Keyed processors need the RocksDB state store, which is set here for
    sessions that were not built by :func:`tidewater.session.get_session`.
    """
    df.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    w = (df.writeStream.format(fmt).option("path", path).option("checkpointLocation", checkpoint)
         .outputMode(output_mode))
    if query_name:
        w = w.queryName(query_name)
    w = w.trigger(**(trigger or {"availableNow": True}))
    return w.start()


def run_to_end(df: DataFrame, path: str, checkpoint: str, uses_clock: bool = False, fmt: str = "parquet") -> None:
    """Process everything available now, then stop.

    Queries whose state uses the processing-time clock (TTL, processing-time
    timers) keep waiting for the clock under an ``availableNow`` trigger, so
    they run on a short processing-time trigger until all input is done.
    """
    if not uses_clock:
        start(df, path, checkpoint, fmt).awaitTermination()
        return
    q = start(df, path, checkpoint, fmt, trigger={"processingTime": "1 second"})
    try:
        wait_caught_up(q)
    finally:
        q.stop()


def written_outputs(name: str, **outputs: DataFrame) -> dict[str, DataFrame]:
    """Append each streaming DataFrame to an output of its own until the input is exhausted; the outputs as tables."""
    spark = next(iter(outputs.values())).sparkSession
    folder = shared_dir(spark, name)
    queries = [start(df, f"{folder}/{key}", f"{folder}/checkpoint/{key}") for key, df in outputs.items()]
    for query in queries:
        query.awaitTermination()
    return {key: spark.read.schema(df.schema).parquet(f"{folder}/{key}") for key, df in outputs.items()}


def batches_to_end(stream: DataFrame, write, folder: str) -> None:
    """Hand everything that the stream has now to ``write(batch, batch_id)``, batch by batch.

    The progress lies under ``folder``, so a later call with it goes on from there.
    """
    stream.writeStream.foreachBatch(write).option("checkpointLocation", f"{folder}/checkpoint").trigger(
        availableNow=True).start().awaitTermination()


def wait_caught_up(q, poll_s: float = 0.5) -> None:
    """Block until every source of ``q`` has been read up to its latest offset, however long it takes.

    Stateful queries on the processing-time clock keep running state-cleanup
    batches, so they never look idle to ``processAllAvailable``; their
    progress reports still say when the input is exhausted.
    """
    import time
    while q.isActive:
        p = q.lastProgress
        # A batch that read nothing and did not move any source offset means
        # every source had nothing new when the trigger fired.
        if p and p["numInputRows"] == 0 and p["sources"] and all(
                s.get("endOffset") is not None and s.get("endOffset") == s.get("startOffset")
                for s in p["sources"]):
            return
        time.sleep(poll_s)
    if q.exception() is not None:
        raise q.exception()


def upsert_hash(readings: DataFrame, write, checkpoint: str, trigger: dict | None = None):
    """Keep a hash of each id's running maximum count followed by its latest time.

    A built-in streaming aggregate in update mode holds the per-id maxima in
    the state store (kept across restarts by the checkpoint); every micro-batch
    hands the changed ids to ``write``, a ``foreachBatch`` function of
    :mod:`tidewater.sinks.keyvalue`.
    """
    agg = valid_stream(readings).groupBy("id").agg(F.max("count").alias("_c"), F.max("time").alias("_t"))
    rows = agg.select(F.col("id").alias("field"), F.concat(F.col("_c").cast("string"), F.col("_t")).alias("value"))
    return (rows.writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())


def hash_upsert_stream(readings: DataFrame, name: str, client_factory, checkpoint: str, trigger: dict | None = None):
    """:func:`upsert_hash` into a key-value store, with ``HSET`` and the last write winning."""
    return upsert_hash(readings, keyvalue.foreach_batch_hash(name, client_factory), checkpoint, trigger)


def count_window_stream(readings: DataFrame, n: int = 3) -> DataFrame:
    """Sums over consecutive groups of ``n`` readings per id, emitted as each group fills."""
    return (readings.select("id", "seq", "count").groupBy("id")
            .transformWithStateInPandas(keyed.CountWindowProcessor(n), keyed.COUNT_WINDOW_OUTPUT, "append", "None"))


def count_sum_changelog_stream(readings: DataFrame) -> DataFrame:
    """Per-id reading count and count sum as retract-old / add-new messages."""
    r = running_stream(readings)
    old = F.struct(F.lit(False).alias("is_add"), (F.col("running_count") - 1).alias("n"),
                   (F.col("running_total") - F.col("count")).alias("total"))
    new = F.struct(F.lit(True).alias("is_add"), F.col("running_count").alias("n"),
                   F.col("running_total").alias("total"))
    ev = F.when(F.col("running_count") > 1, F.array(old, new)).otherwise(F.array(new))
    return (r.select(F.col("seq").alias("change_seq"), "id", F.explode(ev).alias("e"))
             .select("change_seq", "e.is_add", "id", "e.n", "e.total"))


def delay_timer_stream(readings: DataFrame, delay_ms: int = 5000) -> DataFrame:
    """Processing-time timers at each reading's arrival plus ``delay_ms``; each distinct
    (id, due) is registered once (``fired`` false) and reported when it fires."""
    d = readings.where(F.col("id").isNotNull()).select(
        "id", F.col("seq").alias("line_id"), (F.unix_millis("arrived_at") + F.lit(delay_ms)).alias("due_ms"))
    return d.groupBy("id").transformWithStateInPandas(
        keyed.ProcessingTimerProcessor(), keyed.TIMER_OUTPUT, "append", "ProcessingTime")
