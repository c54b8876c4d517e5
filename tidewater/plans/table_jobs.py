"""Jobs that keep a table current from a stream of changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.parsing import add_seconds, parse_event_time
from tidewater.operators.ranking import top_n
from tidewater.plans.sql_common import VALID_READINGS_SQL
from tidewater.session import shared_dir
from tidewater.sinks.keyed_table import KeyedTable, kept
from tidewater.sources.tables import BROKER_EVENTS_SCHEMA, stream_table
from tidewater.streaming.jobs import batches_to_end, valid_stream
from tidewater.streaming.ranking import top2_log_to_end
from tidewater.streaming.retractions import GroupsOfSlots


def keep_brokers(changes: DataFrame, path: str) -> DataFrame:
    """The table of each broker's latest record, updated by everything that the stream of changes has now.

    A record replaces the stored one if its update time is later or, at equal
    times, its event_id larger; records that come again or too late change
    nothing.  With the ``path`` of an earlier run the table goes on from there.
    """
    table = KeyedTable(changes.sparkSession, path, BROKER_EVENTS_SCHEMA, ["id"])
    order = F.struct(parse_event_time("update_time").alias("at"), "event_id")
    batches_to_end(changes, lambda batch, version: table.merge(batch, order, version), path)
    return table.read()


def broker_master_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per broker, its latest record, in a table kept current by the stream of change records."""
    names = BROKER_EVENTS_SCHEMA.names
    brokers = keep_brokers(stream_table(spark, base_dir, "broker_events"), shared_dir(spark, "brokers"))
    return brokers.select("id", *(c for c in names if c != "id"))


BROKER_MASTER_TABLE_SQL = """
WITH b AS (SELECT *, CASE WHEN regexp_full_match(update_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                          THEN try_strptime(update_time, '%Y-%m-%d %H:%M:%S') END AS changed_at FROM broker_events),
l AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY changed_at DESC NULLS LAST, event_id DESC) AS k FROM b)
SELECT id, * EXCLUDE (id, changed_at, k) FROM l WHERE k = 1"""


def follow_top2(log: DataFrame, path: str) -> DataFrame:
    """Per hour, how many top-two readings it holds, of how many ids, and their largest count.

    log: a stream of the messages that :func:`tidewater.operators.ranking.top2_changelog` gives.
    """
    spark, messages = log.sparkSession, log.withColumn("hour", F.date_trunc("hour", parse_event_time("time")))
    follower = GroupsOfSlots(
        spark, path, messages.schema, ["id", "row_num"], F.struct("change_seq", "is_add"), ["hour"],
        {"holders": F.count("*"), "ids": F.count_distinct("id"), "max_count": F.max("count")})
    batches_to_end(messages, follower, path)
    return follower.totals.read()


def top2_holders_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many readings of any id's top two each hour holds, kept current from the log of added and withdrawn ones."""
    readings = valid_stream(stream_table(spark, base_dir, "readings")).select("seq", "id", "count", "time")
    folder = shared_dir(spark, "top2-holders")
    log = top2_log_to_end(readings, f"{folder}/ranking")
    stream = spark.readStream.schema(log.schema).option("recursiveFileLookup", "true").parquet(f"{folder}/ranking/log")
    return follow_top2(stream, f"{folder}/hours")


TOP2_HOLDERS_BY_HOUR_SQL = "WITH " + VALID_READINGS_SQL + """,
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY count DESC, seq) AS k FROM valid)
SELECT date_trunc('hour', rt) AS hour, count(*) AS holders, count(DISTINCT id) AS ids, max(count) AS max_count
FROM r WHERE k <= 2 GROUP BY ALL"""


HISTORY_SCHEMA = "id string, entries array<struct<seq:long,count:long,time:string>>"


def keep_latest(readings: DataFrame, path: str, k: int) -> DataFrame:
    """The latest ``k`` readings per id of everything that the stream has now, in a table updated by id.

    Every task sends at most ``k`` readings of an id on, and a stored id holds at
    most ``k``, so an id with very many readings needs no more memory than others.
    Readings may come late or again.
    """
    spark = readings.sparkSession
    table = KeyedTable(spark, path, spark.createDataFrame([], HISTORY_SCHEMA).schema, ["id"])

    def merge(batch: DataFrame, version: int) -> None:
        with kept(top_n(batch.select("id", "seq", "count", "time"), k, value="seq").drop("row_num")) as latest:
            held = table.read(version - 1, table.touched(latest)).select("id", F.inline("entries"))
            known = held.join(latest.select("id").distinct(), "id", "left_semi")
            merged = top_n(latest.unionByName(known), k, value="seq").groupBy("id").agg(
                F.array_sort(F.collect_list(F.struct("seq", "count", "time"))).alias("entries"))
            table.put(merged, version)

    batches_to_end(readings, merge, path)
    return table.read()


def latest_history(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Per id its latest ``k`` valid readings as id||count||time entries in arrival order, kept current by the stream."""
    latest = keep_latest(valid_stream(stream_table(spark, base_dir, "readings")), shared_dir(spark, "latest-readings"), k)
    entry = lambda e: F.concat_ws("||", "id", e["count"].cast("string"), e["time"])
    return latest.select("id", F.transform("entries", entry).alias("history"))


LATEST_HISTORY_SQL = "WITH " + VALID_READINGS_SQL + """,
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS k FROM valid)
SELECT id, list(id || '||' || count || '||' || time ORDER BY seq) AS history FROM r WHERE k <= 10 GROUP BY id"""


def units_per_hour(feeds: dict[str, DataFrame], path: str, delay_s: float = 3600.0) -> DataFrame:
    """Units per hour of several order streams side by side, for the hours that all of them have passed.

    Every feed is read at its own speed, with progress of its own under
    ``path``.  A feed has passed an hour when its latest order is ``delay_s``
    after the hour's end, so the slowest one decides.  Late orders still count.
    """
    spark = next(iter(feeds.values())).sparkSession

    def write_sums(feed: str):
        def write(batch: DataFrame, version: int) -> None:
            batch.groupBy(F.date_trunc("hour", "order_time").alias("window_start")).agg(
                F.sum("amount").alias("units"), F.max("order_time").alias("latest")).write.mode("overwrite").parquet(
                f"{path}/{feed}/sums/batch_id={version}")
        return write

    sums = None
    for feed, orders in feeds.items():
        batches_to_end(orders.dropDuplicates(["event_id"]), write_sums(feed), f"{path}/{feed}")
        part = spark.read.schema("window_start timestamp, units long, latest timestamp").parquet(
            f"{path}/{feed}/sums").withColumn("feed", F.lit(feed))
        sums = part if sums is None else sums.union(part)
    passed = sums.groupBy("feed").agg(F.max("latest").alias("latest")).agg(
        F.when(F.count("latest") == len(feeds), F.min("latest")).alias("passed"))
    units = lambda feed: F.coalesce(F.sum(F.when(F.col("feed") == feed, F.col("units"))), F.lit(0)).alias(f"units_{feed}")
    hours = sums.groupBy("window_start").agg(*map(units, feeds))
    complete = add_seconds("window_start", 3600 + delay_s) <= F.col("passed")
    return hours.join(F.broadcast(passed), complete).drop("passed")  # one row


def hourly_units_by_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units ordered per hour in feeds a and b, written once both feeds have passed the hour."""
    orders = lambda feed: stream_table(spark, base_dir, "order_events").filter(F.col("feed") == feed)
    folder = shared_dir(spark, "hourly-units")
    units_per_hour({feed: orders(feed) for feed in "ab"}, f"{folder}/feeds").write.parquet(f"{folder}/hours")
    return spark.read.schema("window_start timestamp, units_a long, units_b long").parquet(f"{folder}/hours")


HOURLY_UNITS_BY_FEED_SQL = """
WITH o AS (SELECT DISTINCT event_id, feed, amount, order_time FROM order_events WHERE feed IN ('a', 'b')),
p AS (SELECT least(max(order_time) FILTER (feed = 'a'), max(order_time) FILTER (feed = 'b')) AS passed FROM o)
SELECT date_trunc('hour', order_time) AS window_start, coalesce(sum(amount) FILTER (feed = 'a'), 0)::BIGINT AS units_a,
       coalesce(sum(amount) FILTER (feed = 'b'), 0)::BIGINT AS units_b
FROM o GROUP BY 1 HAVING date_trunc('hour', min(order_time)) + INTERVAL 2 HOUR <= (SELECT passed FROM p)"""
