"""Filters, routes, merges, grouped aggregates and word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.parsing import parse_event_time
from tidewater.operators import aggregates, routing
from tidewater.operators.readings import one_per_delivery, valid_readings
from tidewater.operators.scan import Agg, running
from tidewater.plans.sql_common import READINGS_ONCE_SQL, VALID_READINGS_SQL
from tidewater.session import shared_dir
from tidewater.sources.tables import read_table, stream_table
from tidewater.streaming.jobs import written_outputs

_COLS = ["seq", "id", "count", "time"]


def _once(spark, base_dir, cols=tuple(_COLS)):
    """One row per delivery, with only ``cols`` (which must include seq) read and shuffled."""
    return one_per_delivery(read_table(spark, base_dir, "readings").select(*cols))


def group_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per id (null id as one group): the number of non-null count values."""
    return _once(spark, base_dir, ("seq", "id", "count")).groupBy("id").agg(F.count("count").alias("n"))


GROUP_COUNT_SQL = "WITH " + READINGS_ONCE_SQL + """
SELECT id, count(count) AS n FROM readings_once GROUP BY id"""


def group_count_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per id: number of readings and BIGINT sum of their counts."""
    d = _once(spark, base_dir, ("seq", "id", "count")).where(F.col("id").isNotNull())
    return aggregates.count_and_sum(d)


GROUP_COUNT_SUM_SQL = "WITH " + READINGS_ONCE_SQL + """
SELECT id, count(*) AS n, sum(count)::BIGINT AS total FROM readings_once WHERE id IS NOT NULL GROUP BY id"""


def sum_by_time_prefix(spark: SparkSession, base_dir: str, length: int = 9) -> DataFrame:
    """Sum of measure values per key and first ``length`` characters of the time text."""
    m = read_table(spark, base_dir, "measures")
    return aggregates.sum_by_prefix(m, "key", "times", "wd", length)


SUM_BY_TIME_PREFIX_SQL = """
SELECT key, substring(times, 1, 9) AS prefix, sum(wd) AS wd_sum FROM measures GROUP BY ALL"""


def flat_map_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """One (word, 1) row per comma-separated word of each line, with its position."""
    return aggregates.tokens(read_table(spark, base_dir, "word_lines"))


_TOKENS_SQL = """
trimmed AS (SELECT line_id, regexp_replace(value, ',+$', '') AS t FROM word_lines),
tok AS (SELECT line_id, unnest(generate_series(1, len(string_split(t, ','))))::INTEGER AS pos,
               unnest(string_split(t, ',')) AS word FROM trimmed WHERE t <> '')"""

FLAT_MAP_TOKENS_SQL = "WITH " + _TOKENS_SQL + """
SELECT line_id, pos, word, 1::BIGINT AS frequency FROM tok"""


def batch_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word frequencies: tokens registered as a table, then counted with a SQL aggregate."""
    toks = aggregates.tokens(read_table(spark, base_dir, "word_lines"))
    return aggregates.word_count_sql(spark, toks)


BATCH_WORD_COUNT_SQL = "WITH " + _TOKENS_SQL + """
SELECT word, count(*)::BIGINT AS frequency FROM tok GROUP BY word"""


def _with_count(spark, base_dir):
    return _once(spark, base_dir).where(F.col("count").isNotNull())


def route_split_labels(spark: SparkSession, base_dir: str, threshold: int = 50) -> DataFrame:
    """Label every reading ``high`` when count exceeds the threshold, else ``low``."""
    return routing.label_by_threshold(_with_count(spark, base_dir), "count", threshold, "high", "low")


ROUTE_SPLIT_LABELS_SQL = "WITH " + READINGS_ONCE_SQL + """
SELECT seq, id, count, time, CASE WHEN count > 50 THEN 'high' ELSE 'low' END AS label
FROM readings_once WHERE count IS NOT NULL"""


def union_high_low(spark: SparkSession, base_dir: str, threshold: int = 50) -> DataFrame:
    """The high and low routes plus their merge, duplicates kept: every reading twice, from one scan."""
    labelled = routing.label_by_threshold(_with_count(spark, base_dir), "count", threshold, "high", "low")
    return labelled.select(*_COLS, F.explode(F.array("label", F.lit("all"))).alias("source"))


UNION_HIGH_LOW_SQL = "WITH " + READINGS_ONCE_SQL + """,
r AS (SELECT seq, id, count, time FROM readings_once WHERE count IS NOT NULL)
SELECT *, CASE WHEN count > 50 THEN 'high' ELSE 'low' END AS source FROM r
UNION ALL SELECT *, 'all' FROM r"""


def connect_map_merge(spark: SparkSession, base_dir: str, threshold: int = 50) -> DataFrame:
    """Connect the high and low streams, map each side into one schema, merge."""
    labelled = routing.label_by_threshold(_with_count(spark, base_dir), "count", threshold, "high", "low")
    routes = routing.split_routes(labelled, "label", ["high", "low"])

    def ident(side):
        return lambda d: d.select(*_COLS, F.lit(side).alias("side"))

    return routing.connect_map(routes["high"], routes["low"], ident("high"), ident("low"))


CONNECT_MAP_MERGE_SQL = "WITH " + READINGS_ONCE_SQL + """
SELECT seq, id, count, time, CASE WHEN count > 50 THEN 'high' ELSE 'low' END AS side
FROM readings_once WHERE count IS NOT NULL"""


def connect_flat_map(spark: SparkSession, base_dir: str, threshold: int = 50) -> DataFrame:
    """Connect the low and high streams and flatten each reading into id||count||time."""
    d = _once(spark, base_dir).where(
        F.col("id").isNotNull() & F.col("count").isNotNull() & F.col("time").isNotNull())
    low, high = d.where(F.col("count") <= threshold), d.where(F.col("count") > threshold)
    text = F.array(F.concat(F.col("id"), F.col("count").cast("string"), F.col("time")))
    return routing.connect_flat_map(low, high, text, text, ["seq"])


CONNECT_FLAT_MAP_SQL = "WITH " + READINGS_ONCE_SQL + """
SELECT seq, id || count::VARCHAR || time AS text FROM readings_once
WHERE id IS NOT NULL AND count IS NOT NULL AND time IS NOT NULL"""


def view_queries(spark: SparkSession, readings: DataFrame, view: str = "reading_view") -> dict[str, DataFrame]:
    """Expose readings as a named view and run the two labelled queries over it.

    ``projection``: id and count of readings with count > 1, through the
    DataFrame API; ``sql``: all columns of readings with count >= 2, through
    SQL.  For integer counts both select the same readings.  The view may be
    a streaming DataFrame; each result is then an append-only stream.
    """
    readings.createOrReplaceTempView(view)
    return {
        "projection": spark.table(view).where(F.col("count") > 1).select("id", "count"),
        "sql": spark.sql(f"SELECT seq, id, count, time FROM {view} WHERE count >= 2"),
    }


def stream_table_sql(spark: SparkSession, base_dir: str, view: str = "reading_view") -> DataFrame:
    """The readings stream as a named view, with two appended outputs; the SQL filter's (count >= 2, all columns)."""
    readings = stream_table(spark, base_dir, "readings").select(*_COLS).dropDuplicates(["seq"])
    return written_outputs("view-queries", **view_queries(spark, readings, view))["sql"]


STREAM_TABLE_SQL_SQL = "WITH " + READINGS_ONCE_SQL + """
SELECT seq, id, count, time FROM readings_once WHERE count >= 2"""


def order_stream_union(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed a orders with amount above 2 and feed b orders with amount below 2, appended to one output stream."""
    cols = ["event_id", "feed", "user_id", "product", "amount"]
    o = stream_table(spark, base_dir, "order_events").select(*cols).dropDuplicates(["event_id"])
    wanted = ((F.col("feed") == "a") & (F.col("amount") > 2)) | ((F.col("feed") == "b") & (F.col("amount") < 2))
    return written_outputs("merged-orders", orders=o.where(wanted))["orders"]


ORDER_STREAM_UNION_SQL = """
WITH o AS (SELECT DISTINCT event_id, feed, user_id, product, amount FROM order_events)
SELECT * FROM o WHERE feed = 'a' AND amount > 2
UNION ALL SELECT * FROM o WHERE feed = 'b' AND amount < 2"""


def hourly_top_products(spark: SparkSession, base_dir: str, n: int = 2) -> DataFrame:
    """The ``n`` products with the most units ordered in each hour, by SQL over a table that has no name."""
    orders = read_table(spark, base_dir, "order_events").select(
        "event_id", "product", "amount", "order_time").distinct()
    return spark.sql("""
        WITH sold AS (
          SELECT window(order_time, '1 hour').start AS window_start, product, sum(amount) AS units
          FROM {orders} WHERE product IS NOT NULL AND amount IS NOT NULL
          GROUP BY window(order_time, '1 hour'), product),
        ranked AS (
          SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY units DESC, product) AS row_num FROM sold)
        SELECT window_start, row_num, product, units FROM ranked WHERE row_num <= {n}""", orders=orders, n=n)


HOURLY_TOP_PRODUCTS_SQL = """
WITH o AS (SELECT DISTINCT event_id, product, amount, order_time FROM order_events),
s AS (SELECT date_trunc('hour', order_time) AS window_start, product, sum(amount)::BIGINT AS units FROM o
      WHERE product IS NOT NULL AND amount IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY units DESC, product)::INTEGER AS row_num FROM s)
SELECT window_start, row_num, product, units FROM r WHERE row_num <= 2"""


def broker_count_by_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """Brokers and their weight per province, region and city, kept current by a stream of change records.

    The stream keeps each broker's latest record; after every micro-batch the
    count table is replaced.  A replayed record is the same maximum again.
    """
    place = ["province_id", "province_name", "region_id", "region_name", "city_id", "city_name"]
    changes = stream_table(spark, base_dir, "broker_events")
    order = F.struct(parse_event_time("update_time").alias("at"), "event_id")
    latest = changes.groupBy("id").agg(F.max_by(F.struct(*place, "count"), order).alias("r"))
    out = shared_dir(spark, "broker-counts")

    def replace_counts(brokers: DataFrame, batch_id: int) -> None:
        counts = brokers.select("r.*").groupBy("province_id", "region_id", "city_id").agg(
            *(F.max(c).alias(c) for c in place if c.endswith("_name")), F.count("*").alias("brokers"),
            F.sum("count").alias("count"))
        counts.select(*place, "brokers", "count").write.mode("overwrite").parquet(f"{out}/counts")

    latest.writeStream.outputMode("complete").foreachBatch(replace_counts).option(
        "checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    return spark.read.parquet(f"{out}/counts")


BROKER_COUNT_BY_CITY_SQL = """
WITH b AS (SELECT *, CASE WHEN regexp_full_match(update_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                          THEN try_strptime(update_time, '%Y-%m-%d %H:%M:%S') END AS changed_at FROM broker_events),
l AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY changed_at DESC NULLS LAST, event_id DESC) AS k FROM b)
SELECT province_id, max(province_name) AS province_name, region_id, max(region_name) AS region_name, city_id,
       max(city_name) AS city_name, count(*) AS brokers, sum(count)::BIGINT AS count
FROM l WHERE k = 1 GROUP BY province_id, region_id, city_id"""


def reading_latest_measure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every valid reading with the latest measure of its sensor as of the reading's event time.

    Both tables form one sequence per sensor, in which the last measure so far
    is a running maximum; a hot sensor is cut into pieces like any running value.
    """
    readings = valid_readings(_once(spark, base_dir)).select(
        "id", F.col("rt").alias("at"), F.lit(1).alias("side"), "seq", "count")
    measures = read_table(spark, base_dir, "measures").withColumn("at", parse_event_time("times")).where(
        "key IS NOT NULL AND wd IS NOT NULL AND at IS NOT NULL").select(
        F.col("key").alias("id"), "at", F.lit(0).alias("side"), F.struct("at", "measure_id", "wd").alias("measure"))
    both = readings.unionByName(measures, allowMissingColumns=True)
    last = running(both, ["id"], ["at", "side"], [Agg("last", "max", F.col("measure"))])
    return last.where("side = 1").select(
        "seq", "id", "count", F.col("at").alias("rt"), "last.measure_id", F.col("last.at").alias("measured_at"), "last.wd")


READING_LATEST_MEASURE_SQL = "WITH " + VALID_READINGS_SQL + """,
p AS (SELECT measure_id, key, wd, CASE WHEN regexp_full_match(times, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                                  THEN try_strptime(times, '%Y-%m-%d %H:%M:%S') END AS mt FROM measures),
m AS (SELECT key, mt, max(measure_id) AS measure_id, arg_max(wd, measure_id) AS wd FROM p
      WHERE key IS NOT NULL AND wd IS NOT NULL AND mt IS NOT NULL GROUP BY key, mt)
SELECT v.seq, v.id, v.count, v.rt, m.measure_id, m.mt AS measured_at, m.wd
FROM valid v ASOF LEFT JOIN m ON v.id = m.key AND v.rt >= m.mt"""
