"""Windowed statistics over readings: tumbling, hopping, session and count windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.readings import one_per_delivery, valid_readings
from tidewater.operators.scan import even_tasks
from tidewater.operators.windows import (
    assign_tumbling, count_windows, session_stats, sliding_stats, time_buckets, tumbling_stats,
)
from tidewater.plans.sql_common import READINGS_ONCE_SQL, VALID_READINGS_SQL, window_start_sql
from tidewater.sources.tables import read_table, stream_table
from tidewater.streaming.jobs import valid_stream
from tidewater.streaming.sessions import sessions_to_end

_STATS_SQL = """
SELECT id, {ws} AS window_start, {ws} + INTERVAL {size} SECOND AS window_end,
       count(*)::BIGINT AS cnt, sum(count)::BIGINT AS total, (sum(count) // count(*))::BIGINT AS avg_count
FROM {src} GROUP BY ALL"""


def _valid_once(spark: SparkSession, base_dir: str, clock: str = "rt") -> DataFrame:
    v = valid_readings(read_table(spark, base_dir, "readings"))
    return one_per_delivery(v.select("seq", "id", "count", "time", clock))


def tumble_stats_sql(spark: SparkSession, base_dir: str, size_s: float = 10) -> DataFrame:
    """Count, sum and integer average of count per id over epoch-aligned tumbling windows."""
    return tumbling_stats(_valid_once(spark, base_dir), ["id"], "rt", size_s)


TUMBLE_STATS_SQL = "WITH " + VALID_READINGS_SQL + _STATS_SQL.format(
    ws=window_start_sql("rt", 10_000_000), size=10, src="valid")


def tumble_stats_filtered(spark: SparkSession, base_dir: str, size_s: float = 5, min_count: int = 2) -> DataFrame:
    """Tumbling statistics over readings with ``count >= min_count`` (count, average, sum)."""
    d = _valid_once(spark, base_dir).where(F.col("count") >= min_count)
    return tumbling_stats(d, ["id"], "rt", size_s, order=("cnt", "avg_count", "total"))


TUMBLE_STATS_FILTERED_SQL = "WITH " + VALID_READINGS_SQL + """,
kept AS (SELECT * FROM valid WHERE count >= 2)
SELECT id, window_start, window_end, cnt, avg_count, total FROM (""" + _STATS_SQL.format(
    ws=window_start_sql("rt", 5_000_000), size=5, src="kept") + ")"


def tumble_stats_proctime(spark: SparkSession, base_dir: str, size_s: float = 5, min_count: int = 2) -> DataFrame:
    """Statistics over processing-time (arrival) windows, readings with ``count >= min_count``."""
    d = _valid_once(spark, base_dir, clock="arrived_at").where(F.col("count") >= min_count)
    return tumbling_stats(d, ["id"], "arrived_at", size_s, order=("cnt", "avg_count", "total"))


TUMBLE_STATS_PROCTIME_SQL = "WITH " + VALID_READINGS_SQL + """,
kept AS (SELECT * FROM valid WHERE count >= 2)
SELECT id, window_start, window_end, cnt, avg_count, total FROM (""" + _STATS_SQL.format(
    ws=window_start_sql("arrived_at", 5_000_000), size=5, src="kept") + ")"


def slide_stats_filtered(spark: SparkSession, base_dir: str, size_s: float = 10, slide_s: float = 5,
                         min_count: int = 2) -> DataFrame:
    """Sliding-window statistics (size 10 s every 5 s) over readings with ``count >= min_count``."""
    d = _valid_once(spark, base_dir).where(F.col("count") >= min_count)
    return sliding_stats(d, ["id"], "rt", size_s, slide_s, order=("cnt", "avg_count", "total"))


_HOP_SQL = """,
hop AS (SELECT *, unnest([{ws}, {ws} - INTERVAL 5 SECOND]) AS ws FROM {src})
SELECT id, ws AS window_start, ws + INTERVAL 10 SECOND AS window_end, count(*)::BIGINT AS cnt,
       {tail}
FROM hop GROUP BY ALL"""

SLIDE_STATS_FILTERED_SQL = "WITH " + VALID_READINGS_SQL + """,
kept AS (SELECT * FROM valid WHERE count >= 2)""" + _HOP_SQL.format(
    ws=window_start_sql("rt", 5_000_000), src="kept",
    tail="(sum(count) // count(*))::BIGINT AS avg_count, sum(count)::BIGINT AS total")


def hop_stats_sql(spark: SparkSession, base_dir: str, slide_s: float = 5, size_s: float = 10) -> DataFrame:
    """Hopping-window statistics (slide first, then size, as the SQL HOP function takes them)."""
    return sliding_stats(_valid_once(spark, base_dir), ["id"], "rt", size_s, slide_s)


HOP_STATS_SQL = "WITH " + VALID_READINGS_SQL + _HOP_SQL.format(
    ws=window_start_sql("rt", 5_000_000), src="valid",
    tail="sum(count)::BIGINT AS total, (sum(count) // count(*))::BIGINT AS avg_count")


def session_stats_filtered(spark: SparkSession, base_dir: str, gap_s: float = 3, min_count: int = 2) -> DataFrame:
    """Session statistics per id, gap 3 s, over readings with ``count >= min_count``."""
    raw = read_table(spark, base_dir, "readings")
    d = valid_readings(raw).where(F.col("count") >= min_count)
    return session_stats(d, ["id"], "rt", gap_s, order=("cnt", "avg_count", "total"),
                         bucket=time_buckets(raw.select("time"), "rt"), tasks=even_tasks(raw))


_SESSION_SQL = """,
ordered AS (SELECT *, lag(rt) OVER (PARTITION BY id ORDER BY rt, seq) AS prev_rt FROM {src}),
flagged AS (SELECT *, sum(CASE WHEN prev_rt IS NULL OR epoch_us(rt) - epoch_us(prev_rt) > {gap_us} THEN 1 ELSE 0 END)
                      OVER (PARTITION BY id ORDER BY rt, seq ROWS UNBOUNDED PRECEDING) AS sno FROM ordered)
SELECT id, min(rt) AS session_start, max(rt) + INTERVAL {gap} SECOND AS session_end, {tail}
FROM flagged GROUP BY id, sno"""

SESSION_STATS_FILTERED_SQL = "WITH " + VALID_READINGS_SQL + """,
kept AS (SELECT * FROM valid WHERE count >= 2)""" + _SESSION_SQL.format(
    src="kept", gap_us=3_000_000, gap=3,
    tail="count(*)::BIGINT AS cnt, (sum(count) // count(*))::BIGINT AS avg_count, sum(count)::BIGINT AS total")


def session_stats_sql(spark: SparkSession, base_dir: str, gap_s: float = 10) -> DataFrame:
    """Session statistics per id with a 10 s gap over all valid readings."""
    raw = read_table(spark, base_dir, "readings")
    return session_stats(valid_readings(raw), ["id"], "rt", gap_s, bucket=time_buckets(raw.select("time"), "rt"),
                         tasks=even_tasks(raw))


SESSION_STATS_SQL = "WITH " + VALID_READINGS_SQL + _SESSION_SQL.format(
    src="valid", gap_us=10_000_000, gap=10,
    tail="count(*)::BIGINT AS cnt, sum(count)::BIGINT AS total, (sum(count) // count(*))::BIGINT AS avg_count")


def tumble_offset_sum(spark: SparkSession, base_dir: str, size_s: float = 10, offset_s: float = 5) -> DataFrame:
    """Row count and sum per id over 10 s windows shifted by a 5 s offset."""
    d = assign_tumbling(_valid_once(spark, base_dir), "rt", size_s, offset_s)
    return d.groupBy("id", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("n"), F.sum("count").alias("total"))


TUMBLE_OFFSET_SUM_SQL = "WITH " + VALID_READINGS_SQL + f"""
SELECT id, {window_start_sql("rt", 10_000_000, 5_000_000)} AS window_start,
       {window_start_sql("rt", 10_000_000, 5_000_000)} + INTERVAL 10 SECOND AS window_end,
       count(*)::BIGINT AS n, sum(count)::BIGINT AS total
FROM valid GROUP BY ALL"""


def tumble_sum_composite_key(spark: SparkSession, base_dir: str, size_s: float = 10) -> DataFrame:
    """Row count and sum per (id, count) key and tumbling window."""
    d = assign_tumbling(_valid_once(spark, base_dir), "rt", size_s)
    return d.groupBy("id", "count", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("n"), F.sum("count").alias("total"))


TUMBLE_SUM_COMPOSITE_KEY_SQL = "WITH " + VALID_READINGS_SQL + f"""
SELECT id, count, {window_start_sql("rt", 10_000_000)} AS window_start,
       {window_start_sql("rt", 10_000_000)} + INTERVAL 10 SECOND AS window_end,
       count(*)::BIGINT AS n, sum(count)::BIGINT AS total
FROM valid GROUP BY ALL"""


def tumble_sum_first_time(spark: SparkSession, base_dir: str, size_s: float = 10) -> DataFrame:
    """Sum per id and tumbling window, with the time text of the window's first-arrived reading."""
    d = assign_tumbling(_valid_once(spark, base_dir), "rt", size_s)
    return d.groupBy("id", "window_start", "window_end").agg(
        F.sum("count").alias("total"), F.min_by("time", "seq").alias("time"))


TUMBLE_SUM_FIRST_TIME_SQL = "WITH " + VALID_READINGS_SQL + f"""
SELECT id, {window_start_sql("rt", 10_000_000)} AS window_start,
       {window_start_sql("rt", 10_000_000)} + INTERVAL 10 SECOND AS window_end,
       sum(count)::BIGINT AS total, arg_min(time, seq) AS time
FROM valid GROUP BY ALL"""


def count_window_sum(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """Sums over consecutive groups of ``n`` readings per id in arrival order (full groups only)."""
    from tidewater.plans.running_jobs import seq_buckets
    d = valid_readings(read_table(spark, base_dir, "readings"))
    return count_windows(d, ["id"], n, bucket=seq_buckets(spark, base_dir))


COUNT_WINDOW_SUM_SQL = "WITH " + VALID_READINGS_SQL + """,
numbered AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq) AS rn FROM valid),
grouped AS (SELECT id, ((rn - 1) // 3 + 1)::BIGINT AS group_no, count(*) AS n, min(seq) AS first_seq,
                   max(seq) AS last_seq, sum(count)::BIGINT AS total FROM numbered GROUP BY ALL)
SELECT id, group_no, first_seq, last_seq, total FROM grouped WHERE n = 3"""


def _proc_windows(spark, base_dir, size_s, need_count=True):
    d = read_table(spark, base_dir, "readings").where(F.col("id").isNotNull())
    if need_count:
        d = d.where(F.col("count").isNotNull())
    return assign_tumbling(one_per_delivery(d), "arrived_at", size_s)


def window_reduce_concat(spark: SparkSession, base_dir: str, size_s: float = 10.0) -> DataFrame:
    """Reduce each id's processing-time window to (sum of count, id twice); a one-row
    window keeps its own time text as the third field."""
    d = _proc_windows(spark, base_dir, size_s)
    g = d.groupBy("id", "window_start", "window_end").agg(
        F.sum("count").alias("total"), F.count(F.lit(1)).alias("_n"), F.min_by("time", "seq").alias("_t"))
    tag = F.when(F.col("_n") >= 2, F.concat("id", "id")).otherwise(F.col("_t"))
    return g.select("id", "window_start", "window_end", "total", tag.alias("tag"))


_PROC_WS = window_start_sql("arrived_at", 10_000_000)

WINDOW_REDUCE_CONCAT_SQL = "WITH " + READINGS_ONCE_SQL + f""",
g AS (SELECT id, {_PROC_WS} AS window_start, sum(count)::BIGINT AS total, count(*) AS n, arg_min(time, seq) AS t
      FROM readings_once WHERE id IS NOT NULL AND count IS NOT NULL GROUP BY id, window_start)
SELECT id, window_start, window_start + INTERVAL 10 SECOND AS window_end, total,
       CASE WHEN n >= 2 THEN id || id ELSE t END AS tag FROM g"""


def window_mean(spark: SparkSession, base_dir: str, size_s: float = 10.0) -> DataFrame:
    """Exact double mean of count per id and processing-time window (exact BIGINT sum / n)."""
    d = _proc_windows(spark, base_dir, size_s)
    g = d.groupBy("id", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("n"), F.sum("count").alias("_s"))
    return g.select("id", "window_start", "window_end", "n",
                    (F.col("_s").cast("double") / F.col("n")).alias("mean"))


WINDOW_MEAN_SQL = "WITH " + READINGS_ONCE_SQL + f"""
SELECT id, {_PROC_WS} AS window_start, {_PROC_WS} + INTERVAL 10 SECOND AS window_end, count(*) AS n,
       sum(count)::DOUBLE / count(*) AS mean
FROM readings_once WHERE id IS NOT NULL AND count IS NOT NULL GROUP BY ALL"""


def window_first_row_bounds(spark: SparkSession, base_dir: str, size_s: float = 10.0) -> DataFrame:
    """Per id and processing-time window: its first-arrived reading and 'start===end' in epoch ms."""
    d = _proc_windows(spark, base_dir, size_s, need_count=False)
    first = F.min_by(F.struct("seq", "count", "time"), "seq")
    g = d.groupBy("id", "window_start", "window_end").agg(first.alias("f"))
    bounds = F.concat(F.unix_millis("window_start").cast("string"), F.lit("==="),
                      F.unix_millis("window_end").cast("string"))
    return g.select("id", "window_start", "window_end", F.col("f.seq").alias("first_seq"),
                    F.col("f.count").alias("first_count"), F.col("f.time").alias("first_time"),
                    bounds.alias("bounds"))


WINDOW_FIRST_ROW_BOUNDS_SQL = "WITH " + READINGS_ONCE_SQL + f""",
g AS (SELECT id, {_PROC_WS} AS window_start, arg_min({{'s': seq, 'c': count, 't': time}}, seq) AS f
      FROM readings_once WHERE id IS NOT NULL GROUP BY ALL)
SELECT id, window_start, window_start + INTERVAL 10 SECOND AS window_end, f.s AS first_seq, f.c AS first_count,
       f.t AS first_time, (epoch_us(window_start) // 1000)::VARCHAR || '===' || (epoch_us(window_start) // 1000 + 10000)::VARCHAR AS bounds
FROM g"""


def session_stats_stream(spark: SparkSession, base_dir: str, gap_s: int = 10) -> DataFrame:
    """Session statistics per id over the readings stream, under a zero-delay shared
    watermark: readings whose session would already have closed are dropped, and
    closed sessions never reopen."""
    return sessions_to_end(valid_stream(stream_table(spark, base_dir, "readings")), gap_s)
