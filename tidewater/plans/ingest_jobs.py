"""Jobs that start from raw reading lines (socket, file or topic messages)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import ingest, lateness, routing
from tidewater.operators.scan import Agg
from tidewater.plans.sql_common import READING_LINES_PARSED_SQL, window_start_sql
from tidewater.session import shared_dir
from tidewater.sources.lines import stream_lines
from tidewater.sources.tables import read_table, stream_table
from tidewater.streaming import lateness as late_stream
from tidewater.streaming.jobs import start, written_outputs
from tidewater.streaming.running import running_to_end


def _lines(spark, base_dir):
    return read_table(spark, base_dir, "reading_lines").distinct()


def _line_stream(spark, base_dir):
    """The lines as they arrive, each delivery once."""
    return stream_table(spark, base_dir, "reading_lines").dropDuplicates(["line_id"])


def _line_buckets(spark, base_dir):
    from tidewater.plans.running_jobs import seq_buckets
    return seq_buckets(spark, base_dir, "reading_lines", "line_id")


def _valid_lines(spark, base_dir, **kw):
    return ingest.accepted(ingest.parse_reading_lines(_lines(spark, base_dir), **kw))


def ingest_reading_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed readings from the stream of raw lines; lines that fail go to a rejects table with the reason."""
    parsed = ingest.parse_reading_lines(_line_stream(spark, base_dir))
    typed = ingest.accepted(parsed).select("line_id", "id", "count", "time", "rt", "arrived_at")
    return written_outputs("ingested-lines", typed=typed, rejects=ingest.rejected(parsed))["typed"]


def ingest_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """The lines that failed ingestion, each with the reason."""
    return ingest.rejected(ingest.parse_reading_lines(_lines(spark, base_dir)))


INGEST_READING_LINES_SQL = "WITH " + READING_LINES_PARSED_SQL + """
SELECT line_id, id, count, time, rt, arrived_at::TIMESTAMP AS arrived_at FROM lines_valid"""


def ingest_spaced_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed readings from a stream of space-separated ``id count [tag]`` lines; other lines are quarantined."""
    parsed = ingest.parse_spaced_lines(_line_stream(spark, base_dir))
    typed = ingest.accepted(parsed).select("line_id", "id", "count", "tag")
    return written_outputs("spaced-lines", typed=typed, quarantine=ingest.rejected(parsed))["typed"]


INGEST_SPACED_LINES_SQL = """
WITH l AS (SELECT DISTINCT line_id, value FROM reading_lines),
s AS (SELECT line_id, string_split(value, ' ') AS f FROM l)
SELECT line_id, f[1] AS id, TRY_CAST(f[2] AS INTEGER) AS count, CASE WHEN len(f) >= 3 THEN f[3] END AS tag
FROM s WHERE len(f) >= 2 AND f[1] <> '' AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL"""


def side_output_routing(spark: SparkSession, base_dir: str, threshold: int = 30) -> DataFrame:
    """A stream of lines routed to the ``main`` output when count exceeds the threshold, else to ``low``.

    Lines that don't parse go to a quarantine of their own; the result holds both routes.
    """
    routed, rejects = route_lines(_line_stream(spark, base_dir), threshold)
    main, low = (routed.where(F.col("route") == name) for name in ("main", "low"))
    outputs = written_outputs("routed-lines", main=main, low=low, quarantine=rejects)
    return outputs["main"].unionByName(outputs["low"])


SIDE_OUTPUT_ROUTING_SQL = "WITH " + READING_LINES_PARSED_SQL + """
SELECT line_id, f1 AS id, cnt AS count, f3 AS time, CASE WHEN cnt > 30 THEN 'main' ELSE 'low' END AS route
FROM lines_typed WHERE nf >= 3 AND cnt IS NOT NULL"""


def split_union_reduce(spark: SparkSession, base_dir: str, threshold: int = 50) -> DataFrame:
    """Label the stream of lines by route and keep a running max count and latest time per id over both routes."""
    d = ingest.accepted(ingest.parse_reading_lines(_line_stream(spark, base_dir)))
    merged = routing.label_by_threshold(d, "count", threshold, "high", "low", "route").select(
        "line_id", "id", "count", "time", "route")
    r = running_to_end(merged, "split-union", "id", "line_id", [
        Agg("max_count", "max", F.col("count")), Agg("latest_time", "max", F.col("time"))])
    label = F.concat(F.col("max_count").cast("string"), F.lit("--"), F.col("latest_time"))
    return r.select("line_id", "id", "max_count", "latest_time", label.alias("label"))


SPLIT_UNION_REDUCE_SQL = "WITH " + READING_LINES_PARSED_SQL + """,
r AS (SELECT line_id, id, max(count) OVER w AS max_count, max(time) OVER w AS latest_time FROM lines_valid
      WINDOW w AS (PARTITION BY id ORDER BY line_id ROWS UNBOUNDED PRECEDING))
SELECT *, max_count::VARCHAR || '--' || latest_time AS label FROM r"""


def keyed_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per id, number each valid line of the stream by arrival (1, 2, 3, ...); the numbered rows are its history."""
    d = ingest.accepted(ingest.parse_reading_lines(_line_stream(spark, base_dir))).select(
        "line_id", "id", "count", "time")
    r = running_to_end(d, "keyed-state", "id", "line_id", [Agg("running_count", "count", F.lit(1))])
    return r.select("line_id", "id", "running_count")


KEYED_STATE_SQL = "WITH " + READING_LINES_PARSED_SQL + """
SELECT line_id, id, count(*) OVER (PARTITION BY id ORDER BY line_id ROWS UNBOUNDED PRECEDING)::BIGINT AS running_count
FROM lines_valid"""


def processing_timer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Timers at each valid line's event time that have fired; one row per distinct (id, due) with the first line.

    The time text of every valid line is written to an output of its own.  The
    registered timers are the stream's state, so they outlive a restart.
    """
    lines = ingest.accepted(ingest.parse_reading_lines(_line_stream(spark, base_dir)))
    written_outputs("time-texts", texts=lines.select("line_id", "time"))
    timers = lines.groupBy("id", F.unix_millis("rt").alias("due_ms")).agg(F.min("line_id").alias("first_line_id"))
    out = shared_dir(spark, "timers")

    def keep(registered: DataFrame, batch_id: int) -> None:
        registered.write.mode("overwrite").parquet(f"{out}/registered")

    timers.writeStream.outputMode("complete").foreachBatch(keep).option(
        "checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    return spark.read.parquet(f"{out}/registered").where(F.col("due_ms") <= F.unix_millis(F.current_timestamp()))


PROCESSING_TIMER_SQL = "WITH " + READING_LINES_PARSED_SQL + """
SELECT id, epoch_us(rt) // 1000 AS due_ms, min(line_id) AS first_line_id FROM lines_valid GROUP BY ALL"""


def topic_csv_to_json(spark: SparkSession, base_dir: str, wanted_id: str = "001") -> DataFrame:
    """A stream of CSV messages of one id written as compact JSON objects; messages that don't parse are quarantined."""
    p = ingest.parse_reading_lines(_line_stream(spark, base_dir), count_type="bigint", check_time=False)
    d = ingest.accepted(p).where(F.col("id") == wanted_id)
    value = F.to_json(F.struct("id", "count", "time"), {"ignoreNullFields": "false"})
    messages = d.select("line_id", value.alias("value"))
    return written_outputs("json-messages", messages=messages, quarantine=ingest.rejected(p))["messages"]


TOPIC_CSV_TO_JSON_SQL = """
WITH l AS (SELECT DISTINCT line_id, value FROM reading_lines),
s AS (SELECT line_id, string_split(value, ',') AS f FROM l)
SELECT line_id, json_object('id', f[1], 'count', TRY_CAST(f[2] AS BIGINT), 'time', f[3])::VARCHAR AS value
FROM s WHERE len(f) >= 3 AND f[1] = '001' AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL"""


def _tagged_lines(spark, base_dir, size_s):
    d = _valid_lines(spark, base_dir).select("line_id", "id", "count", "time", "rt")
    return lateness.tag_lateness(d, size_s, order="line_id", dedup=False, bucket=_line_buckets(spark, base_dir))


def _tagged_stream(spark, base_dir, name, size_s):
    """Run the lines as a stream: lines that don't parse into one folder, tagged readings into another, returned."""
    parsed = ingest.parse_reading_lines(stream_table(spark, base_dir, "reading_lines"))
    rejects = shared_dir(spark, f"{name}-rejects")
    quarantine = start(ingest.rejected(parsed).dropDuplicates(["line_id"]), f"{rejects}/lines", f"{rejects}/checkpoint")
    valid = ingest.accepted(parsed).select("line_id", "id", "count", "time", "rt")
    tagged = late_stream.tagged_to_end(valid, name, size_s, order="line_id")
    quarantine.awaitTermination()
    return tagged


def event_time_window(spark: SparkSession, base_dir: str, size_s: float = 10.0) -> DataFrame:
    """On-time window sums per id over the stream of reading lines; late and rejected lines are written apart."""
    return late_stream.window_sums(spark, _tagged_stream(spark, base_dir, "line-windows", size_s)).drop("first_order")


_LINES_WM_SQL = READING_LINES_PARSED_SQL + """,
lw AS (SELECT *, max(rt) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS w,
              """ + window_start_sql("rt", 10_000_000) + """ AS window_start FROM lines_valid),
lon AS (SELECT *, window_start + INTERVAL 10 SECOND AS window_end FROM lw
        WHERE w IS NULL OR w < window_start + INTERVAL 10 SECOND)"""

EVENT_TIME_WINDOW_SQL = "WITH " + _LINES_WM_SQL + """
SELECT id, window_start, window_end, sum(count)::BIGINT AS total, arg_min(time, line_id) AS time FROM lon GROUP BY ALL"""


def event_time_late_lines(spark: SparkSession, base_dir: str, size_s: float = 10.0) -> DataFrame:
    """The side output of :func:`event_time_window`: lines whose window had closed."""
    return _tagged_lines(spark, base_dir, size_s).where(F.col("tag") == lateness.LATE)


def topic_window_stats(spark: SparkSession, base_dir: str, size_s: float = 10.0) -> DataFrame:
    """Window count, sum and integer average per id over a stream of messages; late and rejected ones are written apart."""
    return late_stream.window_stats(spark, _tagged_stream(spark, base_dir, "topic-windows", size_s))


TOPIC_WINDOW_STATS_SQL = "WITH " + _LINES_WM_SQL + """
SELECT id, window_start, window_end, count(*)::BIGINT AS cnt, sum(count)::BIGINT AS total,
       (sum(count) // count(*))::BIGINT AS avg_count FROM lon GROUP BY ALL"""


def measure_lines_sum(spark: SparkSession, path: str, length: int = 9, files_per_batch: int = 1000) -> DataFrame:
    """Lines of text files as double-valued measures, summed per key and first ``length`` characters of the time text.

    Each file in the folder ``path`` is read once, at most ``files_per_batch``
    at a time.  Lines with fewer than three fields or without a decimal number
    are quarantined with the name of their file.
    """
    lines = stream_lines(spark, "text", path, lineSep="\n", maxFilesPerTrigger=files_per_batch).select(
        "value", F.col("_metadata.file_name").alias("file"))
    measures, rejects = ingest.parse_measure_lines(lines, key="file")
    kept = written_outputs("measure-lines", measures=measures, quarantine=rejects)["measures"]
    return kept.groupBy("key", F.substring("times", 1, length).alias("times")).agg(F.sum("wd").alias("wd"))


def event_time_millis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per reading: the time text, its strict UTC parse, epoch milliseconds, and whether it parsed."""
    from tidewater.functions.parsing import parse_event_time
    from tidewater.operators.readings import one_per_delivery
    d = one_per_delivery(read_table(spark, base_dir, "readings").select("seq", "time"))
    rt = parse_event_time("time")
    return d.select("seq", "time", rt.alias("rt"), F.unix_millis(rt).alias("millis"),
                    rt.isNotNull().alias("ok"))


EVENT_TIME_MILLIS_SQL = """
WITH r AS (SELECT DISTINCT seq, time FROM readings),
p AS (SELECT seq, time, CASE WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                             THEN try_strptime(time, '%Y-%m-%d %H:%M:%S') END AS rt FROM r)
SELECT seq, time, rt, epoch_us(rt) // 1000 AS millis, rt IS NOT NULL AS ok FROM p"""


def route_lines(lines: DataFrame, threshold: int = 30) -> tuple[DataFrame, DataFrame]:
    """Parsed reading lines labelled ``main`` (count above the threshold) or ``low``,
    and the lines that do not parse (with the reason).  Works on tables and streams."""
    p = ingest.parse_reading_lines(lines, check_time=False)
    route = F.when(F.col("count") > threshold, F.lit("main")).otherwise(F.lit("low"))
    ok = ingest.accepted(p).select("line_id", "id", "count", "time", route.alias("route"))
    return ok, ingest.rejected(p)


def write_routes(lines: DataFrame, out_dir: str, checkpoint: str | None = None, threshold: int = 30):
    """Write each route to its own output (``route=main``, ``route=low``) and the
    unparseable lines to ``rejects``; on a stream, returns the two started queries."""
    ok, bad = route_lines(lines, threshold)
    if lines.isStreaming:
        q1 = (ok.writeStream.format("parquet").partitionBy("route").option("path", f"{out_dir}/routes")
              .option("checkpointLocation", f"{checkpoint}/routes").trigger(availableNow=True).start())
        q2 = (bad.writeStream.format("parquet").option("path", f"{out_dir}/rejects")
              .option("checkpointLocation", f"{checkpoint}/rejects").trigger(availableNow=True).start())
        return q1, q2
    ok.write.mode("errorifexists").partitionBy("route").parquet(f"{out_dir}/routes")
    bad.write.mode("errorifexists").parquet(f"{out_dir}/rejects")
    return None


def write_ingested(lines: DataFrame, out_dir: str, checkpoint: str | None = None):
    """Write the typed readings to ``typed`` and every other line with its reason to
    ``rejects``; on a stream, returns the two started queries."""
    p = ingest.parse_reading_lines(lines)
    typed = ingest.accepted(p).select("line_id", "id", "count", "time", "rt", "arrived_at")
    bad = ingest.rejected(p)
    if lines.isStreaming:
        return tuple(
            d.writeStream.format("parquet").option("path", f"{out_dir}/{name}")
             .option("checkpointLocation", f"{checkpoint}/{name}").trigger(availableNow=True).start()
            for name, d in (("typed", typed), ("rejects", bad)))
    typed.write.mode("errorifexists").parquet(f"{out_dir}/typed")
    bad.write.mode("errorifexists").parquet(f"{out_dir}/rejects")
    return None
