"""Per-row running results, keyed state read-outs and rankings over readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import ranking, running
from tidewater.operators.readings import one_per_delivery, valid_readings
from tidewater.plans.sql_common import READINGS_ONCE_SQL, VALID_READINGS_SQL
from tidewater.sources.tables import read_table, stream_table
from tidewater.streaming.jobs import valid_stream
from tidewater.streaming.ranking import top2_log_to_end


def _readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "readings")


def seq_buckets(spark: SparkSession, base_dir: str, table: str = "readings", col: str = "seq"):
    """Arrival-order buckets sized once from the raw table's order column."""
    from tidewater.operators.scan import order_buckets
    return order_buckets(read_table(spark, base_dir, table).select(col), col)


def running_row_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per id, number readings 1, 2, 3 in arrival order (rows, not the count field)."""
    d = _readings(spark, base_dir).where(F.col("id").isNotNull()).select("seq", "id")
    return running.running_row_count(d, bucket=seq_buckets(spark, base_dir)).select("seq", "id", "running_count")


RUNNING_ROW_COUNT_SQL = "WITH " + READINGS_ONCE_SQL + """
SELECT seq, id, count(*) OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING)::BIGINT AS running_count
FROM readings_once WHERE id IS NOT NULL"""


def running_count_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per id, the running BIGINT sum of count in arrival order."""
    d = (_readings(spark, base_dir).where(F.col("id").isNotNull() & F.col("count").isNotNull())
         .select("seq", "id", "count"))
    return running.running_sum(d, "count", bucket=seq_buckets(spark, base_dir)).select("seq", "id", "running_total")


RUNNING_COUNT_SUM_SQL = "WITH " + READINGS_ONCE_SQL + """
SELECT seq, id, sum(count) OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING)::BIGINT AS running_total
FROM readings_once WHERE id IS NOT NULL AND count IS NOT NULL"""


def _valid(spark, base_dir):
    return valid_readings(_readings(spark, base_dir)).select("seq", "id", "count", "time")


def rolling_max_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every valid reading, the id's largest count and latest time so far."""
    return running.rolling_max_latest(_valid(spark, base_dir), bucket=seq_buckets(spark, base_dir)).select("seq", "id", "max_count", "latest_time")


ROLLING_MAX_LATEST_SQL = "WITH " + VALID_READINGS_SQL + """
SELECT seq, id, max(count) OVER w AS max_count, max(time) OVER w AS latest_time
FROM valid WINDOW w AS (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING)"""


def rolling_max_first_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running maximum count per id, other fields taken from the id's first reading."""
    d = running.rolling_max_first_fields(_valid(spark, base_dir), bucket=seq_buckets(spark, base_dir))
    return d.select("seq", "id", "max_count", F.col("first_time").alias("time"))


ROLLING_MAX_FIRST_FIELDS_SQL = "WITH " + VALID_READINGS_SQL + """
SELECT seq, id, max(count) OVER w AS max_count, first_value(time) OVER w AS time
FROM valid WINDOW w AS (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING)"""


def rolling_max_by_row(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every reading, the earlier-or-current reading of its id with the largest count."""
    d = running.rolling_max_by_row(_valid(spark, base_dir), bucket=seq_buckets(spark, base_dir))
    return d.select("seq", "id", "max_seq", F.col("max_count").alias("count"), F.col("max_time").alias("time"))


ROLLING_MAX_BY_ROW_SQL = "WITH " + VALID_READINGS_SQL + """,
best AS (SELECT seq, id, max({'c': count, 'n': -seq}) OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS b
         FROM valid)
SELECT best.seq, best.id, -best.b.n AS max_seq, v.count, v.time FROM best JOIN valid v ON v.seq = -best.b.n"""


def previous_count_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per reading, the id's previous count and when the id last had the current count."""
    d = (_readings(spark, base_dir).where(F.col("id").isNotNull() & F.col("count").isNotNull())
         .select("seq", "id", "count", "time"))
    return running.previous_lookups(d, bucket=seq_buckets(spark, base_dir)).select("seq", "id", "count", "prev_count", "prev_time_same_count")


PREVIOUS_COUNT_LOOKUP_SQL = "WITH " + READINGS_ONCE_SQL + """
SELECT seq, id, count, lag(count) OVER (PARTITION BY id ORDER BY seq) AS prev_count,
       lag(time) OVER (PARTITION BY id, count ORDER BY seq) AS prev_time_same_count
FROM readings_once WHERE id IS NOT NULL AND count IS NOT NULL"""


def running_count_ttl(spark: SparkSession, base_dir: str, ttl_s: float = 5.0) -> DataFrame:
    """Per-id running row count whose state expires after ``ttl_s`` of arrival time without a write."""
    d = _readings(spark, base_dir).where(F.col("id").isNotNull()).select("seq", "id", "arrived_at")
    return running.running_count_ttl(d, ttl_s, bucket=seq_buckets(spark, base_dir)).select("seq", "id", "running_count")


RUNNING_COUNT_TTL_SQL = "WITH " + READINGS_ONCE_SQL + """,
o AS (SELECT seq, id, arrived_at, row_number() OVER w AS rn, lag(arrived_at) OVER w AS pa
      FROM readings_once WHERE id IS NOT NULL WINDOW w AS (PARTITION BY id ORDER BY seq)),
f AS (SELECT *, max(CASE WHEN pa IS NULL OR epoch_us(arrived_at) - epoch_us(pa) >= 5000000 THEN rn END)
                 OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS lr FROM o)
SELECT seq, id, (rn - lr + 1)::BIGINT AS running_count FROM f"""


def key_history_final(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per id, its whole history of id||count||time entries in arrival order."""
    d = (_readings(spark, base_dir)
         .where(F.col("id").isNotNull() & F.col("count").isNotNull() & F.col("time").isNotNull()))
    entry = F.concat(F.col("id"), F.col("count").cast("string"), F.col("time"))
    return running.key_history(d, entry, bucket=seq_buckets(spark, base_dir))


KEY_HISTORY_FINAL_SQL = "WITH " + READINGS_ONCE_SQL + """
SELECT id, list(id || count::VARCHAR || time ORDER BY seq) AS history, count(*)::BIGINT AS n, max(seq) AS last_seq
FROM readings_once WHERE id IS NOT NULL AND count IS NOT NULL AND time IS NOT NULL GROUP BY id"""


def row_number_by_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number each id's valid readings by count descending, earlier seq first on ties."""
    d = ranking.row_number_by_value(_valid(spark, base_dir), bucket=seq_buckets(spark, base_dir))
    return d.select("seq", "id", "count", "time", "row_num")


ROW_NUMBER_BY_COUNT_SQL = "WITH " + VALID_READINGS_SQL + """
SELECT seq, id, count, time, row_number() OVER (PARTITION BY id ORDER BY count DESC, seq)::BIGINT AS row_num
FROM valid"""


def top2_per_id(spark: SparkSession, base_dir: str, n: int = 2) -> DataFrame:
    """The ``n`` valid readings with the largest count per id."""
    return ranking.top_n(_valid(spark, base_dir), n).select("id", "count", "time", "seq", "row_num")


TOP2_PER_ID_SQL = "WITH " + VALID_READINGS_SQL + """
SELECT id, count, time, seq, row_num FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY count DESC, seq)::BIGINT AS row_num FROM valid)
WHERE row_num <= 2"""


def streaming_top2(spark: SparkSession, base_dir: str) -> DataFrame:
    """The top-2-per-id changelog of the readings stream: retract and add messages for every change, appended."""
    stream = valid_stream(stream_table(spark, base_dir, "readings")).select("seq", "id", "count", "time")
    return top2_log_to_end(stream)


def group_count_sum_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-id reading count and count sum, each update emitted as retract-old then add-new."""
    d = (_readings(spark, base_dir).where(F.col("id").isNotNull() & F.col("count").isNotNull())
         .select("seq", "id", "count"))
    from tidewater.operators.scan import Agg, running as scan
    d = scan(d, ["id"], ["seq"], [Agg("n", "count", F.lit(1)), Agg("total", "sum", F.col("count"))],
             dedup_on="seq", bucket=seq_buckets(spark, base_dir))
    old = F.struct(F.lit(False).alias("is_add"), (F.col("n") - 1).alias("n"),
                   (F.col("total") - F.col("count")).alias("total"))
    new = F.struct(F.lit(True).alias("is_add"), F.col("n").alias("n"), F.col("total").alias("total"))
    ev = F.when(F.col("n") > 1, F.array(old, new)).otherwise(F.array(new))
    return (d.select(F.col("seq").alias("change_seq"), "id", F.explode(ev).alias("e"))
             .select("change_seq", "e.is_add", "id", "e.n", "e.total"))


GROUP_COUNT_SUM_CHANGELOG_SQL = "WITH " + READINGS_ONCE_SQL + """,
r AS (SELECT seq, id, count, count(*) OVER w AS n, sum(count) OVER w AS total
      FROM readings_once WHERE id IS NOT NULL AND count IS NOT NULL
      WINDOW w AS (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING))
SELECT seq AS change_seq, false AS is_add, id, (n - 1)::BIGINT AS n, (total - count)::BIGINT AS total FROM r WHERE n > 1
UNION ALL
SELECT seq, true, id, n::BIGINT, total::BIGINT FROM r"""
