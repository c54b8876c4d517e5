"""SQL fragments (DuckDB dialect) shared by the independent checks of the jobs."""

# One row per delivery, with the strictly parsed UTC event time rt.
READINGS_ONCE_SQL = """
readings_once AS (SELECT DISTINCT seq, id, count, time, arrived_at FROM readings),
readings_rt AS (
  SELECT *, CASE WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN try_strptime(time, '%Y-%m-%d %H:%M:%S') END AS rt
  FROM readings_once)"""

# Valid readings: id, count and event time all present.
VALID_READINGS_SQL = READINGS_ONCE_SQL + """,
valid AS (SELECT * FROM readings_rt WHERE id IS NOT NULL AND count IS NOT NULL AND rt IS NOT NULL)"""


def window_start_sql(ts: str, size_us: int, offset_us: int = 0) -> str:
    """Epoch-aligned window start as a DuckDB expression."""
    x = f"epoch_us({ts})"
    return f"make_timestamp({x} - ((({x} - {offset_us}) % {size_us}) + {size_us}) % {size_us})"


# Lines split on ',' with the typed fields of a valid reading line.
READING_LINES_PARSED_SQL = """
lines_once AS (SELECT DISTINCT line_id, value, arrived_at FROM reading_lines),
lines_split AS (SELECT *, string_split(value, ',') AS f FROM lines_once),
lines_typed AS (
  SELECT line_id, value, arrived_at, len(f) AS nf, f[1] AS f1, f[2] AS f2, f[3] AS f3,
         CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS cnt,
         CASE WHEN regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(f[3], '%Y-%m-%d %H:%M:%S') END AS rt
  FROM lines_split),
lines_valid AS (SELECT line_id, f1 AS id, cnt AS count, f3 AS time, rt, arrived_at FROM lines_typed
                WHERE nf >= 3 AND cnt IS NOT NULL AND rt IS NOT NULL)"""
