"""Entry points for user-supplied functions: per-window functions and keyed processes.

Built-in operators cover the common cases; these run arbitrary Python when
a job needs it, with Arrow batches between the JVM and Python.
"""

from __future__ import annotations

from collections import namedtuple
from collections.abc import Callable
from itertools import chain, groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType, TimestampType

from tidewater.operators.windows import assign_tumbling


def apply_per_window(df: DataFrame, keys: list[str], time_col: str, size_s: float,
                     fn: Callable, schema, offset_s: float = 0.0) -> DataFrame:
    """Call ``fn(rows)`` once with all rows of each key and tumbling window; it
    returns any number of tuples in the order of ``schema``.

    ``rows`` is a list of named tuples with the columns of ``df`` and the bounds
    ``window_start`` and ``window_end``; times are datetimes without a zone, in
    the session's time zone.  Most windows hold a few rows, for which a pandas
    frame would cost far more than the function; one that needs a frame makes it
    with ``pandas.DataFrame(rows)``.

    Rows are clustered by (key, window) with one shuffle and sorted within
    each partition; a ``mapInPandas`` pass then cuts the sorted Arrow
    batches into groups in Python, so many small windows cost one Python
    call each instead of one JVM round trip each.  A group is bounded by one
    key's rows within one window, so it stays small even for a hot key.
    """
    d = assign_tumbling(df, time_col, size_s, offset_s)
    group = [*keys, "window_start"]
    # An explicit partition count keeps the Python stage parallel: adaptive
    # execution would merge small shuffle partitions into one task.
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    clustered = d.repartition(n, *group).sortWithinPartitions(*group)
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return clustered.mapInPandas(_grouped(fn, group, d.columns, fields), fields)


def _grouped(fn: Callable, group: list[str], columns: list[str], fields: StructType, flush_every: int = 10_000):
    """Cut sorted batches into groups, call ``fn`` per group, and hand results
    back in large frames (one Arrow conversion per frame, not per group)."""
    key = itemgetter(*map(columns.index, group))

    def rows(pdf):
        row = namedtuple("Row", columns, rename=True)._make
        times = [pdf[c].dtype.kind == "M" for c in columns]
        return map(row, zip(*(pdf[c].to_numpy("datetime64[us]" if t else None).tolist() for c, t in zip(columns, times))))

    def frame(found):
        import pandas as pd
        return pd.DataFrame({
            f.name: pd.Series(values, dtype="datetime64[us]" if isinstance(f.dataType, TimestampType) else object)
            for f, values in zip(fields, zip(*found))})

    def run(batches):
        done = []
        for _, members in groupby(chain.from_iterable(map(rows, batches)), key):
            done.extend(fn(list(members)) or ())
            if len(done) >= flush_every:
                yield frame(done)
                done = []
        if done:
            yield frame(done)

    return run


def keyed_process(df: DataFrame, keys: list[str], processor, schema, time_mode: str = "None",
                  output_mode: str = "append") -> DataFrame:
    """Run a user ``StatefulProcessor`` per key (state, timers, TTL), on a stream."""
    return df.groupBy(*keys).transformWithStateInPandas(processor, schema, output_mode, time_mode)
