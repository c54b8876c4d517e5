"""Table functions that SQL text can call on all rows of a key and window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import udtf


@udtf(returnType="id string, window_start timestamp, first_seq bigint, n bigint, rise bigint")
class RisingRuns:
    """Stretches of at least two neighbouring rows in which every count exceeds the one before.

    Gets rows (id, window_start, rt, seq, count) in order; holds one run at a time.
    """

    def __init__(self):
        self.first = self.last = None
        self.n = 0

    def found(self):
        if self.n > 1:
            yield self.first["id"], self.first["window_start"], self.first["seq"], self.n, self.last - self.first["count"]

    def eval(self, row):
        if self.n and row["count"] > self.last:
            self.n += 1
        else:
            yield from self.found()
            self.first, self.n = row, 1
        self.last = row["count"]

    def terminate(self):
        yield from self.found()


def call_per_window(rows: DataFrame, function, order: str = "rt, seq") -> DataFrame:
    """Call a table function from SQL text once for every id and window of ``rows``, which it gets in ``order``."""
    spark = rows.sparkSession
    spark.udtf.register("per_window", function)
    return spark.sql(
        f"SELECT * FROM per_window(TABLE({{rows}}) PARTITION BY (id, window_start) ORDER BY ({order}))", rows=rows)
