"""Console output with a label, for one or several printed results of a job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled(df: DataFrame, label: str, col: str = "label") -> DataFrame:
    """Prefix every row with the name of the output it belongs to."""
    return df.select(F.lit(label).alias(col), *df.columns)


def print_result(df: DataFrame, label: str | None = None, n: int | None = None):
    """Print a table (``show``) or start a console stream; all rows, or the first ``n`` (of each micro-batch)."""
    d = labelled(df, label) if label else df
    if d.isStreaming:
        return d.writeStream.format("console").option("truncate", "false").option("numRows", n or 2**31 - 1).start()
    d.show(n or d.count() or 1, truncate=False)
    return None
