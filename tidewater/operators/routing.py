"""Routing rows by predicate, and merging routes back together.

A route is a label column; one filter per label gives the separate
streams.  Merging projects each side to one schema and unions by name,
keeping duplicates.  All of it is narrow: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def label_by_threshold(df: DataFrame, value: str, threshold, above: str, otherwise: str,
                       out: str = "label") -> DataFrame:
    """``above`` when ``value > threshold``, else ``otherwise`` (rows with a null value get null)."""
    c = F.col(value)
    return df.withColumn(out, F.when(c > threshold, F.lit(above)).when(c.isNotNull(), F.lit(otherwise)))


def split_routes(df: DataFrame, label: str, labels) -> dict[str, DataFrame]:
    """One DataFrame per label value (a filter each; Spark prunes unused routes)."""
    return {name: df.where(F.col(label) == name) for name in labels}


def merge(*sides: DataFrame, tags: list[str] | None = None, tag_col: str = "source") -> DataFrame:
    """Union sides by column name keeping duplicates, optionally tagging each side."""
    out = None
    for i, s in enumerate(sides):
        if tags is not None:
            s = s.withColumn(tag_col, F.lit(tags[i]))
        out = s if out is None else out.unionByName(s)
    return out


def connect_map(a: DataFrame, b: DataFrame, map_a, map_b) -> DataFrame:
    """Map each side with its own function into one schema, then merge."""
    return map_a(a).unionByName(map_b(b))


def connect_flat_map(a: DataFrame, b: DataFrame, flat_a: Column, flat_b: Column, keep: list[str],
                     out: str = "text") -> DataFrame:
    """Expand each side's rows into any number of values (array expressions), then merge."""
    return (a.select(*keep, F.explode(flat_a).alias(out))
             .unionByName(b.select(*keep, F.explode(flat_b).alias(out))))
