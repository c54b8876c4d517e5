"""Grouped aggregates that follow a log of added and withdrawn rows.

A log message puts a row into a slot (say, rank 2 of an id) or empties it.  The
rows that now fill the slots are kept as a table, a second one holds them by
group, and a third the aggregates of every group.  A batch of messages updates
the slots it names, moves their rows between groups, and computes only those
groups again, from all rows they still hold: a maximum falls back to the next
value when its row is withdrawn.  Messages that come twice change nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.sinks.keyed_table import KeyedTable, kept


class GroupsOfSlots:
    """``foreachBatch`` function that keeps ``aggregates`` per ``group`` current under ``path``.

    schema: the columns of a message, among them ``is_add`` (false empties the
    slot).  slot: the columns that name a slot.  order: tells which message of a
    slot is the last.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, slot: list[str], order: Column,
                 group: list[str], aggregates: dict[str, Column], buckets: int = 16):
        self.slot, self.order, self.group = slot, order, group
        self.aggregates = [column.alias(name) for name, column in aggregates.items()]
        self.slots = KeyedTable(spark, f"{path}/slots", schema, slot, buckets=buckets)
        self.members = KeyedTable(spark, f"{path}/members", schema, [*group, *slot], group, buckets)
        result = spark.createDataFrame([], schema).groupBy(*group).agg(*self.aggregates).schema
        self.totals = KeyedTable(spark, f"{path}/totals", result, group, buckets=buckets)

    def __call__(self, messages: DataFrame, version: int) -> None:
        names = self.slots.schema.names
        with kept(messages.select(*names)) as messages, kept(self.slots.newer(messages, self.order, version)) as after:
            held = self.slots.read(version - 1, self.slots.touched(after))
            with kept(held.join(after, self.slots.same_key(held, after), "left_semi").filter("is_add")) as before:
                entered = after.filter("is_add")
                left = before.join(entered, self.members.same_key(before, entered), "left_anti")
                self.members.put(entered, version, gone=left)
                groups = before.select(*self.group).union(entered.select(*self.group)).distinct()
                members = self.members.read(version, self.totals.touched(groups))
                current = members.join(groups, self.totals.same_key(members, groups), "left_semi").groupBy(
                    *self.group).agg(*self.aggregates)
                self.totals.put(current, version, gone=groups)
            self.slots.put(after, version)
