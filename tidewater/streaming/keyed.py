"""Keyed state processors for ``groupBy(key).transformWithStateInPandas``.

Each processor keeps a small state per key in the state store (RocksDB on a
cluster), so a key's history is never held in memory.  Within one
micro-batch a key's rows arrive unordered and in chunks; they are sorted by
the arrival column before being folded.  Order across micro-batches is the
source's responsibility (a table read as a stream in arrival order keeps it).

Output of a processor equals the batch operator of the same name over the
same rows, so a stream and a stored-log job agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

RUNNING_STATE = "n long, total long, max_count long, max_time string, first_time string"
RUNNING_OUTPUT = ("seq long, id string, count long, running_count long, running_total long, "
                  "max_count long, latest_time string, first_time string")


def _sorted_rows(rows: Iterator[pd.DataFrame], order: str) -> pd.DataFrame:
    chunks = [c for c in rows if len(c)]
    if not chunks:
        return pd.DataFrame()
    d = pd.concat(chunks, ignore_index=True)
    return d.drop_duplicates(subset=[order]).sort_values(order, kind="stable").reset_index(drop=True)


def _none(v):
    return None if v is None or (isinstance(v, float) and pd.isna(v)) or v is pd.NA else v


class RunningProcessor(StatefulProcessor):
    """Per key in arrival order: row count, sum of count, running maximum count,
    greatest time text and the first row's time; one output row per input row."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("running", RUNNING_STATE)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        d = _sorted_rows(rows, "seq")
        if d.empty:
            return
        if self.state.exists():
            n, total, mx, mt, ft = self.state.get()
        else:
            n, total, mx, mt, ft = 0, None, None, None, None
        out = []
        for seq, count, time in zip(d["seq"], d["count"], d["time"]):
            count, time = _none(count), _none(time)
            n += 1
            if count is not None:
                total = count if total is None else total + int(count)
                mx = count if mx is None else max(mx, int(count))
            if time is not None:
                mt = time if mt is None else max(mt, time)
            if n == 1:
                ft = time
            out.append((int(seq), key[0], count, n, total, mx, mt, ft))
        self.state.update((n, total, mx, mt, ft))
        yield pd.DataFrame(out, columns=["seq", "id", "count", "running_count", "running_total",
                                         "max_count", "latest_time", "first_time"])

    def close(self) -> None:
        pass


TOP2_STATE = "c1 long, s1 long, t1 string, c2 long, s2 long, t2 string"
TOP2_OUTPUT = "change_seq long, is_add boolean, row_num int, id string, seq long, count long, time string"


class Top2ChangelogProcessor(StatefulProcessor):
    """Keeps the two largest-count rows per key (earlier seq first on ties) and emits
    a retraction and an addition for every rank whose holder changes."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("top2", TOP2_STATE)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        d = _sorted_rows(rows, "seq")
        if d.empty:
            return
        top = []
        if self.state.exists():
            c1, s1, t1, c2, s2, t2 = self.state.get()
            top = [(c1, -s1, t1)] + ([(c2, -s2, t2)] if s2 is not None else [])
        out = []
        for seq, count, time in zip(d["seq"], d["count"], d["time"]):
            new = sorted(top + [(int(count), -int(seq), time)], reverse=True)[:2]
            for r in (1, 2):
                old_h = top[r - 1] if len(top) >= r else None
                new_h = new[r - 1] if len(new) >= r else None
                if old_h != new_h:
                    if old_h is not None:
                        out.append((int(seq), False, r, key[0], -old_h[1], old_h[0], old_h[2]))
                    out.append((int(seq), True, r, key[0], -new_h[1], new_h[0], new_h[2]))
            top = new
        first, second = top[0], (top[1] if len(top) > 1 else (None, None, None))
        self.state.update((first[0], -first[1], first[2], second[0],
                           None if second[1] is None else -second[1], second[2]))
        if out:
            yield pd.DataFrame(out, columns=["change_seq", "is_add", "row_num", "id", "seq", "count", "time"])

    def close(self) -> None:
        pass


TTL_OUTPUT = "seq long, id string, running_count long"


class ArrivalTtlCountProcessor(StatefulProcessor):
    """Running row count per key that restarts at 1 when the gap in arrival time to
    the key's previous row reaches the TTL.  Only arrival times decide, so the
    speed at which batches are processed changes nothing."""

    def __init__(self, ttl_ms: int = 5000):
        self.ttl_ms = ttl_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("count", "n long, last_us long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        d = _sorted_rows(rows, "seq")
        if d.empty:
            return
        n, last = self.state.get() if self.state.exists() else (0, None)
        out = []
        for seq, arrived in zip(d["seq"], d["arrived_at"]):
            us = int(pd.Timestamp(arrived).value // 1000)
            n = 1 if last is None or us - last >= self.ttl_ms * 1000 else n + 1
            last = us
            out.append((int(seq), key[0], n))
        self.state.update((n, last))
        yield pd.DataFrame(out, columns=["seq", "id", "running_count"])

    def close(self) -> None:
        pass


KEYED_STATE_OUTPUT = ("line_id long, id string, running_count long, history_size long, "
                      "prev_count long, prev_time_same_count string")


class KeyedStateProcessor(StatefulProcessor):
    """Numbers each row by arrival (value state), appends ``id||count||time`` to the
    key's history (list state), and keeps the previous count and the last time
    per count (two map lookups, so an id never collides with a count)."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.count = handle.getValueState("count", "n long")
        self.history = handle.getListState("history", "entry string")
        self.last = handle.getValueState("last_count", "c long")
        self.time_by_count = handle.getMapState("time_by_count", "c long", "t string")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        d = _sorted_rows(rows, "line_id")
        if d.empty:
            return
        n = self.count.get()[0] if self.count.exists() else 0
        size = sum(1 for _ in self.history.get()) if self.history.exists() else 0
        out = []
        for line_id, count, time in zip(d["line_id"], d["count"], d["time"]):
            n += 1
            self.history.appendValue((f"{key[0]}{int(count)}{time}",))
            size += 1
            prev = self.last.get()[0] if self.last.exists() else None
            seen = (self.time_by_count.getValue((int(count),))[0]
                    if self.time_by_count.containsKey((int(count),)) else None)
            self.last.update((int(count),))
            self.time_by_count.updateValue((int(count),), (time,))
            out.append((int(line_id), key[0], n, size, prev, seen))
        self.count.update((n,))
        yield pd.DataFrame(out, columns=["line_id", "id", "running_count", "history_size",
                                         "prev_count", "prev_time_same_count"])

    def close(self) -> None:
        pass


TIMER_OUTPUT = "id string, due_ms long, first_line_id long, fired boolean"


class ProcessingTimerProcessor(StatefulProcessor):
    """Registers a processing-time timer at each row's event time (epoch ms) and
    reports each distinct timer once when it fires; timers already due fire at
    the next batch boundary.  Registration rows are emitted with ``fired`` false."""

    def __init__(self, order: str = "line_id"):
        self.order = order

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.first = handle.getMapState("first_line", "due long", "line long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        d = _sorted_rows(rows, self.order)
        out = []
        for line_id, due in zip(d.get(self.order, []), d.get("due_ms", [])):
            due, line_id = int(due), int(line_id)
            if not self.first.containsKey((due,)):
                self.first.updateValue((due,), (line_id,))
                self.handle.registerTimer(due)
                out.append((key[0], due, line_id, False))
        if out:
            yield pd.DataFrame(out, columns=["id", "due_ms", "first_line_id", "fired"])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        due = expiredTimerInfo.getExpiryTimeInMs()
        line = self.first.getValue((due,))[0] if self.first.containsKey((due,)) else None
        yield pd.DataFrame([(key[0], due, line, True)], columns=["id", "due_ms", "first_line_id", "fired"])

    def close(self) -> None:
        pass


COUNT_WINDOW_OUTPUT = "id string, group_no long, first_seq long, last_seq long, total long"


class CountWindowProcessor(StatefulProcessor):
    """Consecutive groups of ``n`` rows per key in arrival order; a group is emitted
    when it fills, and a partial group waits in state for the rest."""

    def __init__(self, n: int = 3):
        self.n = n

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("group", "group_no long, k long, first_seq long, total long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        d = _sorted_rows(rows, "seq")
        if d.empty:
            return
        g, k, first, total = self.state.get() if self.state.exists() else (1, 0, None, 0)
        out = []
        for seq, count in zip(d["seq"], d["count"]):
            if k == 0:
                first, total = int(seq), 0
            k += 1
            total += int(count)
            if k == self.n:
                out.append((key[0], g, first, int(seq), total))
                g, k, first, total = g + 1, 0, None, 0
        self.state.update((g, k, first, total))
        if out:
            yield pd.DataFrame(out, columns=["id", "group_no", "first_seq", "last_seq", "total"])

    def close(self) -> None:
        pass
