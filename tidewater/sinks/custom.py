"""Delivery through a user-supplied writer with ``open`` / ``process`` / ``close``.

The same writer object serves a stream (``writeStream.foreach``) and a
table (one call per partition).  ``open`` receives the partition and the
epoch (micro-batch) id, so a writer can make a replayed epoch overwrite
what it wrote before instead of writing it twice.
"""

from __future__ import annotations

import json
from datetime import datetime, timezone

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame


def deliver(df: DataFrame, writer, checkpoint: str | None = None):
    """Send every row to ``writer``; returns the streaming query for a stream."""
    if df.isStreaming:
        w = df.writeStream.foreach(writer)
        if checkpoint:
            w = w.option("checkpointLocation", checkpoint)
        return w.start()

    def run_partition(rows):
        from pyspark import TaskContext
        ctx = TaskContext.get()
        pid = ctx.partitionId() if ctx else 0
        error = None
        if writer.open(pid, 0):
            try:
                for r in rows:
                    writer.process(r)
            except Exception as e:
                error = e
                raise
            finally:
                writer.close(error)

    df.foreachPartition(run_partition)
    return None


class JsonLinesFolderWriter:
    """Example writer: each partition and epoch becomes one JSON-lines file in a
    folder on shared storage, given as a URI; a replayed epoch replaces its own
    file.  Timestamps are written in UTC."""

    def __init__(self, folder: str):
        self.folder = folder
        self._f = None
        self._tmp = None
        self._final = None

    def open(self, partition_id: int, epoch_id: int) -> bool:
        self._fs, folder = FileSystem.from_uri(self.folder)
        self._fs.create_dir(folder)
        name = f"part-{epoch_id:06d}-{partition_id:05d}.jsonl"
        # Spark's readers leave out files whose names begin with a dot.
        self._final, self._tmp = f"{folder}/{name}", f"{folder}/.{name}"
        self._f = self._fs.open_output_stream(self._tmp)
        return True

    def process(self, row) -> None:
        d = row.asDict()
        for k, v in d.items():
            if isinstance(v, datetime):
                d[k] = v.astimezone(timezone.utc).isoformat()
            elif hasattr(v, "isoformat"):
                d[k] = v.isoformat()
        self._f.write((json.dumps(d, ensure_ascii=False) + "\n").encode())

    def close(self, error) -> None:
        if self._f is not None:
            self._f.close()
            if error is None:
                self._fs.move(self._tmp, self._final)
