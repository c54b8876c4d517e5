"""A table with one row per key, kept in hash buckets on shared storage.

An update reads and rewrites only the buckets that its keys fall into; all
others keep their files.  Every version has a small index that says in which
version's folder each bucket lies, written last and as one file, so readers see
either the whole update or none of it.  An update that is repeated under its
version number starts from the version before and gives the same table.
"""

from __future__ import annotations

from contextlib import contextmanager

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

INDEX_SCHEMA = "bucket int, written_in long"


@contextmanager
def kept(df: DataFrame):
    """The DataFrame kept in executor memory and disk while it is used several times."""
    df = df.persist()
    try:
        yield df
    finally:
        df.unpersist()


class KeyedTable:
    """One row per ``keys`` under ``path``.

    Rows are dealt to ``buckets`` by the hash of ``bucket_by`` (the keys by
    default), which has to be some of the keys; choose as many that a bucket fits
    one task.  Versions are numbered from 0;
    a stream uses its batch ids.  Keys may be null.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, keys: list[str],
                 bucket_by: list[str] | None = None, buckets: int = 16):
        self.spark, self.path, self.schema, self.keys = spark, path.rstrip("/"), schema, keys
        self.bucket = F.pmod(F.xxhash64(*(bucket_by or keys)), F.lit(buckets)).cast("int")

    def latest_version(self) -> int:
        """The number of the newest version, -1 before the first."""
        try:
            versions = self.spark.read.schema(f"{INDEX_SCHEMA}, version long").parquet(f"{self.path}/index")
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return -1
        return versions.agg(F.max("version")).first()[0]

    def index(self, version: int) -> dict[int, int]:
        """For every filled bucket of a version, the version that wrote it."""
        if version < 0:
            return {}
        rows = self.spark.read.schema(INDEX_SCHEMA).parquet(f"{self.path}/index/version={version}").collect()
        return {r.bucket: r.written_in for r in rows if r.bucket is not None}

    def read(self, version: int | None = None, only: set[int] | None = None) -> DataFrame:
        """The rows of a version (the newest by default), of all buckets or ``only`` some."""
        places = self.index(self.latest_version() if version is None else version)
        folders = [f"{self.path}/rows/version={v}/table_bucket={b}" for b, v in places.items() if only is None or b in only]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def touched(self, rows: DataFrame) -> set[int]:
        """The buckets that hold the keys of ``rows``."""
        return {r[0] for r in rows.select(self.bucket).distinct().collect()}

    def same_key(self, left: DataFrame, right: DataFrame) -> Column:
        condition = F.lit(True)
        for key in self.keys:
            condition &= left[key].eqNullSafe(right[key])
        return condition

    def newer(self, changes: DataFrame, order: Column, version: int) -> DataFrame:
        """Of ``changes`` the last per key by ``order``, if it comes after the row that the version before holds."""
        row = F.struct(*self.schema.names)
        last = changes.groupBy(*self.keys).agg(F.max_by(row, order).alias("row")).select("row.*").withColumn("_new", order)
        held = self.read(version - 1, self.touched(changes)).withColumn("_held", order).select(*self.keys, "_held")
        found = last.join(held, self.same_key(last, held), "left").filter("_held IS NULL OR _new > _held")
        return found.select(*(last[c] for c in self.schema.names))

    def put(self, rows: DataFrame, version: int, gone: DataFrame | None = None) -> None:
        """Write ``version``: the one before with ``rows`` (one per key) in place of their keys' rows, without ``gone``."""
        with kept(rows.select(*self.schema.names)) as rows:
            keys = rows.select(*self.keys)
            if gone is not None:
                keys = keys.union(gone.select(*self.keys))
            places, buckets = self.index(version - 1), self.touched(keys)
            before = self.read(version - 1, buckets)
            merged = before.join(keys, self.same_key(before, keys), "left_anti").union(rows).withColumn(
                "table_bucket", self.bucket)
            folder = f"{self.path}/rows/version={version}"
            if buckets:
                merged.repartition("table_bucket").write.partitionBy("table_bucket").mode("overwrite").parquet(folder)
                written = self.spark.read.schema(T.StructType([*self.schema, T.StructField("table_bucket", T.IntegerType())]))
                filled = {r[0] for r in written.parquet(folder).select("table_bucket").distinct().collect()}
                places = {b: v for b, v in places.items() if b not in buckets} | dict.fromkeys(filled, version)
            index = self.spark.createDataFrame(pa.table({
                "bucket": pa.array([*places] or [None], pa.int32()),
                "written_in": pa.array([*places.values()] or [None], pa.int64())}))
            index.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/index/version={version}")

    def merge(self, changes: DataFrame, order: Column, version: int) -> None:
        """Let the last change of every key replace its row, unless the row is as new by ``order``."""
        with kept(changes.select(*self.schema.names)) as changes:
            self.put(self.newer(changes, order, version), version)

