"""A table that keeps its rows in hash buckets of a key, so that a change rewrites few files."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.session import path_exists, prepare
from kestrel.sources.intermediate import remove_folder


class KeyedTable:
    """A Parquet table under ``path`` whose rows lie in buckets by the hash of ``key``.

    A merge rewrites only the buckets that its rows fall in.  Their new files
    lie beside the old ones until a new list of buckets is published; Spark
    commits that list in one step, so readers and a writer that was stopped
    see the state before the merge or the one after it, never part of both.
    One writer at a time.
    """

    LIST = "bucket int, folder string"

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: str, buckets: int = 16):
        prepare(spark)
        self.spark, self.path, self.schema, self.key, self.buckets = spark, path.rstrip("/"), schema, key, buckets
        self._own: dict[int, list[str]] = {}  # by version, the folders that it replaced and this object had written
        self._written: set[str] = set()

    def version(self) -> int:
        """Number of the last published list; 0 before the first."""
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/versions/*/_SUCCESS")
        found = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(folder)
        return max((int(f.getPath().getParent().getName()) for f in found or []), default=0)

    def files(self) -> dict[int, str]:
        """The folder of each bucket that holds rows."""
        version = self.version()
        if not version:
            return {}
        return dict(self.spark.read.schema(self.LIST).parquet(f"{self.path}/versions/{version}").collect())

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*sorted(folders))

    def read(self) -> DataFrame:
        """All rows, as of the last published version."""
        return self._read(list(self.files().values()))

    def merge(self, rows: DataFrame, combine: Callable[[DataFrame], DataFrame]) -> int:
        """Merge rows of the table's schema; returns how many buckets were rewritten.

        combine: makes the new content from a DataFrame of old and new rows of
        some buckets.  It must treat each value of the key by itself.
        """
        bucket = F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")
        touched = [r[0] for r in rows.select(bucket.alias("bucket")).distinct().collect()]
        if not touched:
            return 0
        before = self.files()
        old = self._read([before[b] for b in touched if b in before])
        new = combine(old.unionByName(rows.select(*self.schema.names))).select(*self.schema.names)
        base = f"{self.path}/buckets/{uuid.uuid4().hex}"
        # Spark splits a bucket that is far larger than the others over several files.
        new.withColumn("bucket", bucket).hint("rebalance", "bucket").write.partitionBy("bucket").parquet(base)
        now = {b: f for b, f in before.items() if b not in touched}
        now |= {b: f"{base}/bucket={b}" for b in touched if path_exists(self.spark, f"{base}/bucket={b}")}
        version = self.version() + 1
        self.spark.createDataFrame(sorted(now.items()), self.LIST).coalesce(1).write.mode("overwrite").parquet(f"{self.path}/versions/{version}")
        self._written |= {now[b] for b in touched if b in now}
        self._own[version] = [before[b] for b in touched if before.get(b) in self._written]
        for folder in self._own.pop(version - 1, []):  # readers of the version before this one may still be at work
            remove_folder(self.spark, folder)
        return len(touched)
