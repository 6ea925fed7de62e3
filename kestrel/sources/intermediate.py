"""Intermediate tables of a job, in the shared checkpoint folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from kestrel.session import prepare, scratch_folder

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Queries that end in here leave no shuffle files behind.

    For writes: a table that has been written needs them no more, and else
    they would fill the disks until the session ends.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has written in this run."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def move_folder(spark: SparkSession, path: str, to: str) -> None:
    """Rename a folder that the caller has written in this run, so that all its files appear at once."""
    new = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = new(to).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdirs(new(to).getParent())
    if not files.rename(new(path), new(to)):
        raise OSError(f"cannot rename {path} to {to}")


class Intermediates:
    """Tables that one job writes on its way to a result.

    A stored table cuts the lineage: a lost executor costs a reread of its
    files, not a new run of what made them.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        prepare(spark)
        self.spark, self.base, self.written, self.removed = spark, scratch_folder(spark, purpose), 0, 0

    def _write(self, df: DataFrame) -> str:
        path = f"{self.base}/{self.written}"
        self.written += 1
        with shuffles_removed(self.spark):
            df.write.parquet(path)
        return path

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and read it again."""
        return self.spark.read.schema(df.schema).parquet(self._write(df))

    def finish(self, df: DataFrame) -> DataFrame:
        """Store the result and remove the tables that led to it."""
        last = self._write(df)
        self.remove(keep=1)
        return self.spark.read.schema(df.schema).parquet(last)

    def remove(self, keep: int = 0) -> None:
        """Remove the tables written so far, but for the last ``keep``."""
        for k in range(self.removed, self.written - keep):
            remove_folder(self.spark, f"{self.base}/{k}")
            self.removed = k + 1
