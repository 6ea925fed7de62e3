"""Sinks: schema-checked append, per-epoch writes, row logging, versioned upsert."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.session import path_exists

log = logging.getLogger("kestrel")


def require_not_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """Fail the write when a required column holds a null (the sink's REQUIRED mode)."""
    out = df
    for c in columns:
        out = out.withColumn(c, F.when(F.col(c).isNull(), F.raise_error(F.lit(f"null in required column {c}")))
                             .otherwise(F.col(c)))
    return out


def write_epoch(df: DataFrame, path: str, epoch: int) -> None:
    """Write one micro-batch's rows under ``epoch=<n>``, replacing a previous attempt of it."""
    df.write.mode("overwrite").parquet(f"{path}/epoch={epoch}")


def _print_rows(rows) -> None:
    for r in rows:
        print(r.row)


def log_rows(df: DataFrame) -> None:
    """Print every row as JSON on the executors that hold it.

    Spark writes the JSON, since Python has no times after the year 9999.
    """
    df.select(F.to_json(F.struct("*")).alias("row")).foreachPartition(_print_rows)


def read_epochs(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop("epoch")


def latest_version(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """The newest ``v=<n>`` version of a versioned table (below ``before`` if given)."""
    if not path_exists(spark, path):
        return None
    df = spark.read.parquet(path)
    if before is not None:
        df = df.where(F.col("v") < before)
    top = df.agg(F.max("v")).first()[0]
    if top is None:
        return None
    return df.where(F.col("v") == top).drop("v")


def replace_windows(spark: SparkSession, table_path: str, fresh: DataFrame, keys: list[str],
                    window_col: str = "window_start", partition_col: str = "window_day") -> int:
    """Replace, in a table partitioned by window day, every window ``fresh`` holds.

    The rows of the affected days are read, the affected windows (by
    ``keys``) are dropped and the fresh rows added; only those day partitions
    are overwritten (dynamic partition overwrite), so other days' files are
    untouched.  The merged rows are checkpointed to the session's checkpoint
    folder first, because the write replaces partitions the merge reads.
    Returns the number of days rewritten.
    """
    from kestrel.session import checkpoint_root

    checkpoint_root(spark)
    fresh = fresh.withColumn(partition_col, F.to_date(F.col(window_col)))
    days = fresh.select(partition_col).distinct()
    if path_exists(spark, table_path):
        current = spark.read.parquet(table_path)
        affected = current.join(days, partition_col, "left_semi")
        f = fresh.select(*keys).distinct().alias("f")
        a = affected.alias("a")
        cond = None
        for k in keys:
            c = F.col(f"a.{k}").eqNullSafe(F.col(f"f.{k}"))
            cond = c if cond is None else cond & c
        kept = a.join(f, cond, "left_anti").select(*[F.col(f"a.{c}") for c in current.columns])
        merged = kept.unionByName(fresh.select(*current.columns))
    else:
        merged = fresh
    merged = merged.checkpoint(eager=True)
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(table_path))
    return days.count()
