"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kestrel.session import prepare, scratch_folder
from kestrel.sources.intermediate import shuffles_removed


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as a table under the shared checkpoint folder and read it.

    Cuts the lineage: a lost executor costs a reread of its files, not a new
    run of what made them.
    """
    spark = df.sparkSession
    prepare(spark)
    path = scratch_folder(spark, purpose)
    with shuffles_removed(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


#: Large tables are shuffled in so many turns, so that the disks hold a part of the shuffled rows at a time.
TURNS = 4
