"""Connected groups of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.sources.intermediate import Intermediates


def groups(links: DataFrame, work: Intermediates) -> DataFrame:
    """Rows (id, least) for every id in ``links`` (a, b): the smallest id that links reach.

    Each id points to the smallest id it knows of.  In each step it takes the
    smallest one that its neighbours point to, then follows the pointer of
    that one, so pointers double their reach and long chains need few steps.
    """
    both = work.store(links.select("a", "b").union(links.select("b", "a")).distinct())
    known = work.store(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.col("id")).alias("least")))
    while True:
        near = both.join(known, F.col("b") == F.col("id")).groupBy("a").agg(F.min("least").alias("near"))
        step = known.join(near, F.col("id") == F.col("a")).select("id", F.col("least").alias("before"), F.least("least", "near").alias("least"))
        far = known.select(F.col("id").alias("least"), F.col("least").alias("far"))
        new = work.store(step.join(far, "least").select("id", "before", F.least("least", "far").alias("least")))
        known = new.drop("before")
        if new.where("least <> before").isEmpty():
            return known
