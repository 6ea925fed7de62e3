"""A greedy choice of times that lie some gap apart, found without walking a group row by row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.sources.intermediate import Intermediates


def slice_of(at, gap: int) -> Column:
    """Number of the slice of ``gap`` units that holds a time; in whole numbers, so exact for every time."""
    at = F.col(at) if isinstance(at, str) else at
    return F.call_function("div", at - F.pmod(at, F.lit(gap)), F.lit(gap))


def spaced_times(times: DataFrame, gap: int) -> DataFrame:
    """Of each group the first time, then again and again the first one at least ``gap`` after the last one taken.

    times: group string, at long, neither null; rows may repeat.  Returns rows
    (group, at).

    Each time points to the first one at least ``gap`` later.  Following these
    pointers one by one would take as many steps as a group has times to take.
    Instead each round doubles how far they reach.  A time with nothing in the
    ``gap`` before it is taken for certain, so the rounds only have to cover
    the longest stretch without such a pause.  The work is spread by group
    and slice of time, so a group of any size is shared by many tasks.
    """
    tables = Intermediates(times.sparkSession, "spaced-times")
    known = times.select("group", "at").distinct().withColumn("slice", slice_of("at", gap))
    order = Window.partitionBy("group").orderBy("slice")
    ahead = F.lead("slice").over(order)
    slices = tables.store(known.groupBy("group", "slice").agg(F.min("at").alias("first"), F.max("at").alias("last")).select(
        "group", "slice", "first", F.lag("last").over(order).alias("before"),
        # the first time after the next slice: of the next one that has any, or of the one after that
        F.when(ahead == F.col("slice") + 1, F.lead("first", 2).over(order)).otherwise(F.lead("first").over(order)).alias("beyond")))
    taken = slices.where(F.col("before").isNull() | (F.col("first") - F.col("before") >= gap)).select("group", F.col("first").alias("at"))

    # the first time at least a gap later stands in the next slice, or else it is the first one beyond
    asks = known.join(slices, ["group", "slice"]).select(
        "group", (F.col("slice") + 1).alias("slice"), (F.col("at") + gap).alias("place"), F.lit(None).cast("long").alias("time"), "at", "beyond")
    answers = known.select("group", "slice", F.col("at").alias("place"), F.col("at").alias("time"), F.lit(None).cast("long").alias("at"),
                           F.lit(None).cast("long").alias("beyond"))
    later = Window.partitionBy("group", "slice").orderBy(F.col("place").desc(), F.col("time").desc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    steps = asks.unionByName(answers).withColumn("next", F.last("time", ignorenulls=True).over(later)).where("at is not null").select(
        "group", "at", F.coalesce("next", "beyond").alias("to")).where("to is not null")
    steps = tables.store(steps.join(taken.withColumnRenamed("at", "to"), ["group", "to"], "left_anti").select("group", "at", "to"))
    while not steps.isEmpty():
        taken = taken.unionByName(tables.store(taken.join(steps, ["group", "at"]).select("group", F.col("to").alias("at"))))
        onward = steps.select("group", F.col("at").alias("to"), F.col("to").alias("end"))
        steps = tables.store(steps.join(onward, ["group", "to"]).select("group", "at", F.col("end").alias("to")))
    return tables.finish(taken)
