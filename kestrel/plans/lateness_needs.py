"""How much allowed lateness the windows of the stream need."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.timefn import MICROS, window_end_micros, window_start_micros
from kestrel.operators.lateness import DAY, batch_of, batch_watermarks
from kestrel.operators.messages import decode_messages, ok_records
from kestrel.plans.message_jobs import lateness_sql
from kestrel.sources.tables import MESSAGES, read_table

WINDOW_SECONDS = (10, 60, DAY)
#: Wanted shares of the records, per 10,000.
SHARES = (9000, 9900, 9990, 9999, 10000)
#: Seconds of lateness in one block of the running sum.
BLOCK_SECONDS = 4096


def lateness_needs(records: DataFrame, windows: tuple[int, ...] = WINDOW_SECONDS, shares: tuple[int, ...] = SHARES) -> DataFrame:
    """Per window size and share, the least allowed lateness in whole seconds under which that share of the records counts.

    ``records`` needs received_at and event_ts.  They are reduced to counts per
    second of lateness.  The running sum over these has two levels, blocks of
    seconds and seconds in a block, so no task goes through all of them.
    """
    records = records.select("event_ts", batch_of("received_at").alias("batch"))
    marked = records.join(batch_watermarks(records), "batch", "left")

    def needed(seconds: int):
        behind = F.col("wm_us") - window_end_micros(window_start_micros("event_ts", seconds), seconds)
        return F.when(behind >= 0, F.floor(behind / MICROS) + 1).otherwise(0).cast("long")
    each = marked.select(F.explode(F.array(*[F.struct(F.lit(s).cast("long").alias("window_s"), needed(s).alias("lateness_s"))
                                             for s in windows])).alias("need")).select("need.*")
    seconds = each.groupBy("window_s", "lateness_s").agg(F.count("*").alias("n")).withColumn("block", F.floor(F.col("lateness_s") / BLOCK_SECONDS))
    of_window = Window.partitionBy("window_s")
    blocks = seconds.groupBy("window_s", "block").agg(F.sum("n").alias("in_block"))
    blocks = blocks.select("window_s", "block", F.sum("in_block").over(of_window).alias("total"),
                           (F.sum("in_block").over(of_window.orderBy("block")) - F.col("in_block")).alias("before"))
    inside = Window.partitionBy("window_s", "block").orderBy("lateness_s")
    kept = seconds.join(blocks, ["window_s", "block"]).withColumn("kept", F.col("before") + F.sum("n").over(inside))
    wanted = F.col("share_per_10000") * F.col("total")
    return (kept.withColumn("share_per_10000", F.explode(F.array(*[F.lit(s) for s in shares])))
            .where((F.col("kept") * 10000 >= wanted) & ((F.col("kept") - F.col("n")) * 10000 < wanted))
            .select("window_s", "share_per_10000", "lateness_s", "kept", "total"))


def allowed_lateness_needed(spark: SparkSession, folder: str) -> DataFrame:
    """The lateness that each window size needs, by the messages of the log."""
    return lateness_needs(ok_records(decode_messages(read_table(spark, folder, MESSAGES))))


LATENESS_NEEDS_SQL = lateness_sql() + f""",
needs AS (
  SELECT size AS window_s, CASE WHEN wm >= we THEN (wm - we) // {MICROS} + 1 ELSE 0 END AS lateness_s
  FROM (SELECT size, wm, (epoch_us(event_ts) // (size * {MICROS}) + 1) * size * {MICROS} AS we
        FROM c, (SELECT unnest({list(WINDOW_SECONDS)})::BIGINT AS size))),
sums AS (
  SELECT DISTINCT window_s, lateness_s, count(*) OVER (PARTITION BY window_s ORDER BY lateness_s) AS kept,
         count(*) OVER (PARTITION BY window_s) AS total FROM needs)
SELECT window_s::BIGINT AS window_s, share::INT AS share_per_10000, min(lateness_s)::BIGINT AS lateness_s, min(kept) AS kept, min(total) AS total
FROM sums, (SELECT unnest({list(SHARES)}) AS share) WHERE kept * 10000 >= share * total GROUP BY window_s, share
"""
