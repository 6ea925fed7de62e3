"""Counts per key, overall or per tumbling event-time window.

Keys are compared as exact text (case, blanks and Unicode matter; null is
one group).  All counts are single hash aggregations with a partial
aggregation before the shuffle, so a hot key costs one row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.timefn import MICROS, ntz_from_micros, window_start_micros


def count_by(df: DataFrame, key: str, name: str = "count") -> DataFrame:
    """One row per distinct value of ``key`` with its number of rows."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def count_in_windows(df: DataFrame, key: str, seconds: int, ts: str = "timestamp", name: str = "count") -> DataFrame:
    """One row per key and tumbling window of ``seconds`` that holds rows.

    The window start is computed as epoch microseconds (no Expand node, no
    struct), grouped on, and only then turned into wall-clock bounds.
    """
    ws = window_start_micros(ts, seconds)
    return (df.select(key, ws.alias("__ws"))
            .groupBy(key, "__ws").agg(F.count(F.lit(1)).alias(name))
            .select(key, name,
                    ntz_from_micros("__ws").alias("window_start"),
                    ntz_from_micros(F.col("__ws") + seconds * MICROS).alias("window_end")))


def with_count_table_columns(counts: DataFrame, name: str = "count") -> DataFrame:
    """The windowed count as the count table stores it: a double ``value``,
    ``watermark`` at window end minus 1 microsecond and ``late`` false.

    The table's ``watermark`` is the element timestamp of a combined pane,
    which is the window's last instant, so its ``late`` test
    (``watermark + 1 us < window_end``) never holds; real lateness is in the
    panes' ``timing``.
    """
    watermark = F.timestamp_add("MICROSECOND", F.lit(-1), F.col("window_end"))
    late = F.timestamp_add("MICROSECOND", F.lit(1), watermark) < F.col("window_end")
    return counts.withColumn("value", F.col(name).cast("double")).withColumn("watermark", watermark).withColumn("late", late)


def fanout_counts(df: DataFrame, keys: list[str]) -> DataFrame:
    """Counts per each of several keys from one scan: ``key_kind``, ``key_value``, ``count``.

    Each row is expanded into one (kind, value) row per key inside the scan's
    stage and a single aggregation counts them; partial aggregation keeps the
    expansion map-side, so the shuffle carries one row per distinct value per
    task.  This is the grouping-sets plan written with ``inline``.
    """
    pairs = F.array(*[F.struct(F.lit(k).alias("key_kind"), F.col(k).cast("string").alias("key_value")) for k in keys])
    return (df.select(F.inline(pairs))
            .groupBy("key_kind", "key_value").agg(F.count(F.lit(1)).alias("count")))
