"""Samples of the incident table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.timefn import MICROS, ntz_from_micros, window_start_micros
from kestrel.operators.sampling import merge_samples, percent_sample, row_priority, sample_per_group, sample_table
from kestrel.schemas import INCIDENT_COLUMNS, SAMPLE_ITEM
from kestrel.sources.tables import INCIDENTS, read_table

SAMPLE_ITEM_FIELDS = [f.name for f in SAMPLE_ITEM.fields]


def incidents_sample_k(spark: SparkSession, folder: str, k: int = 5, seed: int = 0) -> DataFrame:
    """Exactly min(k, n) whole incident rows drawn uniformly without replacement."""
    df = read_table(spark, folder, INCIDENTS).select(*INCIDENT_COLUMNS)
    return sample_table(df, k, row_priority(seed))


def incidents_percent_sample(spark: SparkSession, folder: str, rate: float = 100, seed: int = 2) -> DataFrame:
    """A repeatable rate-percent share of incident rows (all rows at the preset 100 percent)."""
    df = read_table(spark, folder, INCIDENTS).select(*INCIDENT_COLUMNS)
    return percent_sample(df, rate, seed)


def window_samples(df: DataFrame, k: int = 3, seed: int = 0, seconds: int = 60) -> DataFrame:
    """k whole rows per district and window, uniformly without replacement, with the group's row count."""
    ws = window_start_micros("timestamp", seconds)
    keyed = df.withColumn("__ws", ws)
    item = F.struct(*[F.col(c) for c in SAMPLE_ITEM_FIELDS])
    out = sample_per_group(keyed, ["pddistrict", "__ws"], item, k, row_priority(seed))
    return out.select("pddistrict", ntz_from_micros("__ws").alias("window_start"),
                      ntz_from_micros(F.col("__ws") + seconds * MICROS).alias("window_end"), "seen", "items")


def district_window_sample_60s_batch(spark: SparkSession, folder: str, k: int = 3, seed: int = 0) -> DataFrame:
    """Three whole incidents per district and minute window, drawn uniformly."""
    return window_samples(read_table(spark, folder, INCIDENTS), k, seed)


def merge_window_samples(parts: DataFrame, k: int = 3, seed: int = 0) -> DataFrame:
    """One exact-size uniform sample per district and window from samples of disjoint slices.

    ``parts`` has the columns of ``window_samples`` (one row per slice, district
    and window).
    """
    keyed = parts.select("pddistrict", "window_start", "window_end", "seen", "items")
    return merge_samples(keyed, ["pddistrict", "window_start", "window_end"], k, seed).select(
        "pddistrict", "window_start", "window_end", "seen", "items")


PERCENT_SAMPLE_FULL_SQL = ("SELECT pdid, timestamp, pddistrict, category, dayofweek, descript, resolution, address, "
                           "latitude, longitude, location FROM incidents")
