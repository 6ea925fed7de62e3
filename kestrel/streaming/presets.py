"""The pane streams with their event-time attribute, firing rule and table columns."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.functions.timefn import ntz_from_micros, window_end_micros
from kestrel.schemas import STREAM_SAMPLE_ITEM

DAY = 86400
SAMPLE_FIELDS = [f.name for f in STREAM_SAMPLE_ITEM.fields]


def window_columns(window_seconds: int) -> list[Column]:
    """Bounds of a pane's window."""
    return [ntz_from_micros("ws_us").alias("window_start"),
            ntz_from_micros(window_end_micros("ws_us", window_seconds)).alias("window_end")]


def count_table_shape(key: str, window_seconds: int) -> Callable[[DataFrame], DataFrame]:
    """Panes as rows of a count table, with the watermark columns that it has."""
    def shape(df: DataFrame) -> DataFrame:
        end = ntz_from_micros(window_end_micros("ws_us", window_seconds))
        wm = F.timestamp_add("MICROSECOND", F.lit(-1), end)
        return df.select(F.col("k").alias(key), F.col("n").cast("double").alias("value"), *window_columns(window_seconds),
                         wm.alias("watermark"), (F.timestamp_add("MICROSECOND", F.lit(1), wm) < end).alias("late"),
                         "pane_index", "timing")
    return shape


def minute_count_shape(df: DataFrame) -> DataFrame:
    return df.select(F.col("k").alias("pddistrict"), F.col("n").alias("count"), *window_columns(60), "pane_index", "timing")


def sample_shape(df: DataFrame) -> DataFrame:
    times = {f.name for f in STREAM_SAMPLE_ITEM.fields if f.dataType == T.TimestampType()}
    written = T.StructType([T.StructField(f.name, T.LongType() if f.name in times else f.dataType) for f in STREAM_SAMPLE_ITEM.fields])
    items = F.transform(F.from_json("items", T.ArrayType(written)), lambda x: F.struct(
        *[(F.timestamp_micros(x[n]) if n in times else x[n]).alias(n) for n in SAMPLE_FIELDS]))
    return df.select(F.col("k").alias("pddistrict"), *window_columns(60), "pane_index", "timing", "seen", items.alias("items"))


def pair_shape(df: DataFrame) -> DataFrame:
    return df.select(F.col("k").alias("pddistrict"), *window_columns(10), "pane_index", "timing",
                     "pdid_a", "pdid_b", "min_distance")


@dataclass(frozen=True)
class Preset:
    """A pane stream: ``panes`` are the arguments of ``kestrel.streaming.panes.panes``."""

    attribute: str
    shape: Callable[[DataFrame], DataFrame]
    columns: str
    panes: dict

    @property
    def key(self) -> str:
        return self.panes["key"]

    @property
    def schema(self) -> T.StructType:
        """The columns of its table; those that are NOT NULL are required."""
        return T.StructType.fromDDL(self.columns)


_WINDOW = "window_start TIMESTAMP_NTZ NOT NULL, window_end TIMESTAMP_NTZ NOT NULL"
_PANE = "pane_index INT NOT NULL, timing STRING NOT NULL"
_COUNTS = f"value DOUBLE NOT NULL, {_WINDOW}, watermark TIMESTAMP_NTZ, late BOOLEAN, {_PANE}"

PRESETS = {
    "district_counts_10s_stream": Preset(
        "timestamp", count_table_shape("pddistrict", 10), f"pddistrict STRING, {_COUNTS}",
        dict(key="pddistrict", window_seconds=10, lateness_seconds=DAY, reducer="count", every=1)),
    "category_counts_10s_stream": Preset(
        "timestamp", count_table_shape("category", 10), f"category STRING, {_COUNTS}",
        dict(key="category", window_seconds=10, lateness_seconds=DAY, reducer="count", every=5)),
    "district_counts_60s_stream": Preset(
        "ts", minute_count_shape, f"pddistrict STRING, count BIGINT NOT NULL, {_WINDOW}, {_PANE}",
        dict(key="pddistrict", window_seconds=60, lateness_seconds=7 * DAY, reducer="count", delay_seconds=60)),
    "district_sample_60s_stream": Preset(
        "Text.timestamp", sample_shape,
        f"pddistrict STRING, {_WINDOW}, {_PANE}, seen BIGINT NOT NULL, items ARRAY<{STREAM_SAMPLE_ITEM.simpleString()}>",
        dict(key="pddistrict", window_seconds=60, lateness_seconds=DAY, reducer="sample", every=5, k=3, seed=0, item_fields=SAMPLE_FIELDS)),
    "district_closest_pair_10s_stream": Preset(
        "Text.timestamp", pair_shape,
        f"pddistrict STRING, {_WINDOW}, {_PANE}, pdid_a BIGINT, pdid_b BIGINT, min_distance DOUBLE",
        dict(key="pddistrict", window_seconds=10, lateness_seconds=DAY, reducer="pair", every=10)),
}
