"""Watermark, lateness classes and panes over an arrival log (batch form).

The stream arrives in batches of ``batch_seconds`` of ``received_at``.  A
record's watermark ``W`` is the greatest event time among ok records of
earlier batches minus ``delay``; it is null for the first batch.  With ``E``
the end of the record's window and ``L`` the allowed lateness a record is

- ``on_time`` when ``W`` is null or ``W < E``: pane 0, fired at the watermark;
- ``late`` when ``E <= W < E + L``: a later pane;
- ``dropped`` when ``W >= E + L``: no pane.

Late records fire again either after every ``n`` of them (count firing) or
60 seconds after the first late arrival of a pane (delay firing).

The watermark needs one number per batch, so the records are reduced to one
row per batch first; the running maximum runs over that table in two levels
(inside blocks of batches, then across blocks) and is joined back (AQE
broadcasts it when its measured size is small).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.timefn import MICROS, ntz_from_micros, window_end_micros, window_start_micros
from kestrel.operators.spacing import slice_of, spaced_times
from kestrel.sources.intermediate import Intermediates

DEFAULT_DELAY_SECONDS = 3
DEFAULT_BATCH_SECONDS = 5
DAY = 86400


def batch_of(received_at, batch_seconds: int = DEFAULT_BATCH_SECONDS):
    return F.floor(F.unix_micros(F.col(received_at) if isinstance(received_at, str) else received_at)
                   / F.lit(batch_seconds * MICROS)).cast("bigint")


# Batches per block of the two-level running maximum (4096 x 5 s, under 6 h).
BLOCK_BATCHES = 4096


def running_max_before(per_batch: DataFrame, value: str, out: str, block: int = BLOCK_BATCHES) -> DataFrame:
    """Add ``out``: the greatest ``value`` over rows of earlier batches (null for none).

    Two levels, so no window runs over the whole table in one task: a running
    maximum inside blocks of ``block`` consecutive batches (one window
    partition per block), and an exclusive running maximum over the one-row-
    per-block table of block maxima, joined back by block.
    """
    with_block = per_batch.withColumn("__block", F.floor(F.col("batch") / F.lit(block)))
    inside = Window.partitionBy("__block").orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
    local = with_block.withColumn("__in", F.max(value).over(inside))
    blocks = with_block.groupBy("__block").agg(F.max(value).alias("__bmax"))
    earlier_blocks = Window.orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    prefix = blocks.select("__block", F.max("__bmax").over(earlier_blocks).alias("__pre"))
    return (local.join(prefix, "__block", "left")
            .withColumn(out, F.greatest("__in", "__pre"))
            .drop("__block", "__in", "__pre"))


def batch_watermarks(records: DataFrame, delay_seconds: int = DEFAULT_DELAY_SECONDS) -> DataFrame:
    """One row per batch holding records: batch, wm_us (null when no earlier batch)."""
    per_batch = records.groupBy("batch").agg(F.max(F.unix_micros("event_ts")).alias("__bmax"))
    before = running_max_before(per_batch, "__bmax", "__before")
    return before.select("batch", (F.col("__before") - delay_seconds * MICROS).alias("wm_us"))


def lateness_class(watermark: Column, end: Column, lateness_seconds: int) -> Column:
    """on_time, late or dropped.  The lateness is taken off the watermark, since adding it to a far end could overflow."""
    return (F.when(watermark.isNull() | (watermark < end), F.lit("on_time"))
             .when(watermark - lateness_seconds * MICROS < end, F.lit("late"))
             .otherwise(F.lit("dropped")))


def classify(records: DataFrame, key: str, window_seconds: int, lateness_seconds: int,
             delay_seconds: int = DEFAULT_DELAY_SECONDS, batch_seconds: int = DEFAULT_BATCH_SECONDS) -> DataFrame:
    """Add batch, window bounds, watermark and timing to ok records.

    ``records`` needs message_id, received_at, event_ts and ``key``; other
    columns are carried.  Output adds ``batch``, ``window_start``,
    ``window_end`` (timestamp_ntz), ``watermark`` (timestamp), ``timing`` and
    the helper columns ``ws_us``, ``we_us`` and ``wm_us``.
    """
    with_batch = records.withColumn("batch", batch_of("received_at", batch_seconds))
    wms = batch_watermarks(with_batch, delay_seconds)
    out = (with_batch.join(wms, "batch", "left")
           .withColumn("ws_us", window_start_micros("event_ts", window_seconds))
           .withColumn("we_us", window_end_micros("ws_us", window_seconds)))
    return (out
            .withColumn("window_start", ntz_from_micros("ws_us"))
            .withColumn("window_end", ntz_from_micros("we_us"))
            .withColumn("watermark", F.timestamp_micros("wm_us"))
            .withColumn("timing", lateness_class(F.col("wm_us"), F.col("we_us"), lateness_seconds)))


def count_panes(classified: DataFrame, key: str, n: int) -> DataFrame:
    """Pane index per non-dropped record, firing again after every ``n`` late records.

    Late records of one key and window are ranked by (batch, received_at,
    message_id); rank ``r`` goes to pane ``ceil(r / n)``.  On-time records
    are pane 0.  The rank is a window over (key, window start) only for the
    late records, a small share of the stream.
    """
    live = classified.where(F.col("timing") != "dropped")
    order = Window.partitionBy(key, "ws_us").orderBy("batch", "received_at", "message_id")
    late = (live.where(F.col("timing") == "late")
            .withColumn("pane_index", F.ceil(F.row_number().over(order) / F.lit(n)).cast("int")))
    on_time = live.where(F.col("timing") == "on_time").withColumn("pane_index", F.lit(0))
    return on_time.unionByName(late)


#: What ``delay_panes`` and ``pane_counts`` need of a classified record, beside its key.
DELAY_PANE_COLUMNS = ["received_at", "ws_us", "window_start", "window_end", "timing"]


def delay_panes(classified: DataFrame, key: str, delay_seconds: int = 60) -> DataFrame:
    """Pane index per non-dropped record, firing again ``delay_seconds`` after a pane's first late arrival.

    A late pane opens at its first record's received_at and takes every late
    record received less than ``delay_seconds`` later; the next late record
    opens the next pane.  The openings come from ``spaced_times``.  Each late
    record finds its own among those of its slice of time and the one before.
    The records are written once on the way, so leave out columns that are not
    needed; ``DELAY_PANE_COLUMNS`` and the key are.
    """
    delay = delay_seconds * MICROS
    live = Intermediates(classified.sparkSession, "delay-panes").store(classified.where(F.col("timing") != "dropped"))
    on_time = live.where(F.col("timing") == "on_time").withColumn("pane_index", F.lit(0))
    # without the key if it is null, so null is a group of its own
    late = (live.where(F.col("timing") == "late").withColumn("__group", F.concat_ws(":", F.col("ws_us").cast("string"), key))
            .withColumn("__at", F.unix_micros("received_at")).withColumn("__slice", slice_of("__at", delay)))
    opened = spaced_times(late.select(F.col("__group").alias("group"), F.col("__at").alias("at")), delay)
    opened = opened.select(F.col("group").alias("__group"), F.col("at").alias("__opened"),
                           F.row_number().over(Window.partitionBy("group").orderBy("at")).alias("pane_index"))
    reach = opened.withColumn("__slice", F.explode(F.array(slice_of("__opened", delay), slice_of("__opened", delay) + 1)))
    own = late.join(reach, ["__group", "__slice"]).where((F.col("__opened") <= F.col("__at")) & (F.col("__at") - delay < F.col("__opened")))
    return on_time.unionByName(own.select(*on_time.columns))


def pane_counts(paned: DataFrame, key: str) -> DataFrame:
    """Discarding pane counts: one row per key, window and pane with its number of rows."""
    return (paned.groupBy(key, "window_start", "window_end", "pane_index")
            .agg(F.count(F.lit(1)).alias("n"))
            .withColumn("timing", F.when(F.col("pane_index") == 0, F.lit("on_time")).otherwise(F.lit("late"))))


def accumulate_pane_counts(counts: DataFrame, key: str) -> DataFrame:
    """Accumulating form: each pane reports all rows of its window in panes 0 to p."""
    upto = (Window.partitionBy(key, "window_start").orderBy("pane_index")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return counts.withColumn("n", F.sum("n").over(upto))
