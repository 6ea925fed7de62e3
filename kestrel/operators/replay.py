"""Table-to-topic replay: slice extraction, message encoding, cursor commits.

The replay cursor table holds one row per run with the event-time range
``[lower_watermark, upper_watermark)`` it published, in epoch seconds.  A run
reads the cursor first, extracts the rows after it, writes them as messages,
and appends its own cursor row only once the write has succeeded, so a
stopped run is simply run again from the last committed cursor.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.schemas import PAYLOAD_COLUMNS

DEFAULT_LOOKBACK = 86400


def last_committed_upper(cursors: DataFrame):
    """Greatest non-null upper_watermark (a crashed run commits nothing), or None.

    The cursor is one number read on the driver so that the range becomes a
    literal filter the Parquet scan can push down.
    """
    row = cursors.where(F.col("upper_watermark").isNotNull()).agg(F.max("upper_watermark")).first()
    return None if row is None else row[0]


def in_time_range(df: DataFrame, ts: str, lo_seconds: int, hi_seconds: int) -> DataFrame:
    """Rows with lo <= ts < hi, as literal bounds the scan can push down."""
    lo = dt.datetime.fromtimestamp(lo_seconds, tz=dt.timezone.utc)
    hi = dt.datetime.fromtimestamp(hi_seconds, tz=dt.timezone.utc)
    return df.where((F.col(ts) >= F.lit(lo)) & (F.col(ts) < F.lit(hi)))


def extract_slice(df: DataFrame, predicate: str, columns: list[str], ts: str, lo: int, hi: int) -> DataFrame:
    """Chosen columns of rows matching the predicate in ``[lo, hi)``; a null predicate drops the row."""
    return in_time_range(df.where(F.expr(predicate)), ts, lo, hi).select(*columns)


def encode_messages(df: DataFrame, columns: list[str] = PAYLOAD_COLUMNS, ts: str = "timestamp",
                    attribute: str = "timestamp") -> DataFrame:
    """One message per row: a JSON object of the chosen columns and the event time in epoch ms.

    Numbers stay JSON numbers, text is escaped, null members are left out.
    """
    millis = F.unix_millis(F.col(ts))
    return df.select(
        F.col("pdid"),
        millis.alias("event_ms"),
        F.to_json(F.struct(*[F.col(c) for c in columns])).alias("payload"),
        F.array(F.struct(F.lit(attribute).alias("name"), millis.cast("string").alias("value"))).alias("attributes"),
    )
