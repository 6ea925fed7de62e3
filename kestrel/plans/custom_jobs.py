"""The user extension points applied to incident data, as the pipelines use them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.timefn import ntz_from_micros, window_end_micros, window_start_micros
from kestrel.operators.custom import CombineFn, combine_per_key, map_rows, map_windowed_rows
from kestrel.plans.message_jobs import count_pane_rows
from kestrel.sources.tables import INCIDENTS, read_table


def key_and_name(row: dict) -> dict:
    """The pipelines' keying step, then their naming step: district and a unit value."""
    return {"pdid": row["pdid"], "pddistrict": row["pddistrict"], "value": 1}


def user_map_rows(spark: SparkSession, folder: str) -> DataFrame:
    """A user's one-row function over incident records (key by district with a unit weight)."""
    df = read_table(spark, folder, INCIDENTS).select("pdid", "pddistrict")
    return map_rows(df, key_and_name, "pdid long, pddistrict string, value long")


def count_per_second(row: dict, window, timestamp):
    """An example generator: spreads a window's count evenly over its seconds; windows without a district give no row."""
    seconds = int((window.end - window.start).total_seconds())
    for k in range(seconds if row["pddistrict"] is not None else 0):
        yield {"pddistrict": row["pddistrict"], "second": window.start + dt.timedelta(seconds=k), "share": row["value"] / seconds,
               "final_at": timestamp}


def user_windowed_map(spark: SparkSession, folder: str) -> DataFrame:
    """A user's generator over the 10-second district panes of the message log, seeing each window."""
    panes = count_pane_rows(spark, folder, "pddistrict", 1).select("pddistrict", "value", "window_start", "window_end")
    return map_windowed_rows(panes, count_per_second,
                             "pddistrict string, second timestamp_ntz, share double, final_at timestamp_ntz")


class MeanLatitude(CombineFn):
    """Mean latitude of the rows that carry one; a mergeable (count, sum) pair."""

    def create(self):
        return (0, 0.0)

    def add(self, acc, row):
        lat = row.get("latitude")
        if lat is None or lat != lat:
            return acc
        return (acc[0] + 1, acc[1] + float(lat))

    def merge(self, accs):
        return (sum(a[0] for a in accs), sum(a[1] for a in accs))

    def extract(self, acc):
        return None if acc[0] == 0 else acc[1] / acc[0]


def user_combine_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """A user's mergeable aggregate (mean latitude) per district and minute window of the incident table."""
    df = read_table(spark, folder, INCIDENTS).select("pddistrict", "timestamp", "latitude")
    df = df.withColumn("ws_us", window_start_micros("timestamp", 60)).drop("timestamp")
    out = combine_per_key(df, ["pddistrict", "ws_us"], MeanLatitude(), "double")
    return out.select("pddistrict", ntz_from_micros("ws_us").alias("window_start"),
                      ntz_from_micros(window_end_micros("ws_us", 60)).alias("window_end"),
                      F.col("value").alias("mean_latitude"))


MEAN_LATITUDE_SQL = """
SELECT pddistrict, make_timestamp((epoch_us(timestamp) // 60000000) * 60000000) AS window_start,
       make_timestamp((epoch_us(timestamp) // 60000000) * 60000000 + 60000000) AS window_end,
       avg(latitude) AS mean_latitude
FROM incidents GROUP BY ALL
"""


def user_combine_per_key_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The mean-latitude aggregate per district and minute window on the message stream.

    Runs the stream over the stored log and returns each window's final value
    (the last update emitted for it).
    """
    from pyspark.sql import Window

    from kestrel.operators.custom import combine_per_key_stream
    from kestrel.session import scratch_folder
    from kestrel.sources.sinks import write_epoch, read_epochs
    from kestrel.streaming.jobs import ingest, record_stream

    base = scratch_folder(spark, "user-combine-60s")
    paths = ingest(spark, f"{folder.rstrip('/')}/incident_messages.parquet", base, "timestamp")
    recs = record_stream(spark, paths).withColumn("wm_ts", F.timestamp_micros(F.coalesce("wm_us", F.lit(1000))))
    updates = combine_per_key_stream(recs.select("pddistrict", "event_ts", "latitude", "wm_ts", "message_id"),
                                     ["pddistrict"], MeanLatitude(), "double", 60, 86400)
    out = f"{base}/updates"
    q = (updates.writeStream.outputMode("update")
         .foreachBatch(lambda df, e: write_epoch(df.withColumn("update", F.lit(e)), out, e))
         .option("checkpointLocation", f"{base}/_combine_checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    last = Window.partitionBy("pddistrict", "ws_us").orderBy(F.col("update").desc())
    final = read_epochs(spark, out).withColumn("__r", F.row_number().over(last)).where("__r = 1")
    return final.select("pddistrict", ntz_from_micros("ws_us").alias("window_start"),
                        ntz_from_micros(window_end_micros("ws_us", 60)).alias("window_end"),
                        F.col("value").alias("mean_latitude"))
