"""Replay of the incident table to the message topic, and its pieces."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.replay import (DEFAULT_LOOKBACK, encode_messages, extract_slice, in_time_range,
                                      last_committed_upper)
from kestrel.schemas import INCIDENT_COLUMNS, PAYLOAD_COLUMNS
from kestrel.session import scratch_folder
from kestrel.sources.tables import CHECKPOINTS, INCIDENTS, read_table


def encode_incident_messages(spark: SparkSession, folder: str, columns: list[str] = PAYLOAD_COLUMNS,
                             time_column: str = "timestamp") -> DataFrame:
    """Every incident row as a message: JSON payload of the columns plus a 'timestamp' attribute."""
    msgs = encode_messages(read_table(spark, folder, INCIDENTS), columns, time_column)
    return msgs.select("pdid", "payload", "attributes")


def extract_incident_slice(spark: SparkSession, folder: str, predicate: str = "1=1",
                           columns: list[str] = INCIDENT_COLUMNS, hi: int | None = None,
                           lo: int | None = None, lookback: int = DEFAULT_LOOKBACK) -> DataFrame:
    """Chosen columns of matching incidents in the event-time range after the last committed cursor."""
    if hi is None:
        hi = last_committed_upper(read_table(spark, folder, CHECKPOINTS))
        if hi is None:
            hi = int(time.time())
    if lo is None:
        lo = hi - lookback
    return extract_slice(read_table(spark, folder, INCIDENTS), predicate, columns, "timestamp", lo, hi)


def replay_range(spark: SparkSession, incidents: DataFrame, cursors: DataFrame, lookback: int = DEFAULT_LOOKBACK,
                 now: float | None = None) -> tuple[int, int]:
    """``lo``: the last committed upper bound, or now minus lookback; ``hi``: one second past the newest row."""
    lo = last_committed_upper(cursors)
    if lo is None:
        lo = int((now if now is not None else time.time()) - lookback)
    newest = incidents.agg(F.max(F.unix_micros("timestamp"))).first()[0]
    hi = lo if newest is None else max(lo, newest // 1_000_000 + 1)
    return int(lo), int(hi)


def replay_messages(spark: SparkSession, incidents: DataFrame, cursors: DataFrame, predicate: str = "1=1",
                    columns: list[str] = PAYLOAD_COLUMNS, sample_rate: float = 100, seed: int = 2,
                    lookback: int = DEFAULT_LOOKBACK) -> tuple[DataFrame, int, int]:
    """The messages of the next replay run and its range."""
    from kestrel.operators.sampling import percent_sample

    lo, hi = replay_range(spark, incidents, cursors, lookback)
    rows = in_time_range(incidents.where(F.expr(predicate)), "timestamp", lo, hi)
    rows = percent_sample(rows, sample_rate, seed)
    return encode_messages(rows, columns).select("pdid", "event_ms", "payload", "attributes"), lo, hi


def replay_incidents_to_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Run a replay after the last committed cursor of the folder, and return the messages it wrote.

    The new cursor is committed to a copy of the cursor table beside the messages.
    """
    base = scratch_folder(spark, "replay")
    cursors = read_table(spark, folder, CHECKPOINTS)
    cursors.write.parquet(f"{base}/cursor")
    run_id = (cursors.agg(F.max("run_id")).first()[0] or 0) + 1
    run_replay(spark, read_table(spark, folder, INCIDENTS), f"{base}/cursor", f"{base}/messages", run_id)
    return spark.read.parquet(f"{base}/messages").drop("run")


def run_replay(spark: SparkSession, incidents: DataFrame, cursor_path: str, out_path: str, run_id: int,
               lookback: int = DEFAULT_LOOKBACK, seed: int = 2, sample_rate: int = 100,
               input_table: str = "incidents", columns: list[str] = PAYLOAD_COLUMNS, predicate: str = "1=1") -> dict:
    """One replay run: read the cursor, write messages under ``out_path/run=<id>``, then commit a cursor row.

    The cursor row is appended only after the message write has finished; a
    run that stops earlier leaves the cursor where it was, and the rerun
    replays the same range into the same run folder (overwritten), so
    nothing is lost or published twice.
    """
    from kestrel.session import path_exists

    cursors = spark.read.parquet(cursor_path) if path_exists(spark, cursor_path) else None
    if cursors is None:
        cursors = spark.createDataFrame([], "upper_watermark bigint")
    msgs, lo, hi = replay_messages(spark, incidents, cursors, predicate, columns, sample_rate, seed, lookback)
    msgs.write.mode("overwrite").parquet(f"{out_path.rstrip('/')}/run={run_id}")
    row = [(run_id, input_table, ",".join(columns), predicate, "timestamp", lookback, sample_rate, 3, seed, lo, hi)]
    schema = ("run_id bigint, input_table string, columns string, where_clause string, timestamp_column string, "
              "lookback bigint, sample_rate int, lateness int, seed int, lower_watermark bigint, "
              "upper_watermark bigint")
    spark.createDataFrame(row, schema).withColumn("written_at", F.current_timestamp()) \
        .write.mode("append").parquet(cursor_path)
    return {"run_id": run_id, "lower_watermark": lo, "upper_watermark": hi}


EXTRACT_SLICE_SQL = """
WITH c AS (SELECT max(upper_watermark) AS hi FROM replay_checkpoints WHERE upper_watermark IS NOT NULL)
SELECT pdid, timestamp, pddistrict, category, dayofweek, descript, resolution, address, latitude, longitude, location
FROM incidents, c
WHERE epoch_us(timestamp) >= (c.hi - 86400) * 1000000 AND epoch_us(timestamp) < c.hi * 1000000
"""
