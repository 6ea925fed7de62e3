"""Counts over the bounded incident table: overall, per window, fanned out.

Every incidents row counts, repeated rows included; keys are exact text and
null is one group.  The flagship job is ``district_counts_10s_batch``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.functions.timefn import window_start
from kestrel.operators.counts import count_by, count_in_windows, fanout_counts, with_count_table_columns
from kestrel.schemas import INCIDENT_COLUMNS
from kestrel.sources.tables import INCIDENTS, read_incidents_sql, read_table


def district_counts_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents per police district, read through the time-ordered SQL query."""
    return count_by(read_incidents_sql(spark, folder), "pddistrict")


def dayofweek_counts_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents per stored weekday text (not recomputed from the timestamp)."""
    return count_by(read_incidents_sql(spark, folder), "dayofweek")


def category_counts_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents per offence category."""
    return count_by(read_incidents_sql(spark, folder), "category")


def incident_counts_fanout_batch(spark: SparkSession, folder: str) -> DataFrame:
    """District, weekday and category counts together, from one read of the table."""
    return fanout_counts(read_table(spark, folder, INCIDENTS), ["pddistrict", "dayofweek", "category"])


def district_counts_daily_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents per district and UTC calendar day of ``timestamp``; nothing is dropped."""
    return count_in_windows(read_incidents_sql(spark, folder), "pddistrict", 86400)


def incidents_by_time(spark: SparkSession, folder: str,
                      query: str = "SELECT * FROM incidents ORDER BY timestamp ASC") -> DataFrame:
    """Every incident row in ascending event-time order, through a SQL query."""
    return read_incidents_sql(spark, folder, query).select(*INCIDENT_COLUMNS)


def _windowed_table_counts(spark: SparkSession, folder: str, key: str, seconds: int) -> DataFrame:
    counts = count_in_windows(read_table(spark, folder, INCIDENTS), key, seconds, name="__n")
    return with_count_table_columns(counts, "__n").select(
        key, "value", "window_start", "window_end", "watermark", "late")


def district_counts_10s_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents per district and 10-second window, with the count table's window columns."""
    return _windowed_table_counts(spark, folder, "pddistrict", 10)


def category_counts_10s_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents per category and 10-second window, with the count table's window columns."""
    return _windowed_table_counts(spark, folder, "category", 10)


def district_counts_60s_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents per district and minute window; the count is required (never null)."""
    counts = count_in_windows(read_table(spark, folder, INCIDENTS), "pddistrict", 60)
    return counts.select("pddistrict", "count", "window_start", "window_end")


def incident_window_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Each incident's 10 s, 60 s and UTC-day window starts."""
    df = read_table(spark, folder, INCIDENTS)
    return df.select("pdid", "timestamp",
                     window_start("timestamp", 10).alias("w10_start"),
                     window_start("timestamp", 60).alias("w60_start"),
                     window_start("timestamp", 86400).alias("day_start"))


# DuckDB statements of the same results, over the tables registered as views.
_WS = "make_timestamp((epoch_us(timestamp) // {us}) * {us})"

DISTRICT_COUNTS_SQL = "SELECT pddistrict, count(*) AS count FROM incidents GROUP BY pddistrict"
DAYOFWEEK_COUNTS_SQL = "SELECT dayofweek, count(*) AS count FROM incidents GROUP BY dayofweek"
CATEGORY_COUNTS_SQL = "SELECT category, count(*) AS count FROM incidents GROUP BY category"
FANOUT_COUNTS_SQL = """
SELECT 'pddistrict' AS key_kind, pddistrict AS key_value, count(*) AS count FROM incidents GROUP BY pddistrict
UNION ALL SELECT 'dayofweek', dayofweek, count(*) FROM incidents GROUP BY dayofweek
UNION ALL SELECT 'category', category, count(*) FROM incidents GROUP BY category
"""
DISTRICT_DAILY_COUNTS_SQL = f"""
SELECT pddistrict, count(*) AS count, {_WS.format(us=86400000000)} AS window_start,
       {_WS.format(us=86400000000)} + INTERVAL 1 DAY AS window_end
FROM incidents GROUP BY ALL
"""
INCIDENTS_BY_TIME_SQL = ("SELECT pdid, timestamp, pddistrict, category, dayofweek, descript, resolution, address, "
                         "latitude, longitude, location FROM incidents ORDER BY timestamp")
DISTRICT_COUNTS_10S_SQL = f"""
SELECT pddistrict, count(*)::DOUBLE AS value, {_WS.format(us=10000000)} AS window_start,
       {_WS.format(us=10000000)} + INTERVAL 10 SECOND AS window_end,
       {_WS.format(us=10000000)} + INTERVAL 10 SECOND - INTERVAL 1 MICROSECOND AS watermark, false AS late
FROM incidents GROUP BY ALL
"""
CATEGORY_COUNTS_10S_SQL = DISTRICT_COUNTS_10S_SQL.replace("pddistrict", "category")
DISTRICT_COUNTS_60S_SQL = f"""
SELECT pddistrict, count(*) AS count, {_WS.format(us=60000000)} AS window_start,
       {_WS.format(us=60000000)} + INTERVAL 60 SECOND AS window_end
FROM incidents GROUP BY ALL
"""
WINDOW_ASSIGNMENT_SQL = f"""
SELECT pdid, timestamp, {_WS.format(us=10000000)} AS w10_start, {_WS.format(us=60000000)} AS w60_start,
       {_WS.format(us=86400000000)} AS day_start
FROM incidents
"""
