"""Jobs over the message log: decoding, quarantine, lateness, panes, metrics.

The log holds one row per delivery.  Batches are ``batch_seconds`` slices of
``received_at``; the watermark, lateness classes and panes follow from the
log alone, so these batch jobs give exactly what the streaming jobs give over
the same log, however the stream was cut into micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.timefn import MICROS, ntz_from_micros, window_start_micros
from kestrel.operators.counts import with_count_table_columns
from kestrel.operators.lateness import (DAY, DEFAULT_BATCH_SECONDS, DEFAULT_DELAY_SECONDS, DELAY_PANE_COLUMNS, accumulate_pane_counts,
                                        batch_of, classify, count_panes, delay_panes, pane_counts,
                                        running_max_before)
from kestrel.operators.messages import (DECODED_COLUMNS, decode_messages, deliveries_event_time, ok_records,
                                        quarantine_rows)
from kestrel.sources.tables import CHECKPOINTS, INCIDENTS, MESSAGES, read_table


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, MESSAGES)


def message_event_time(spark: SparkSession, folder: str, attr: str = "timestamp") -> DataFrame:
    """Every delivery's event time from the named attribute, flagged when absent or unreadable."""
    return deliveries_event_time(_messages(spark, folder), attr)


def parse_incident_messages(spark: SparkSession, folder: str, attr: str = "timestamp") -> DataFrame:
    """One decoded incident record per distinct message, with status ok / bad_payload / bad_time."""
    return decode_messages(_messages(spark, folder), attr).select(*DECODED_COLUMNS)


def bad_message_quarantine(spark: SparkSession, folder: str, attr: str = "timestamp") -> DataFrame:
    """Distinct messages that cannot become records: reason, raw payload and time value."""
    return quarantine_rows(decode_messages(_messages(spark, folder), attr, keep_raw=True))


def classified_records(spark: SparkSession, folder: str, key: str = "pddistrict", attr: str = "timestamp",
                       window_seconds: int = 10, lateness_seconds: int = DAY) -> DataFrame:
    recs = ok_records(decode_messages(_messages(spark, folder), attr))
    return classify(recs, key, window_seconds, lateness_seconds)


def message_lateness(spark: SparkSession, folder: str, attr: str = "timestamp", window_seconds: int = 10,
                     lateness_seconds: int = DAY) -> DataFrame:
    """Each ok record's batch, watermark and class (on_time / late / dropped)."""
    c = classified_records(spark, folder, "pddistrict", attr, window_seconds, lateness_seconds)
    return c.select("message_id", "pddistrict", "event_ts", "window_start", "window_end", "batch", "watermark",
                    "timing")


def late_count_panes(spark: SparkSession, folder: str, n: int = 10, attr: str = "timestamp",
                     window_seconds: int = 10, lateness_seconds: int = DAY) -> DataFrame:
    """Pane of each non-dropped record when a window fires at the watermark and after every n late records."""
    c = classified_records(spark, folder, "pddistrict", attr, window_seconds, lateness_seconds)
    return count_panes(c, "pddistrict", n).select("message_id", "pddistrict", "window_start", "window_end",
                                                  "timing", "pane_index")


def late_delay_panes(spark: SparkSession, folder: str, attr: str = "ts", window_seconds: int = 60,
                     lateness_seconds: int = 7 * DAY, delay_seconds: int = 60) -> DataFrame:
    """Pane of each non-dropped record when a minute window fires at the watermark and 60 s after late arrivals."""
    c = classified_records(spark, folder, "pddistrict", attr, window_seconds, lateness_seconds)
    return delay_panes(c.select("message_id", "pddistrict", *DELAY_PANE_COLUMNS), "pddistrict", delay_seconds).select("message_id", "pddistrict", "window_start",
                                                              "window_end", "timing", "pane_index")


def lateness_report_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Per district and event hour: records on time, late and dropped (10 s windows, 24 h lateness)."""
    c = classified_records(spark, folder)
    hour = ntz_from_micros(window_start_micros("event_ts", 3600))
    t = F.col("timing")
    return (c.groupBy("pddistrict", hour.alias("hour_start"))
            .agg(F.count(F.when(t == "on_time", 1)).alias("on_time"),
                 F.count(F.when(t == "late", 1)).alias("late"),
                 F.count(F.when(t == "dropped", 1)).alias("dropped"),
                 F.count(F.lit(1)).alias("total")))


def stream_batch_metrics(spark: SparkSession, folder: str, attr: str = "timestamp", window_seconds: int = 10,
                         lateness_seconds: int = DAY) -> DataFrame:
    """Per micro-batch of the log: deliveries, new messages by status, ok records by class, watermark."""
    msgs = _messages(spark, folder)
    deliveries = (msgs.select(batch_of("received_at").alias("batch"))
                  .groupBy("batch").agg(F.count(F.lit(1)).alias("deliveries")))
    decoded = decode_messages(msgs, attr).withColumn("batch", batch_of("received_at")).cache()
    st = F.col("status")
    news = decoded.groupBy("batch").agg(
        F.count(F.lit(1)).alias("new_messages"),
        F.count(F.when(st == "ok", 1)).alias("ok"),
        F.count(F.when(st == "bad_payload", 1)).alias("bad_payload"),
        F.count(F.when(st == "bad_time", 1)).alias("bad_time"),
        F.max(F.when(st == "ok", F.unix_micros("event_ts"))).alias("__bmax"))
    c = classify(decoded.where(st == "ok").drop("batch"), "pddistrict", window_seconds, lateness_seconds)
    t = F.col("timing")
    classes = c.groupBy("batch").agg(F.count(F.when(t == "on_time", 1)).alias("on_time"),
                                     F.count(F.when(t == "late", 1)).alias("late"),
                                     F.count(F.when(t == "dropped", 1)).alias("dropped"))
    per = running_max_before(deliveries.join(news, "batch", "left").join(classes, "batch", "left"),
                             "__bmax", "__before")
    wm = F.col("__before") - DEFAULT_DELAY_SECONDS * MICROS

    def zero(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    return per.select("batch", zero("deliveries").alias("deliveries"), zero("new_messages").alias("new_messages"),
                      zero("ok").alias("ok"), zero("bad_payload").alias("bad_payload"),
                      zero("bad_time").alias("bad_time"), zero("on_time").alias("on_time"),
                      zero("late").alias("late"), zero("dropped").alias("dropped"),
                      F.timestamp_micros(wm).alias("watermark"))


def count_pane_rows(spark: SparkSession, folder: str, key: str, n: int, attr: str = "timestamp",
                    window_seconds: int = 10, lateness_seconds: int = DAY) -> DataFrame:
    """Discarding count panes with the count table's columns, for any key and firing count."""
    c = classified_records(spark, folder, key, attr, window_seconds, lateness_seconds)
    counts = pane_counts(count_panes(c, key, n), key)
    return with_count_table_columns(counts, "n").select(
        key, "value", "window_start", "window_end", "watermark", "late", "pane_index", "timing")


def district_counts_10s_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """The 10-second district panes (a firing per late record) recomputed from the stored log."""
    return count_pane_rows(spark, folder, "pddistrict", 1)


def category_counts_10s_panes(spark: SparkSession, folder: str) -> DataFrame:
    """The 10-second category panes (a firing per five late records) recomputed from the stored log."""
    return count_pane_rows(spark, folder, "category", 5)


def district_counts_10s_accumulating_panes(spark: SparkSession, folder: str) -> DataFrame:
    """Accumulating 10-second district panes from the stored log."""
    c = classified_records(spark, folder)
    counts = accumulate_pane_counts(pane_counts(count_panes(c, "pddistrict", 1), "pddistrict"), "pddistrict")
    return counts.select("pddistrict", F.col("n").alias("count"), "window_start", "window_end", "pane_index",
                         "timing")


def district_counts_60s_delay_panes(spark: SparkSession, folder: str) -> DataFrame:
    """Minute district panes firing 60 s after late arrivals, from the stored log (attribute ``ts``)."""
    c = classified_records(spark, folder, "pddistrict", "ts", 60, 7 * DAY)
    counts = pane_counts(delay_panes(c.select("pddistrict", *DELAY_PANE_COLUMNS), "pddistrict", 60), "pddistrict")
    return counts.select("pddistrict", F.col("n").alias("count"), "window_start", "window_end", "pane_index",
                         "timing")


def replay_slice_reconciliation(spark: SparkSession, folder: str, bucket_seconds: int = 3600) -> DataFrame:
    """Per committed replay slice: table rows in its range, messages for it, incidents never received.

    Slices are ranges of event time.  Each slice is spread over the hour
    buckets it covers and joined to rows on the bucket, then filtered to the
    exact range: an equi-join however many slices and rows there are.
    """
    cps = read_table(spark, folder, CHECKPOINTS).where(F.col("upper_watermark").isNotNull())
    slices = cps.groupBy("lower_watermark", "upper_watermark").agg(F.count(F.lit(1)).cast("int").alias("runs"))
    b = bucket_seconds
    spread = slices.withColumn("bucket", F.explode(F.sequence(
        F.floor(F.col("lower_watermark") / b), F.floor((F.col("upper_watermark") - 1) / b))))

    def in_slices(df: DataFrame, ts: str) -> DataFrame:
        secs = F.unix_micros(ts) / MICROS
        rows = df.withColumn("__sec", secs).withColumn("bucket", F.floor(F.col("__sec") / b))
        return (rows.join(spread, "bucket")
                .where((F.col("__sec") >= F.col("lower_watermark")) & (F.col("__sec") < F.col("upper_watermark"))))

    incidents = read_table(spark, folder, INCIDENTS).select("pdid", "timestamp")
    inc = in_slices(incidents, "timestamp")
    table_rows = inc.groupBy("lower_watermark", "upper_watermark").agg(F.count(F.lit(1)).alias("table_rows"))

    times = deliveries_event_time(_messages(spark, folder), "timestamp").where("has_time")
    msg = (in_slices(times.select("message_id", "event_ts"), "event_ts")
           .select("lower_watermark", "upper_watermark", "message_id").distinct()
           .groupBy("lower_watermark", "upper_watermark").agg(F.count(F.lit(1)).alias("messages")))

    carried = ok_records(decode_messages(_messages(spark, folder))).where(F.col("pdid").isNotNull()).select("pdid").distinct()
    missing = (inc.select("lower_watermark", "upper_watermark", "pdid").distinct()
               .join(carried, "pdid", "left_anti")
               .groupBy("lower_watermark", "upper_watermark").agg(F.count(F.lit(1)).alias("missing")))
    keys = ["lower_watermark", "upper_watermark"]
    out = slices.join(table_rows, keys, "left").join(msg, keys, "left").join(missing, keys, "left")
    return out.select(*keys, "runs",
                      F.coalesce("table_rows", F.lit(0)).cast("bigint").alias("table_rows"),
                      F.coalesce("messages", F.lit(0)).cast("bigint").alias("messages"),
                      F.coalesce("missing", F.lit(0)).cast("bigint").alias("missing"))


# --- DuckDB statements of the same results ------------------------------------------------

_ATTR = "list_extract(list_filter(attributes, lambda a: a.name = '{attr}'), 1).value"
_TIME = ("CASE WHEN regexp_full_match(tv, '[0-9]+') AND length(tv) <= 17 THEN make_timestamptz(tv::BIGINT * 1000) "
         "WHEN regexp_full_match(tv, '[0-9]{4}-[0-9]{2}-[0-9]{2}[Tt ][0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)?([Zz]|[+-][0-9]{2}:[0-9]{2})') "
         "THEN TRY_CAST(tv AS TIMESTAMPTZ) END")

MESSAGE_EVENT_TIME_SQL = f"""
WITH d AS (SELECT message_id, received_at, {_ATTR.format(attr='timestamp')} AS tv FROM incident_messages)
SELECT message_id, received_at, tv AS time_value, {_TIME} AS event_ts, ({_TIME}) IS NOT NULL AS has_time FROM d
"""

_DECODE = f"""
first AS (
  SELECT message_id, min(received_at) AS received_at, any_value(payload) AS payload,
         any_value(attributes) AS attributes
  FROM incident_messages GROUP BY message_id),
d AS (
  SELECT message_id, received_at, payload, {_ATTR.format(attr='{attr}')} AS tv,
         coalesce(CASE WHEN json_valid(payload) THEN json_type(CASE WHEN json_valid(payload) THEN payload END) = 'OBJECT' END, false) AS obj
  FROM first),
d2 AS (SELECT *, CASE WHEN obj THEN payload END AS pj FROM d),
r AS (
  SELECT message_id, received_at, payload, tv, obj, {_TIME} AS event_ts,
    TRY_CAST(trim(pj ->> '$.pdid') AS BIGINT) AS pdid,
    pj ->> '$.pddistrict' AS pddistrict,
    pj ->> '$.category' AS category,
    pj ->> '$.dayofweek' AS dayofweek,
    pj ->> '$.descript' AS descript,
    pj ->> '$.resolution' AS resolution,
    pj ->> '$.address' AS address,
    TRY_CAST(trim(pj ->> '$.latitude') AS DOUBLE) AS latitude,
    TRY_CAST(trim(pj ->> '$.longitude') AS DOUBLE) AS longitude,
    pj ->> '$.location' AS location
  FROM d2),
s AS (
  SELECT *, CASE WHEN NOT obj THEN 'bad_payload' WHEN event_ts IS NULL THEN 'bad_time' ELSE 'ok' END AS status FROM r)
"""

PARSE_MESSAGES_SQL = "WITH " + _DECODE.replace("{attr}", "timestamp") + """
SELECT message_id, received_at, event_ts, status, pdid, pddistrict, category, dayofweek, descript, resolution,
       address, latitude, longitude, location FROM s
"""

QUARANTINE_SQL = "WITH " + _DECODE.replace("{attr}", "timestamp") + """
SELECT message_id, received_at, status AS reason, payload, tv AS time_value FROM s WHERE status <> 'ok'
"""


def lateness_sql(attr: str = "timestamp", window_seconds: int = 10, lateness_seconds: int = DAY) -> str:
    size = window_seconds * MICROS
    return "WITH " + _DECODE.replace("{attr}", attr) + f""",
ok AS (SELECT *, epoch_us(received_at) // {DEFAULT_BATCH_SECONDS * MICROS} AS batch FROM s WHERE status = 'ok'),
bm AS (SELECT batch, max(epoch_us(event_ts)) AS m FROM ok GROUP BY batch),
bw AS (SELECT batch, max(m) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                     - {DEFAULT_DELAY_SECONDS * MICROS} AS wm FROM bm),
c AS (
  SELECT ok.*, bw.wm, (epoch_us(event_ts) // {size}) * {size} AS ws
  FROM ok JOIN bw USING (batch)),
l AS (
  SELECT message_id, pddistrict, category, event_ts, received_at, batch, make_timestamp(ws) AS window_start,
         make_timestamp(ws + {size}) AS window_end, make_timestamptz(wm) AS watermark, ws,
         CASE WHEN wm IS NULL OR wm < ws + {size} THEN 'on_time'
              WHEN wm < ws + {size} + {lateness_seconds * MICROS} THEN 'late' ELSE 'dropped' END AS timing
  FROM c)
"""


MESSAGE_LATENESS_SQL = lateness_sql() + """
SELECT message_id, pddistrict, event_ts, window_start, window_end, batch, watermark, timing FROM l
"""


DAILY_COUNTS_SQL = lateness_sql(window_seconds=DAY, lateness_seconds=7 * DAY) + """
SELECT pddistrict, count(*) AS count, window_start, window_end FROM l WHERE timing <> 'dropped' GROUP BY ALL
"""


def count_panes_sql(n: int = 10, key: str = "pddistrict") -> str:
    return lateness_sql() + f""",
p AS (
  SELECT message_id, {key}, window_start, window_end, timing, 0 AS pane_index FROM l WHERE timing = 'on_time'
  UNION ALL
  SELECT message_id, {key}, window_start, window_end, timing,
         CAST(ceil(row_number() OVER (PARTITION BY {key}, ws ORDER BY batch, received_at, message_id) / {n}) AS INTEGER)
  FROM l WHERE timing = 'late')
"""


LATE_COUNT_PANES_SQL = count_panes_sql(10) + "SELECT * FROM p"

LATENESS_HOURLY_SQL = lateness_sql() + """
SELECT pddistrict, make_timestamp((epoch_us(event_ts) // 3600000000) * 3600000000) AS hour_start,
       count(*) FILTER (WHERE timing = 'on_time') AS on_time, count(*) FILTER (WHERE timing = 'late') AS late,
       count(*) FILTER (WHERE timing = 'dropped') AS dropped, count(*) AS total
FROM l GROUP BY ALL
"""


def pane_values_sql(key: str, n: int) -> str:
    return count_panes_sql(n, key) + f"""
SELECT {key}, count(*)::DOUBLE AS value, window_start, window_end, window_end - INTERVAL 1 MICROSECOND AS watermark,
       false AS late, pane_index, CASE WHEN pane_index = 0 THEN 'on_time' ELSE 'late' END AS timing
FROM p GROUP BY ALL
"""


DISTRICT_PANES_10S_SQL = pane_values_sql("pddistrict", 1)
CATEGORY_PANES_10S_SQL = pane_values_sql("category", 5)

ACCUMULATING_PANES_SQL = count_panes_sql(1) + """,
pc AS (SELECT pddistrict, window_start, window_end, pane_index, count(*) AS n FROM p GROUP BY ALL)
SELECT pddistrict, sum(n) OVER (PARTITION BY pddistrict, window_start ORDER BY pane_index) AS count,
       window_start, window_end, pane_index, CASE WHEN pane_index = 0 THEN 'on_time' ELSE 'late' END AS timing
FROM pc
"""

WINDOW_TOTALS_SQL = count_panes_sql(1) + """
SELECT pddistrict, window_start, window_end, count(*) AS total, count(DISTINCT pane_index)::INTEGER AS panes,
       max(pane_index)::INTEGER AS last_pane
FROM p GROUP BY ALL
"""

RUNNING_COUNTS_SQL = "WITH " + _DECODE.replace("{attr}", "timestamp") + """
SELECT pddistrict, count(*) AS count FROM s WHERE status = 'ok' GROUP BY pddistrict
"""

STREAM_BATCH_METRICS_SQL = lateness_sql() + f""",
dl AS (SELECT epoch_us(received_at) // {DEFAULT_BATCH_SECONDS * MICROS} AS batch, count(*) AS deliveries
       FROM incident_messages GROUP BY 1),
nm AS (SELECT epoch_us(received_at) // {DEFAULT_BATCH_SECONDS * MICROS} AS batch, count(*) AS new_messages,
              count(*) FILTER (WHERE status = 'ok') AS ok, count(*) FILTER (WHERE status = 'bad_payload') AS bad_payload,
              count(*) FILTER (WHERE status = 'bad_time') AS bad_time,
              max(CASE WHEN status = 'ok' THEN epoch_us(event_ts) END) AS m
       FROM s GROUP BY 1),
cl AS (SELECT batch, count(*) FILTER (WHERE timing = 'on_time') AS on_time,
              count(*) FILTER (WHERE timing = 'late') AS late, count(*) FILTER (WHERE timing = 'dropped') AS dropped
       FROM l GROUP BY 1),
j AS (SELECT dl.batch, deliveries, coalesce(new_messages, 0) AS new_messages, coalesce(ok, 0) AS ok,
             coalesce(bad_payload, 0) AS bad_payload, coalesce(bad_time, 0) AS bad_time,
             coalesce(on_time, 0) AS on_time, coalesce(late, 0) AS late, coalesce(dropped, 0) AS dropped, m
      FROM dl LEFT JOIN nm USING (batch) LEFT JOIN cl USING (batch))
SELECT batch, deliveries, new_messages, ok, bad_payload, bad_time, on_time, late, dropped,
       make_timestamptz(max(m) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                        - {DEFAULT_DELAY_SECONDS * MICROS}) AS watermark
FROM j
"""

RECONCILIATION_SQL = "WITH " + _DECODE.replace("{attr}", "timestamp") + f""",
sl AS (SELECT lower_watermark, upper_watermark, count(*)::INTEGER AS runs FROM replay_checkpoints
       WHERE upper_watermark IS NOT NULL GROUP BY ALL),
tv AS (SELECT message_id, {_ATTR.format(attr='timestamp')} AS tv FROM incident_messages),
mt AS (SELECT DISTINCT message_id, epoch_us({_TIME}) / 1e6 AS sec FROM tv),
carried AS (SELECT DISTINCT pdid FROM s WHERE status = 'ok' AND pdid IS NOT NULL)
SELECT lower_watermark, upper_watermark, runs,
  (SELECT count(*) FROM incidents i WHERE epoch_us(i.timestamp) / 1e6 >= lower_watermark
       AND epoch_us(i.timestamp) / 1e6 < upper_watermark) AS table_rows,
  (SELECT count(DISTINCT message_id) FROM mt WHERE sec >= lower_watermark AND sec < upper_watermark) AS messages,
  (SELECT count(DISTINCT i.pdid) FROM incidents i WHERE epoch_us(i.timestamp) / 1e6 >= lower_watermark
       AND epoch_us(i.timestamp) / 1e6 < upper_watermark AND i.pdid NOT IN (SELECT pdid FROM carried)) AS missing
FROM sl
"""


def incident_counts_10s_fanout_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Both branches of the 10-second fan-out (district per late record, category per five), from the stored log."""
    cols = ["value", "window_start", "window_end", "watermark", "late", "pane_index", "timing"]
    d = district_counts_10s_backfill(spark, folder)
    c = category_counts_10s_panes(spark, folder)
    return (d.select(F.lit("pddistrict").alias("key_kind"), F.col("pddistrict").alias("key_value"), *cols)
            .unionByName(c.select(F.lit("category").alias("key_kind"), F.col("category").alias("key_value"), *cols)))


FANOUT_PANES_10S_SQL = f"""
SELECT 'pddistrict' AS key_kind, pddistrict AS key_value, value, window_start, window_end, watermark, late,
       pane_index, timing FROM ({DISTRICT_PANES_10S_SQL})
UNION ALL
SELECT 'category', category, value, window_start, window_end, watermark, late, pane_index, timing
FROM ({CATEGORY_PANES_10S_SQL})
"""


def repair_district_count_table(spark: SparkSession, folder: str, table_path: str) -> int:
    """Recompute the 10-second district panes from the stored log and replace their windows in the
    count table at ``table_path`` (partitioned by window day), leaving other days untouched."""
    from kestrel.sources.sinks import replace_windows

    return replace_windows(spark, table_path, district_counts_10s_backfill(spark, folder),
                           ["pddistrict", "window_start"])
