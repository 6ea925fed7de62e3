"""The named streaming jobs.

Each job reads the message log as a stream, ingests it once per event-time
attribute, runs its pane stream with its own checkpoint and sink, and returns
the sink's table.  A bounded replay (these jobs over a stored log) ends with
an end-of-input marker so the last windows close; an unbounded run leaves it
out.  Checkpoints and tables live under the session's checkpoint folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from kestrel.functions.payload import decode_payload
from kestrel.functions.timefn import MICROS, ntz_from_micros, parse_event_time, window_end_micros
from kestrel.operators.messages import DECODED_COLUMNS, RECORD_FIELDS
from kestrel.session import scratch_folder
from kestrel.sources.messages import message_stream
from kestrel.sources.sinks import latest_version, log_rows, read_epochs, require_not_null, write_epoch
from kestrel.sources.tables import MESSAGES, table_path
from kestrel.streaming.ingest import IngestPaths, mark_end_of_input, read_quarantine, read_records, start_ingest
from kestrel.streaming.panes import panes
from kestrel.streaming.presets import DAY, PRESETS, Preset, count_table_shape, minute_count_shape, window_columns

RECORD_SCHEMA = T.StructType([
    T.StructField("message_id", T.StringType()), T.StructField("received_at", T.TimestampType()),
    T.StructField("event_ts", T.TimestampType()), T.StructField("batch", T.LongType()),
    T.StructField("wm_us", T.LongType()), T.StructField("pdid", T.LongType()),
    T.StructField("pddistrict", T.StringType()), T.StructField("category", T.StringType()),
    T.StructField("dayofweek", T.StringType()), T.StructField("descript", T.StringType()),
    T.StructField("resolution", T.StringType()), T.StructField("address", T.StringType()),
    T.StructField("latitude", T.DoubleType()), T.StructField("longitude", T.DoubleType()),
    T.StructField("location", T.StringType()),
])


def ingest(spark: SparkSession, log_path: str, base: str, attr: str, bounded: bool = True,
           max_files_per_trigger: int | None = None) -> IngestPaths:
    """Decode the message log once for ``attr`` into records, quarantine and metrics."""
    paths = IngestPaths(f"{base}/ingest-{attr.replace('.', '_')}")
    q = start_ingest(spark, message_stream(spark, log_path, max_files_per_trigger), paths, attr)
    q.awaitTermination()
    if bounded:
        mark_end_of_input(spark, paths)
    return paths


def record_stream(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    return spark.readStream.schema(RECORD_SCHEMA).parquet(paths.records)


class PaneSink:
    """``foreachBatch`` sink: shape the panes, append them per epoch, optionally log them."""

    def __init__(self, out: str, shape, log: bool = True, extra=None):
        self.out, self.shape, self.log, self.extra = out, shape, log, extra

    def __call__(self, df: DataFrame, epoch: int) -> None:
        shaped = self.shape(df).persist()
        write_epoch(shaped, f"{self.out}/panes", epoch)
        if self.extra is not None:
            self.extra(shaped, epoch)
        if self.log:
            log_rows(shaped)
        shaped.unpersist()


def run_panes(spark: SparkSession, paths: IngestPaths, out: str, sink: PaneSink, **pane_args) -> str:
    stream = panes(record_stream(spark, paths), **pane_args)
    q = (stream.writeStream.foreachBatch(sink).option("checkpointLocation", f"{out}/_checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return f"{out}/panes"


def append_count_table(path: str, key: str):
    """Also append each pane to the count table (its six columns, no pane columns)."""
    def extra(shaped: DataFrame, epoch: int) -> None:
        write_epoch(shaped.select(key, "value", "window_start", "window_end", "watermark", "late"), path, epoch)
    return extra


def _log_path(folder: str) -> str:
    return table_path(folder, MESSAGES)


def preset_panes(spark: SparkSession, folder: str, preset: Preset, log: bool = True, shape=None, **changes) -> DataFrame:
    """The panes of one preset over the stored log."""
    base = scratch_folder(spark, "panes")
    paths = ingest(spark, _log_path(folder), base, preset.attribute)
    out = f"{base}/out"
    return read_epochs(spark, run_panes(spark, paths, out, PaneSink(out, shape or preset.shape, log), **preset.panes | changes))


def count_stream(spark: SparkSession, folder: str, key: str, every: int, base: str | None = None,
                 paths: IngestPaths | None = None) -> DataFrame:
    base = base or scratch_folder(spark, f"{key}-counts-10s")
    paths = paths or ingest(spark, _log_path(folder), base, "timestamp")
    out = f"{base}/{key}-10s"
    sink = PaneSink(out, count_table_shape(key, 10), extra=append_count_table(f"{out}/count_table", key))
    return read_epochs(spark, run_panes(spark, paths, out, sink, key=key, window_seconds=10, lateness_seconds=DAY,
                                        reducer="count", every=every))


def district_counts_10s_stream(spark: SparkSession, folder: str) -> DataFrame:
    """10-second district panes on the message stream: at the watermark, then per late message."""
    return count_stream(spark, folder, "pddistrict", 1)


def category_counts_10s_stream(spark: SparkSession, folder: str) -> DataFrame:
    """10-second category panes on the message stream: at the watermark, then per five late messages."""
    return count_stream(spark, folder, "category", 5)


def incident_counts_10s_fanout_stream(spark: SparkSession, folder: str) -> DataFrame:
    """District and category panes from one ingest of the stream, each with its own sink and checkpoint."""
    base = scratch_folder(spark, "fanout-10s")
    paths = ingest(spark, _log_path(folder), base, "timestamp")
    d = count_stream(spark, folder, "pddistrict", 1, base, paths)
    c = count_stream(spark, folder, "category", 5, base, paths)
    cols = ["value", "window_start", "window_end", "watermark", "late", "pane_index", "timing"]
    return (d.select(F.lit("pddistrict").alias("key_kind"), F.col("pddistrict").alias("key_value"), *cols)
            .unionByName(c.select(F.lit("category").alias("key_kind"), F.col("category").alias("key_value"), *cols)))


def district_counts_10s_accumulating(spark: SparkSession, folder: str) -> DataFrame:
    """Accumulating 10-second district panes: each firing counts all the window's rows so far."""
    base = scratch_folder(spark, "district-accumulating-10s")
    paths = ingest(spark, _log_path(folder), base, "timestamp")

    def shape(df: DataFrame) -> DataFrame:
        return df.select(F.col("k").alias("pddistrict"), F.col("seen").alias("count"), *window_columns(10),
                         "pane_index", "timing")
    out = f"{base}/panes-acc"
    return read_epochs(spark, run_panes(spark, paths, out, PaneSink(out, shape, log=False), key="pddistrict",
                                        window_seconds=10, lateness_seconds=DAY, reducer="count", every=1))


def district_counts_60s_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Minute district panes (attribute 'ts'): at the watermark, then 60 s after late arrivals; count required."""
    return preset_panes(spark, folder, PRESETS["district_counts_60s_stream"], log=False,
                        shape=lambda df: require_not_null(minute_count_shape(df), ["count"]))


def district_sample_60s_stream(spark: SparkSession, folder: str, k: int = 3, seed: int = 0) -> DataFrame:
    """Three uniformly drawn records per district and minute (attribute 'Text.timestamp'), accumulating."""
    return preset_panes(spark, folder, PRESETS["district_sample_60s_stream"], k=k, seed=seed)


def district_closest_pair_10s_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest two incidents per district, 10-second window and pane (attribute 'Text.timestamp')."""
    return preset_panes(spark, folder, PRESETS["district_closest_pair_10s_stream"])


class TotalsMerge:
    """Fold each micro-batch of panes into a versioned totals table keyed by key and window.

    A pane whose index is not above the window's last merged pane was merged
    already (panes of a window arrive in order), so re-applying it changes
    nothing; version ``v=e`` is written from version ``< e`` only.
    """

    def __init__(self, path: str, key: str):
        self.path, self.key = path, key

    def __call__(self, panes_df: DataFrame, epoch: int) -> None:
        spark = panes_df.sparkSession
        key = self.key
        prev = latest_version(spark, self.path, before=epoch)
        new = panes_df.select(key, "window_start", "window_end", "pane_index",
                              F.col("value").cast("bigint").alias("value")).dropDuplicates(
            [key, "window_start", "pane_index"])
        if prev is not None:
            p, n = prev.alias("p"), new.alias("n")
            cond = F.col(f"p.{key}").eqNullSafe(F.col(f"n.{key}")) & (F.col("p.window_start") == F.col("n.window_start"))
            new = n.join(p, cond, "left").where(F.col("p.last_pane").isNull() | (F.col("n.pane_index") > F.col("p.last_pane"))) \
                .select("n.*")
        add = new.groupBy(key, "window_start", "window_end").agg(
            F.sum("value").alias("total"), F.count(F.lit(1)).cast("int").alias("panes"),
            F.max("pane_index").cast("int").alias("last_pane"))
        if prev is not None:
            a, p = add.alias("a"), prev.alias("p")
            cond = F.col(f"a.{key}").eqNullSafe(F.col(f"p.{key}")) & (F.col("a.window_start") == F.col("p.window_start"))
            merged = a.join(p, cond, "full_outer").select(
                F.coalesce(F.col(f"a.{key}"), F.col(f"p.{key}")).alias(key),
                F.coalesce("a.window_start", "p.window_start").alias("window_start"),
                F.coalesce("a.window_end", "p.window_end").alias("window_end"),
                (F.coalesce("a.total", F.lit(0)) + F.coalesce("p.total", F.lit(0))).cast("bigint").alias("total"),
                (F.coalesce("a.panes", F.lit(0)) + F.coalesce("p.panes", F.lit(0))).cast("int").alias("panes"),
                F.greatest("a.last_pane", "p.last_pane").cast("int").alias("last_pane"))
        else:
            merged = add
        merged.write.mode("overwrite").parquet(f"{self.path}/v={epoch}")


def district_window_totals_merge(spark: SparkSession, folder: str) -> DataFrame:
    """One current total per district and 10-second window, upserted as panes arrive."""
    base = scratch_folder(spark, "district-totals-10s")
    paths = ingest(spark, _log_path(folder), base, "timestamp")
    out = f"{base}/district-10s"
    totals = f"{base}/totals"
    merge = TotalsMerge(totals, "pddistrict")
    sink = PaneSink(out, count_table_shape("pddistrict", 10), log=False, extra=lambda df, e: merge(df, e))
    run_panes(spark, paths, out, sink, key="pddistrict", window_seconds=10, lateness_seconds=DAY, reducer="count",
              every=1)
    return latest_version(spark, totals)


class CountsUpsert:
    """Keep current counts per key columns in a versioned table, updated each micro-batch."""

    def __init__(self, path: str, *keys: str):
        self.path, self.keys = path, keys

    def __call__(self, updates: DataFrame, epoch: int) -> None:
        spark = updates.sparkSession
        prev = latest_version(spark, self.path, before=epoch)
        merged = updates
        if prev is not None:
            u, p = updates.alias("u"), prev.alias("p")
            same = reduce(lambda a, b: a & b, [F.col(f"u.{k}").eqNullSafe(F.col(f"p.{k}")) for k in self.keys])
            merged = u.join(p, same, "full_outer").select(
                *[F.when(F.col("u.count").isNotNull(), F.col(f"u.{k}")).otherwise(F.col(f"p.{k}")).alias(k) for k in self.keys],
                F.coalesce("u.count", "p.count").alias("count"))
        merged.write.mode("overwrite").parquet(f"{self.path}/v={epoch}")


def district_running_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Running count of ok records per district over the whole stream, no windows."""
    base = scratch_folder(spark, "district-running")
    paths = ingest(spark, _log_path(folder), base, "timestamp", bounded=False)
    counts = record_stream(spark, paths).groupBy("pddistrict").agg(F.count(F.lit(1)).alias("count"))
    table = f"{base}/current"
    q = (counts.writeStream.outputMode("update").foreachBatch(CountsUpsert(table, "pddistrict"))
         .option("checkpointLocation", f"{base}/_running_checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return latest_version(spark, table)


def start_daily_counts(spark: SparkSession, messages: DataFrame, base: str, once: bool = True) -> list[StreamingQuery]:
    """Keep counts per district and UTC day from a message stream, for messages up to seven days late.

    messages: a streaming DataFrame of envelopes, from any source.  Records,
    checkpoints and the current counts (``base/current``) lie under ``base``:
    after a stop, a call with the same folder goes on where the last one ended.
    ``once`` takes what the source holds now and returns when it is counted;
    otherwise the returned queries run until they are stopped.
    """
    paths = IngestPaths(f"{base}/ingest")
    spark.createDataFrame([], RECORD_SCHEMA).write.mode("append").parquet(f"{paths.records}/epoch=-1")
    queries = [start_ingest(spark, messages, paths, once=once)]
    if once:
        queries[0].awaitTermination()
    event = F.unix_micros("event_ts")
    day = event - F.pmod(event, F.lit(DAY * MICROS))
    taken = F.col("wm_us").isNull() | (F.col("wm_us") - 8 * DAY * MICROS < day)
    counts = record_stream(spark, paths).where(taken).groupBy("pddistrict", day.alias("day_us")).count()
    queries.append(counts.writeStream.outputMode("update").foreachBatch(CountsUpsert(f"{base}/current", "pddistrict", "day_us"))
                   .option("checkpointLocation", f"{base}/_daily_checkpoint")
                   .trigger(**{"availableNow": True} if once else {"processingTime": "5 seconds"}).start())
    if once:
        queries[1].awaitTermination()
    return queries


def daily_counts(spark: SparkSession, base: str) -> DataFrame:
    """The current counts that ``start_daily_counts`` keeps under ``base``."""
    return latest_version(spark, f"{base}/current").select(
        "pddistrict", "count", ntz_from_micros("day_us").alias("window_start"),
        ntz_from_micros(window_end_micros("day_us", DAY)).alias("window_end"))


def district_counts_daily_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents per district and UTC day on the message stream, up to seven days late."""
    base = scratch_folder(spark, "district-daily")
    start_daily_counts(spark, message_stream(spark, _log_path(folder)), base)
    return daily_counts(spark, base)


def parse_incident_messages_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct message as a record with its status, from the tables the ingest stream writes."""
    base = scratch_folder(spark, "parsed-messages")
    paths = ingest(spark, _log_path(folder), base, "timestamp", bounded=False)
    good = read_records(spark, paths).withColumn("status", F.lit("ok")).select(*DECODED_COLUMNS)
    bad = read_quarantine(spark, paths).withColumn("fields", F.explode(F.array(decode_payload("payload"))))
    return good.unionByName(bad.select("message_id", "received_at", parse_event_time("time_value").alias("event_ts"),
                                       F.col("reason").alias("status"), *[F.col(f"fields.{n}").alias(n) for n in RECORD_FIELDS]))


def bad_message_quarantine_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine table the ingest stream appends to as it runs over the message log."""
    base = scratch_folder(spark, "quarantine")
    paths = ingest(spark, _log_path(folder), base, "timestamp", bounded=False)
    return read_quarantine(spark, paths)


def stream_batch_metrics_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Per-batch metrics recorded by the ingest stream as it runs (no second read of the log)."""
    from kestrel.streaming.ingest import read_metrics

    base = scratch_folder(spark, "batch-metrics")
    paths = ingest(spark, _log_path(folder), base, "timestamp", bounded=False)
    return read_metrics(spark, paths)
