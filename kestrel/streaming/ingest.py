"""Stream ingest: envelopes -> records, quarantine and batch metrics, once.

Each micro-batch is handled in ``foreachBatch``:

1. Deliveries are reduced to one row per message id (the earliest), and ids
   already taken in earlier micro-batches are dropped (a redelivery).
2. Payloads are decoded; messages that are not ``ok`` go to the quarantine
   table with their raw text.
3. Arrival batches are ``batch_seconds`` slices of ``received_at``.  The
   watermark of a batch is the greatest event time of ok records of earlier
   batches minus the delay.  A micro-batch may hold many batches or part of
   one, so the running maximum continues from a one-row cursor that each
   micro-batch writes for the next.
4. Ok records, with their batch and watermark, go to the record table;
   per-batch metrics go to the metrics table.

Every output of micro-batch ``e`` is written under ``epoch=e`` with overwrite,
and only state of epochs below ``e`` is read, so a micro-batch replayed after
a failure rewrites the same rows: nothing is lost or repeated.  The records
are written last and only once, since other streams read them as they come;
they appear by a rename, so a running stream never takes part of a micro-batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kestrel.functions.timefn import LAST_MICROS, MICROS, window_end_micros, window_start_micros
from kestrel.operators.lateness import DEFAULT_BATCH_SECONDS, DEFAULT_DELAY_SECONDS, batch_of, lateness_class
from kestrel.operators.messages import RECORD_FIELDS, decode_envelopes, first_deliveries
from kestrel.session import path_exists
from kestrel.sources.intermediate import move_folder

# Epoch folder of the end-of-input marker, above any real micro-batch id.
END_EPOCH = 999_999_999_999

RECORD_COLUMNS = ["message_id", "received_at", "event_ts", "batch", "wm_us"] + RECORD_FIELDS


@dataclass
class IngestPaths:
    base: str

    @property
    def records(self) -> str:
        return f"{self.base}/records"

    @property
    def staged(self) -> str:
        return f"{self.base}/_staged"

    @property
    def quarantine(self) -> str:
        return f"{self.base}/quarantine"

    @property
    def metrics(self) -> str:
        return f"{self.base}/metrics"

    @property
    def cursor(self) -> str:
        return f"{self.base}/cursor"

    @property
    def checkpoint(self) -> str:
        return f"{self.base}/_checkpoint"


def _earlier(spark: SparkSession, path: str, epoch: int, columns: str) -> DataFrame | None:
    if not path_exists(spark, path):
        return None
    return spark.read.schema(f"{columns}, epoch long").parquet(path).where(F.col("epoch") < epoch)


class IngestBatch:
    """The ``foreachBatch`` body of the ingest stream."""

    def __init__(self, paths: IngestPaths, attr: str, delay_seconds: int = DEFAULT_DELAY_SECONDS,
                 batch_seconds: int = DEFAULT_BATCH_SECONDS, window_seconds: int = 10, lateness_seconds: int = 86400):
        self.paths = paths
        self.attr = attr
        self.delay = delay_seconds
        self.batch_seconds = batch_seconds
        self.window_seconds = window_seconds
        self.lateness = lateness_seconds

    def __call__(self, deliveries: DataFrame, epoch: int) -> None:
        spark = deliveries.sparkSession
        if path_exists(spark, f"{self.paths.records}/epoch={epoch}/_SUCCESS"):
            return  # run again after a stop; streams may have read these records already
        if deliveries.isEmpty():
            return
        # Messages are read again rather than kept: held in memory, a file of them is many times its size.
        arrived = (deliveries.select(batch_of("received_at", self.batch_seconds).alias("batch"))
                   .groupBy("batch").agg(F.count(F.lit(1)).alias("deliveries")).persist())
        firsts = first_deliveries(deliveries)
        for path in (self.paths.records, self.paths.quarantine):
            seen = _earlier(spark, path, epoch, "message_id string")
            if seen is not None:
                firsts = firsts.join(seen, "message_id", "left_anti")
        decoded = decode_envelopes(firsts, self.attr, keep_raw=True)
        raw = {c: F.when(F.col("status") != "ok", F.col(c)) for c in ("payload", "time_value")}
        decoded = decoded.withColumns(raw | {"batch": batch_of("received_at", self.batch_seconds)}).persist()

        ok = decoded.where(F.col("status") == "ok")
        cur = _earlier(spark, self.paths.cursor, epoch, "last_batch long, max_before long, max_last long")
        last = cur.orderBy(F.col("epoch").desc()).first() if cur is not None else None
        last_batch = last["last_batch"] if last else None
        max_before = last["max_before"] if last else None
        max_last = last["max_last"] if last else None

        # Greatest ok event time per arrival batch, continuing the previous
        # micro-batch's last (possibly partial) batch.
        per_batch = ok.groupBy("batch").agg(F.max(F.unix_micros("event_ts")).alias("bmax"))
        batches = arrived.select("batch")
        if last_batch is not None:
            per_batch = per_batch.unionByName(
                spark.createDataFrame([(last_batch, max_last)], "batch long, bmax long")) \
                .groupBy("batch").agg(F.max("bmax").alias("bmax"))
            batches = batches.unionByName(spark.createDataFrame([(last_batch,)], "batch long")).distinct()
        earlier = Window.orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
        marks = (batches.join(per_batch, "batch", "left")
                 .select("batch", "bmax", F.greatest(F.max("bmax").over(earlier),
                                                     F.lit(max_before).cast("long")).alias("before"))
                 .persist())
        wm_all = marks.select("batch", (F.col("before") - self.delay * MICROS).alias("wm_us"))

        records = ok.join(wm_all, "batch", "left")
        (decoded.where(F.col("status") != "ok")
         .select("message_id", "received_at", F.col("status").alias("reason"), "payload", "time_value")
         .write.mode("overwrite").parquet(f"{self.paths.quarantine}/epoch={epoch}"))
        self._metrics(arrived, decoded, records, wm_all, epoch)

        newest = marks.orderBy(F.col("batch").desc()).first()
        spark.createDataFrame([(newest["batch"], newest["before"], newest["bmax"])],
                              "last_batch long, max_before long, max_last long") \
            .write.mode("overwrite").parquet(f"{self.paths.cursor}/epoch={epoch}")
        records.select(*RECORD_COLUMNS).write.mode("overwrite").parquet(f"{self.paths.staged}/epoch={epoch}")
        move_folder(spark, f"{self.paths.staged}/epoch={epoch}", f"{self.paths.records}/epoch={epoch}")
        marks.unpersist()
        decoded.unpersist()
        arrived.unpersist()

    def _metrics(self, arrived: DataFrame, decoded: DataFrame, records: DataFrame, wm_all: DataFrame,
                 epoch: int) -> None:
        end = window_end_micros(window_start_micros("event_ts", self.window_seconds), self.window_seconds)
        t = records.withColumn("timing", lateness_class(F.col("wm_us"), end, self.lateness))
        st = F.col("status")
        n = decoded.groupBy("batch").agg(F.count(F.lit(1)).alias("new_messages"),
                                         F.count(F.when(st == "ok", 1)).alias("ok"),
                                         F.count(F.when(st == "bad_payload", 1)).alias("bad_payload"),
                                         F.count(F.when(st == "bad_time", 1)).alias("bad_time"))
        c = t.groupBy("batch").agg(F.count(F.when(F.col("timing") == "on_time", 1)).alias("on_time"),
                                   F.count(F.when(F.col("timing") == "late", 1)).alias("late"),
                                   F.count(F.when(F.col("timing") == "dropped", 1)).alias("dropped"))
        out = arrived.join(n, "batch", "left").join(c, "batch", "left").join(wm_all, "batch", "left")
        out.write.mode("overwrite").parquet(f"{self.paths.metrics}/epoch={epoch}")


def start_ingest(spark: SparkSession, source: DataFrame, paths: IngestPaths, attr: str = "timestamp",
                 once: bool = True, **kw) -> StreamingQuery:
    """Start the ingest stream; ``once`` processes what is available and stops."""
    writer = source.writeStream.foreachBatch(IngestBatch(paths, attr, **kw)).option(
        "checkpointLocation", paths.checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="5 seconds")
    return writer.start()


def mark_end_of_input(spark: SparkSession, paths: IngestPaths) -> None:
    """Append the end-of-input marker a bounded replay needs to close its last windows.

    The marker is a record with the last possible watermark and no key; the pane
    stage advances its watermark on it and drops it.
    """
    schema = ("message_id string, received_at timestamp, event_ts timestamp, batch long, wm_us long, pdid long, "
              "pddistrict string, category string, dayofweek string, descript string, resolution string, "
              "address string, latitude double, longitude double, location string")
    row = [(None, None, None, None, LAST_MICROS) + (None,) * 10]
    # A numeric epoch keeps the partition column's type the same for readers
    # that listed the folder before the marker was written.
    spark.createDataFrame(row, schema).write.mode("overwrite").parquet(f"{paths.records}/epoch={END_EPOCH}")


def read_records(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    return spark.read.parquet(paths.records).where(F.col("message_id").isNotNull())


def read_quarantine(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    return spark.read.parquet(paths.quarantine).drop("epoch")


def read_metrics(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """Per-batch metrics; a batch split over micro-batches is summed back."""
    m = spark.read.parquet(paths.metrics)
    s = [F.sum(F.coalesce(F.col(c), F.lit(0))).cast("bigint").alias(c)
         for c in ["deliveries", "new_messages", "ok", "bad_payload", "bad_time", "on_time", "late", "dropped"]]
    cols = ["deliveries", "new_messages", "ok", "bad_payload", "bad_time", "on_time", "late", "dropped"]
    return m.groupBy("batch").agg(*s, F.max("wm_us").alias("wm_us")).select(
        "batch", *cols, F.timestamp_micros("wm_us").alias("watermark"))
