import os
import tempfile
import time

from pyspark.sql import functions as F

from kestrel.plans import message_jobs as mj
from kestrel.sources.messages import message_stream
from kestrel.streaming.ingest import IngestBatch, IngestPaths, read_metrics, read_quarantine, read_records, start_ingest


def split_log(spark, folder, parts):
    """Write the stored log as several files in received_at order, oldest first."""
    root = tempfile.mkdtemp(prefix="log-")
    log = spark.read.parquet(f"{folder}/incident_messages.parquet")
    us = log.withColumn("__us", F.unix_micros("received_at"))
    lo, hi = us.agg(F.min("__us"), F.max("__us")).first()
    step = (hi - lo) // parts + 1
    for i in range(parts):
        part = us.where((F.col("__us") >= lo + i * step) & (F.col("__us") < lo + (i + 1) * step)).drop("__us")
        part.coalesce(1).write.parquet(f"{root}/p{i:03d}")
        time.sleep(0.05)
    files = []
    for i in range(parts):
        d = f"{root}/p{i:03d}"
        for f in sorted(os.listdir(d)):
            if f.endswith(".parquet"):
                os.makedirs(f"{root}/all", exist_ok=True)
                os.rename(f"{d}/{f}", f"{root}/all/{i:03d}-{f}")
                time.sleep(0.02)
    return f"{root}/all"


def run(spark, source_path, attr="timestamp", max_files=None):
    paths = IngestPaths(tempfile.mkdtemp(prefix="ingest-"))
    q = start_ingest(spark, message_stream(spark, source_path, max_files), paths, attr)
    q.awaitTermination(600)
    return paths, q


def test_ingest_equals_batch(spark, sf001):
    src = split_log(spark, sf001, 6)
    paths, q = run(spark, src, max_files=1)
    assert q.lastProgress is not None
    got = read_records(spark, paths).select("message_id", "batch", F.timestamp_micros("wm_us").alias("watermark"))
    want = mj.message_lateness(spark, sf001).select("message_id", "batch", "watermark")
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0
    qa = read_quarantine(spark, paths)
    qb = mj.bad_message_quarantine(spark, sf001)
    assert qa.exceptAll(qb).count() == 0 and qb.exceptAll(qa).count() == 0
    ma = read_metrics(spark, paths)
    mb = mj.stream_batch_metrics(spark, sf001)
    assert ma.exceptAll(mb).count() == 0 and mb.exceptAll(ma).count() == 0
    # A restart from the checkpoint with no new input changes nothing.
    q2 = start_ingest(spark, message_stream(spark, src, 1), paths, "timestamp")
    q2.awaitTermination(600)
    assert read_records(spark, paths).count() == want.count()


def test_registered_stream_forms(spark, sf001):
    from kestrel.streaming import jobs
    a, b = jobs.stream_batch_metrics_stream(spark, sf001), mj.stream_batch_metrics(spark, sf001)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    a, b = jobs.bad_message_quarantine_stream(spark, sf001), mj.bad_message_quarantine(spark, sf001)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_readable_messages_are_not_held_in_memory(spark, sf001, monkeypatch):
    log = spark.read.parquet(f"{sf001}/incident_messages.parquet")
    held, persist = [], type(log).persist
    monkeypatch.setattr(type(log), "persist", lambda df, *a: held.append(persist(df, *a)) or held[-1])
    paths = IngestPaths(tempfile.mkdtemp(prefix="ingest-"))
    IngestBatch(paths, "timestamp")(log, 0)
    bad = {r.message_id for r in read_quarantine(spark, paths).collect()}
    assert bad and held
    for df in held:
        if "payload" in df.columns:
            assert {r.message_id for r in df.where("payload is not null").select("message_id").collect()} <= bad
