"""Daily counts of a stream that stops and goes on equal the batch classification."""

import tempfile

from pyspark.sql import functions as F

from kestrel.plans.message_jobs import classified_records
from kestrel.sources.messages import message_stream
from kestrel.streaming.ingest import IngestBatch, IngestPaths
from kestrel.streaming.jobs import daily_counts, start_daily_counts


def test_restart_with_late_redeliveries(spark, sf001):
    root = tempfile.mkdtemp(prefix="daily-")
    log = spark.read.parquet(f"{sf001}/incident_messages.parquet").coalesce(1)
    half = log.agg(F.expr("percentile_approx(received_at, 0.5)")).first()[0]
    log.where(F.col("received_at") < half).write.parquet(f"{root}/log")
    start_daily_counts(spark, message_stream(spark, f"{root}/log"), f"{root}/state")
    # a stop between the end of a micro-batch and its commit runs it again
    IngestBatch(IngestPaths(f"{root}/state/ingest"), "timestamp")(log.where(F.col("received_at") < half), 0)
    log.where(F.col("received_at") >= half).write.mode("append").parquet(f"{root}/log")
    # made up for the test: some messages are delivered again after seven hours
    again = log.limit(50).withColumn("received_at", F.expr("received_at + interval 7 hours")).withColumn("delivery_attempt", F.lit(3))
    start_daily_counts(spark, message_stream(spark, f"{root}/log"), f"{root}/state")
    again.write.mode("append").parquet(f"{root}/log")
    start_daily_counts(spark, message_stream(spark, f"{root}/log"), f"{root}/state")
    taken = classified_records(spark, sf001, "pddistrict", "timestamp", 86400, 7 * 86400).where("timing <> 'dropped'")
    want = taken.groupBy("pddistrict", F.to_date("event_ts").alias("day")).count()
    got = daily_counts(spark, f"{root}/state").select("pddistrict", F.to_date("window_start").alias("day"), "count")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
